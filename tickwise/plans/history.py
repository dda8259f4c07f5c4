"""Price histories: each symbol's distinct price points in its chart collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parsing import ascii_lower, shortest_decimal
from tickwise.operators import validate
from tickwise.session import configure, new_work_dir, table_path
from tickwise.sinks import bulk
from tickwise.sinks.chart_store import ChartStore
from tickwise.sources.feed import read_messages

# The watchlist is a hand-kept list; beyond this many rows it is joined
# without a broadcast.
WATCHLIST_BROADCAST_ROWS = 100_000


def watched_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (symbol, index_name) pairs of the watchlist, as typed."""
    return spark.read.parquet(table_path(tables_dir, "watchlist")).select("symbol", "index_name").distinct()


def small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when a count proves it small; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def points_of(ticks: DataFrame) -> DataFrame:
    """Chart points of priced ticks: doc_id = time text '_' shortest price text."""
    return ticks.select(
        "index_name",
        F.concat(F.col("ts_text"), F.lit("_"), shortest_decimal(F.col("price"))).alias("doc_id"),
        F.col("ts_text").alias("timestamp"),
        F.col("price").alias("last_price"),
    )


def watched_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price points of the watched symbols, matched exactly on the tick ID."""
    configure(spark)
    ticks = validate.priced_ticks(validate.validated(read_messages(spark, tables_dir), distinct=False))
    watch = small(watched_symbols(spark, tables_dir), WATCHLIST_BROADCAST_ROWS)
    return points_of(ticks.join(watch, "symbol"))


def all_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price points of every symbol; its collection is the ASCII-lower-cased symbol."""
    configure(spark)
    ticks = validate.priced_ticks(validate.validated(read_messages(spark, tables_dir), distinct=False))
    return points_of(ticks.withColumn("index_name", ascii_lower(F.col("symbol"))))


def open_store(spark: SparkSession, tables_dir: str, store_dir: str | None, name: str) -> ChartStore:
    """The chart store to update.  Without ``store_dir`` a new store is started
    from the exported ``chart_points`` table."""
    if store_dir:
        return ChartStore(spark, store_dir)
    store = ChartStore(spark, f"{new_work_dir(spark, name)}/chart_store")
    store.load(spark.read.parquet(table_path(tables_dir, "chart_points")))
    return store


def ticker_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the watched symbols' new price points to their chart collections."""
    points = watched_points(spark, tables_dir)
    store = open_store(spark, tables_dir, store_dir, "ticker_history")
    store.ensure(watched_symbols(spark, tables_dir).select(F.col("index_name").alias("name")))
    store.upsert(points)
    return store.points()


def price_series_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge every symbol's price points into its chart collection."""
    store = open_store(spark, tables_dir, store_dir, "price_series")
    store.upsert(all_points(spark, tables_dir), create=True)
    return store.points()


def bulk_lines(points: DataFrame) -> DataFrame:
    """Bulk request lines: an index action keyed by doc_id, then the document."""
    action = F.to_json(
        F.named_struct(
            F.lit("index"), F.named_struct(F.lit("_index"), F.col("index_name"), F.lit("_id"), F.col("doc_id"))
        )
    )
    document = F.to_json(
        F.named_struct(F.lit("timestamp"), F.col("timestamp"), F.lit("last_price"), F.col("last_price"))
    )
    return points.select("index_name", "doc_id", action.alias("action"), document.alias("document"))


def index_bulk_lines(spark: SparkSession, tables_dir: str, connect=None) -> DataFrame:
    """Bulk lines for the watched symbols' points not yet in the store export.

    They are sent to the store behind ``connect``, or to the one that the session's settings
    name, if any; a refused document fails the job.
    """
    points = watched_points(spark, tables_dir).dropDuplicates(["index_name", "doc_id"])
    stored = spark.read.parquet(table_path(tables_dir, "chart_points")).select("index_name", "doc_id")
    lines = bulk_lines(points.join(stored, ["index_name", "doc_id"], "left_anti"))
    if connect := connect or bulk.configured(spark):
        bulk.send(lines, connect)
    return lines
