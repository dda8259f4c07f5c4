"""Send price points, signals and annotation notes to the document store."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.history import bulk_lines, watched_points, watched_symbols
from tickwise.plans.trend import SIGNAL_COLUMNS, trend_advice
from tickwise.session import configure, table_path
from tickwise.sinks.bulk import DocumentStore, Request, configured
from tickwise.sinks.tables import written

SIGNALS, NOTES = "ema_data", "stock_data"
POINT_FIELDS = {"timestamp": "text", "last_price": "double"}
SIGNAL_FIELDS = {
    "symbol": "keyword", "window_start": "text", "window_end": "text", "ema_38": "double", "ema_100": "double",
    "advice": "keyword", "advice_timestamp": "long",
}
NOTE_FIELDS = {"timestamp": "text", "symbol": "keyword", "type": "keyword"}


def append(store: DocumentStore, rows: DataFrame, collection: str) -> None:
    """Add every row as a new document, repeated rows included.

    The rows are written first and numbered there, and the run's own name makes the numbers
    ids.  A task that is tried again then sends the same ids, and adds nothing twice.
    """
    run = uuid.uuid4().hex
    numbered = rows.select(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("document"))
    with written(numbered.withColumn("n", F.monotonically_increasing_id()), "documents") as saved:
        name = F.concat(F.lit(f"{run}-"), F.col("n").cast("string"))
        store.create(saved.select(F.lit(collection).alias("index_name"), name.alias("doc_id"), "document"))


def load_documents(spark: SparkSession, tables_dir: str, connect: Callable[[], Request] | None = None) -> DataFrame:
    """Send the watched symbols' price points, all signals and all notes to the store.

    The store is the one behind ``connect``, by default the one that the session's settings
    name.  Missing collections are created.  Points go in under their own ids, so stored ones
    stay as they are; signals and notes are appended.  Returns each collection with the number
    of documents that this run added and that it now holds.
    """
    configure(spark)
    connect = connect or configured(spark)
    if connect is None:
        raise RuntimeError("set spark.tickwise.store.url to the address of the document store")
    store = DocumentStore(connect)
    before = store.counts()
    for row in watched_symbols(spark, tables_dir).select("index_name").distinct().collect():  # a hand-kept list
        store.ensure(row["index_name"], POINT_FIELDS)
    store.ensure(SIGNALS, SIGNAL_FIELDS)
    store.ensure(NOTES, NOTE_FIELDS)
    store.create(bulk_lines(watched_points(spark, tables_dir).dropDuplicates(["index_name", "doc_id"])))
    append(store, trend_advice(spark, tables_dir).select(*SIGNAL_COLUMNS), SIGNALS)
    append(store, spark.read.parquet(table_path(tables_dir, "stock_notes")).select(*NOTE_FIELDS), NOTES)
    rows = [(name, count - before.get(name, 0), count) for name, count in store.counts().items()]
    return spark.createDataFrame(rows, "index_name string, added long, documents long")
