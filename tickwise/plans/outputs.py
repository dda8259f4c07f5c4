"""Output tables: EMA documents, static annotation documents, the advice feed
read back, and creation of every output with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.history import watched_symbols
from tickwise.session import configure, new_work_dir, table_path
from tickwise.sinks import tables
from tickwise.sinks.chart_store import ChartStore
from tickwise.sources.advice import ADVICE_COLUMNS, advisory_feed
from tickwise.sources.feed import read_messages

EMA_DOCUMENTS = "ema_documents"
STATIC_DOCUMENTS = "static_documents"


def ensure_outputs(spark: SparkSession, store: ChartStore, root: str, collections: DataFrame) -> DataFrame:
    """Create the chart collections and the two document tables where absent.

    Returns (name, created) per target."""
    charts = store.ensure(collections)
    made_ema = tables.ensure_table(spark, f"{root}/{EMA_DOCUMENTS}", tables.EMA_DOCUMENT_SCHEMA)
    made_static = tables.ensure_table(spark, f"{root}/{STATIC_DOCUMENTS}", tables.STATIC_DOCUMENT_SCHEMA)
    docs = spark.createDataFrame(
        [(EMA_DOCUMENTS, made_ema), (STATIC_DOCUMENTS, made_static)], "name string, created boolean"
    )
    return charts.unionByName(docs)


def ensure_output_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create every output of the jobs if absent, leaving existing ones untouched."""
    configure(spark)
    root = root or new_work_dir(spark, "outputs")
    store = ChartStore(spark, f"{root}/chart_store")
    if not tables.exists(spark, store.path):
        # A new deployment starts its chart store from the exported points.
        store.load(spark.read.parquet(table_path(tables_dir, "chart_points")))
    names = watched_symbols(spark, tables_dir).select(F.col("index_name").alias("name"))
    return ensure_outputs(spark, store, root, names)


def ema_document_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append the Buy/Sell signals as documents to the EMA document table."""
    from tickwise.plans.trend import trend_advice

    root = root or new_work_dir(spark, "ema_documents")
    path = f"{root}/{EMA_DOCUMENTS}"
    tables.ensure_table(spark, path, tables.EMA_DOCUMENT_SCHEMA)
    tables.append(trend_advice(spark, tables_dir), path, tables.EMA_DOCUMENT_SCHEMA)
    return tables.read(spark, path, tables.EMA_DOCUMENT_SCHEMA)


def static_bulk_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the annotation notes into the static document collection."""
    configure(spark)
    root = root or new_work_dir(spark, "static_documents")
    path = f"{root}/{STATIC_DOCUMENTS}"
    tables.ensure_table(spark, path, tables.STATIC_DOCUMENT_SCHEMA)
    notes = spark.read.parquet(table_path(tables_dir, "stock_notes"))
    tables.append(notes, path, tables.STATIC_DOCUMENT_SCHEMA)
    return tables.read(spark, path, tables.STATIC_DOCUMENT_SCHEMA)


def advisory_feed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every advice message as a typed window-result row."""
    configure(spark)
    return advisory_feed(read_messages(spark, tables_dir, "advice_messages")).select(*ADVICE_COLUMNS)
