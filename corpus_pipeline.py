"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the one before it kept. All
but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.llm.common import configure_text, saved
from tickwise.llm.contamination import drop_contaminated
from tickwise.llm.packing import pack_corpus
from tickwise.llm.quality import keep_good
from tickwise.llm.secrets import mask_secrets
from tickwise.llm.simhash import drop_near_duplicates
from tickwise.session import table_path


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    configure_text(spark)
    return keep_good(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    configure_text(spark)
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    configure_text(spark)
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    configure_text(spark)
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens."""
    configure_text(spark)
    return pack_corpus(docs)


STAGES = [
    ("quality", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
