"""The tick message topic, consumed into a DataFrame.

A message log row carries key, value, topic, partition, offset and the
publish timestamp.  Redelivered copies repeat (partition, offset) exactly, so
one row per (partition, offset) is kept wherever counts matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import table_path

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Consumption order of the topic: publish time, then partition, then offset.
ARRIVAL_COLUMNS = ("timestamp", "partition", "offset")
MESSAGE_ID = ["partition", "offset"]


def arrival_key(columns=ARRIVAL_COLUMNS) -> Column:
    """A sortable struct giving arrival order, for min_by / max_by."""
    return F.struct(*[F.col(c) for c in columns])


def read_messages(spark: SparkSession, tables_dir: str, name: str = "feed_messages") -> DataFrame:
    """A message table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The same columns from a live Kafka topic, from the earliest offsets.

    Needs the spark-sql-kafka connector on the class path.
    """
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(
            F.col("key").cast("string"),
            F.col("value").cast("string"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): redelivered copies are identical rows."""
    return messages.dropDuplicates(MESSAGE_ID)
