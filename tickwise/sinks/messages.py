"""A message log written as Parquet files, keyed like a topic.

Messages with the same key go to the same partition, in seq order, so that a
reader following the log in (partition, offset) order sees each key's
messages in the order they were produced.  With the Kafka connector on the
class path the same frame can be written with ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_PARTITIONS = 8


def keyed(msgs: DataFrame, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Place each message by its key; offset follows seq inside a partition."""
    part = F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int")
    return msgs.select("key", "value", "seq", part.alias("partition"), F.col("seq").alias("offset"))


def publish(msgs: DataFrame, path: str, partitions: int = LOG_PARTITIONS) -> None:
    """Append messages (key, value, seq) to the log folder at ``path``.

    Tasks take ranges of (partition, offset), so a partition with most of the messages
    becomes several files, each in order and none overlapping another.
    """
    k = keyed(msgs, partitions)
    k.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset").write.mode(
        "append"
    ).partitionBy("partition").parquet(path)


def publish_kafka(msgs: DataFrame, servers: str, topic: str) -> None:
    """Write messages to a Kafka topic, each key's in seq order."""
    msgs.repartition("key").sortWithinPartitions("seq").select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
