"""Each message of a topic once, however often and however late it is delivered.

What has arrived is remembered as ranges of offsets, one row for every unbroken run in a
partition. A partition without gaps needs a single row, whatever its length. The ranges are
committed together with the rows of their micro-batch, so a restart neither loses nor
repeats a message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.sinks.tables import exists
from tickwise.sources.feed import MESSAGE_ID, distinct_messages
from tickwise.streaming.commit import batch_dir, commit, committed

SEEN_SCHEMA = "partition int, first long, last long"
BLOCK = 1 << 12  # offsets that are compared with their ranges together


def _block(offset: Column) -> Column:
    return F.floor(offset / BLOCK).cast("long")


def seen_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The ranges (partition, first, last) that the batches before ``batch_id`` have landed."""
    previous = f"{batch_dir(root, batch_id - 1)}/seen"
    if batch_id > 0 and exists(spark, previous):
        return spark.read.schema(SEEN_SCHEMA).parquet(previous)
    if exists(spark, f"{root}/batches"):
        return spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/batches/*/seen")
    return None


def unseen(rows: DataFrame, messages: DataFrame, seen: DataFrame | None) -> DataFrame:
    """``rows``, made of ``messages``, whose offset lies in no range, each once.

    Ranges are cut to the offsets between the first and the last message of their partition
    and then into blocks, so a message meets only the few ranges of its own block.
    """
    if seen is not None:
        extent = messages.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        blocks = (
            seen.join(extent, "partition")
            .filter("last >= low and first <= high")
            .select("partition", F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
            .select("*", F.explode(F.sequence(_block(F.col("first")), _block(F.col("last")))).alias("block"))
        )
        same = (rows["partition"] == blocks["partition"]) & (_block(rows["offset"]) == blocks["block"])
        rows = rows.join(blocks, same & rows["offset"].between(blocks["first"], blocks["last"]), "left_anti")
    return distinct_messages(rows)


def _joined(ranges: DataFrame, *group: str) -> DataFrame:
    """Ranges of a group that overlap or follow one another as one."""
    earlier = Window.partitionBy(*group).orderBy("first", "last")
    reached = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (
        ranges.withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*group, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def with_messages(seen: DataFrame | None, messages: DataFrame) -> DataFrame:
    """The ranges once ``messages`` have arrived too.

    Offsets become ranges block by block first. Only those ranges meet in the one window
    that a whole partition shares.
    """
    single = messages.select("partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
    ranges = _joined(single.withColumn("block", _block(F.col("first"))), "partition", "block").drop("block")
    return _joined(ranges if seen is None else ranges.unionByName(seen), "partition")


def write_seen(seen: DataFrame | None, messages: DataFrame, staging: str) -> None:
    """Keep the ranges with the batch that is being written to ``staging``."""
    with_messages(seen, messages).coalesce(1).write.parquet(f"{staging}/seen")


class MessageLanding:
    """Lands every message under ``root`` once, as the row that ``shape`` makes of it.

    ``shape`` keeps partition and offset and drops no message.
    """

    def __init__(self, root: str, shape: Callable[[DataFrame], DataFrame]):
        self.root = root.rstrip("/")
        self.shape = shape

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed(spark, self.root, batch_id):
            return
        seen = seen_before(spark, self.root, batch_id)

        def write(staging: str) -> None:
            unseen(self.shape(batch), batch, seen).write.parquet(f"{staging}/rows")
            write_seen(seen, spark.read.parquet(f"{staging}/rows").select(*MESSAGE_ID), staging)

        commit(spark, self.root, batch_id, write)

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/batches/*/rows")
