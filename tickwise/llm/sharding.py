"""Assign rows to numbered shards by jump consistent hashing.

A key's shard follows from the key and the shard count alone, with no ring table
to keep. When a shard is appended, the only rows that move are those that go into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved
from tickwise.session import configure, table_path

# The multiplier of the published generator: the key becomes key * M + 1 modulo 2^64.
MULTIPLIER = 2862933555777941757
_LOW32 = 0xFFFFFFFF


def _times(value: Column, factor: int) -> Column:
    """value * factor modulo 2^32, for value below 2^32, without leaving 63 bits."""
    high = F.shiftleft((value * (factor >> 16)).bitwiseAND(0xFFFF), 16)
    return (value * (factor & 0xFFFF) + high).bitwiseAND(_LOW32)


def _advance(high: Column, low: Column) -> tuple[Column, Column]:
    """The next key of the generator. A key is kept as two 32-bit halves, since a
    64-bit product would overflow."""
    m_high, m_low = MULTIPLIER >> 32, MULTIPLIER & _LOW32
    upper = low * (m_low >> 16)
    total = low * (m_low & 0xFFFF) + F.shiftleft(upper.bitwiseAND(0xFFFF), 16) + 1
    carry = F.shiftright(total, 32) + F.shiftright(upper, 16)
    return (carry + _times(high, m_low) + _times(low, m_high)).bitwiseAND(_LOW32), total.bitwiseAND(_LOW32)


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 .. shards-1 of a 64-bit integer key, as the published algorithm gives it."""

    def jump(state: Column) -> Column:
        return ((state["shard"] + 1) * (F.lit(2.0**31) / (F.shiftright(state["high"], 1) + 1))).cast("long")

    def state(high: Column, low: Column, shard: Column) -> Column:
        high, low = _advance(high, low)
        return F.struct(high.alias("high"), low.alias("low"), shard.alias("shard"))

    first = state(F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW32), F.lit(0).cast("long"))
    last = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        first,
        lambda s, _: F.when(jump(s) < shards, state(s["high"], s["low"], jump(s))).otherwise(s),
    )
    return last["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row in one of ``shards`` shards and number the rows of each shard.

    The key column is hashed to 64 bits first, so it may have any type. Returns
    (key, size, text_crc32, shard, slot, grown_shard): the text's UTF-8 bytes and
    checksum, the row's gap-free position in its shard, and the shard it would have
    with one shard more. Rows with equal keys, or with a null key, share a shard. A
    null text counts as empty. Other columns are ignored.

    Slots are counted per task and then offset, so no task holds a whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = F.xxhash64(F.col(key))
    placed = docs.select(
        F.col(key),
        F.octet_length(body).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_hash(hashed, shards).alias("shard"),
        jump_hash(hashed, shards + 1).alias("grown_shard"),
    )
    placed = saved(placed.sortWithinPartitions("shard").withColumn("_row", F.monotonically_increasing_id()), "shards")
    task = F.shiftright("_row", 33)
    runs = placed.groupBy("shard", task.alias("_task")).agg(F.min("_row").alias("_from"), F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_from")).alias("_shift"))
    return placed.withColumn("_task", task).join(runs, ["shard", "_task"]).select(
        key, "size", "text_crc32", "shard", (F.col("_row") + F.col("_shift")).alias("slot"), "grown_shard"
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard among ``shards``, with its stored size (text bytes plus an 8-byte header)."""
    configure(spark)
    placed = assign_shards(spark.read.parquet(table_path(tables_dir, "documents")), shards)
    return placed.select(
        "doc_id", (F.col("size") + 8).alias("size"), "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
