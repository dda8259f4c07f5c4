"""Order-dependent scans spread over the cluster.

A gap-free sequence number and a running maximum over a total order both look
like a single global window, which would put every row in one task.  Here the
order is cut into blocks of bounded size.  A small per-block aggregate is
scanned in order (one row per block), and each block is then finished
independently with a window partitioned by the block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint_root

# Rows per block: large enough that the block table stays small, small enough
# that one block fits comfortably in a task.
BLOCK_ROWS = 1 << 20


def ordinal_block(c: str | Column, rows: int = BLOCK_ROWS) -> Column:
    """A block number for a dense, increasing integer column such as a line number."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(rows))


def running_total(df: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows strictly earlier in ``order``.

    The rows are cut into ranges of the order and kept there.  One task adds up a row per
    range; each range is then summed on its own, so no task holds all rows.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum(value).alias("_sum"))
    starts = totals.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, total).drop("_range", "_base")


def dense_sequence(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    blocks: Sequence[Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` within ``group``,
    consecutive and without gaps.

    ``blocks`` are expressions that never decrease along ``order``, so that each
    block is a contiguous run of the order.  ``order`` must be unique within
    ``group``.
    """
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    counts = keyed.groupBy(*group, *block_names).agg(F.count(F.lit(1)).alias("_n"))
    if group:
        before = Window.partitionBy(*group).orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    else:
        starts = running_total(counts, block_names, "_n", "_start")
    starts = starts.drop("_n")
    within = Window.partitionBy(*group, *block_names).orderBy(*order)
    out = keyed.join(starts, [*group, *block_names]).withColumn(
        name, (F.col("_start") + F.row_number().over(within)).cast("long")
    )
    return out.drop("_start", *block_names)


def prior_max(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    name: str,
    blocks: Sequence[Column],
    group_of: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly earlier in ``order``
    (null for the first row).  ``blocks`` as in :func:`dense_sequence`.

    With ``group_of`` (a map from the first block column to a coarser,
    never-decreasing group), the per-block table is itself scanned in two
    levels: a per-group table in one window, and each group's blocks in a
    window partitioned by group.  Then no task holds more than the groups, or
    one group's blocks.
    """
    block_names = [f"_blk{i}" for i in range(len(blocks))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(blocks, block_names)])
    per_block = keyed.groupBy(*block_names).agg(F.max(value).alias("_bmax"))
    if group_of is None:
        before = Window.orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
        carried = per_block.select(*block_names, F.max("_bmax").over(before).alias("_carry"))
    else:
        per_block = per_block.withColumn("_grp", group_of(F.col(block_names[0])))
        per_group = per_block.groupBy("_grp").agg(F.max("_bmax").alias("_gmax"))
        groups_before = Window.orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
        group_carry = per_group.select("_grp", F.max("_gmax").over(groups_before).alias("_gcarry"))
        in_group = Window.partitionBy("_grp").orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
        carried = (
            per_block.withColumn("_icarry", F.max("_bmax").over(in_group))
            .join(group_carry, "_grp")
            .select(*block_names, F.greatest(F.col("_gcarry"), F.col("_icarry")).alias("_carry"))
        )
    within = Window.partitionBy(*block_names).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = keyed.withColumn("_inner", F.max(value).over(within)).join(carried, block_names)
    out = out.withColumn(name, F.greatest(F.col("_carry"), F.col("_inner")))
    return out.drop("_carry", "_inner", *block_names)
