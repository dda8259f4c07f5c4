"""Event-time watermark per tick, late ticks and lateness statistics.

The watermark in force when a tick arrives is the largest event time among
ticks that arrived before it, over all symbols, minus the delay.  A tick is
late, and a stream drops it, when the end of its window is at or before that
watermark; a tick behind the watermark whose window is still open counts.

The running maximum over arrival order is computed in blocks of publish time
(see ``tickwise.operators.sequence``), so no single task sees every tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.bars import window_end
from tickwise.operators.sequence import prior_max
from tickwise.sources.feed import ARRIVAL_COLUMNS

WATERMARK_DELAY_SECONDS = 10
WINDOW_SECONDS = 300
# Arrival-order blocks for the running maximum: one per second of publish time,
# so a block holds a second of the feed and the block table a row per second.
BLOCK_MICROS = 1_000_000
# The per-second table is scanned an hour at a time.
BLOCKS_PER_GROUP = 3600


def publish_block(ts: str = "timestamp", micros: int = BLOCK_MICROS):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(micros))


def _hour_of(block):
    return F.floor(block / F.lit(BLOCKS_PER_GROUP))


def with_prior_max(
    ticks: DataFrame, order=ARRIVAL_COLUMNS, block=None, name: str = "prior_max"
) -> DataFrame:
    """Add the largest event_time among ticks that arrived earlier (null for the first)."""
    if block is not None:
        return prior_max(ticks, "event_time", list(order), name, [block])
    return prior_max(ticks, "event_time", list(order), name, [publish_block(order[0])], group_of=_hour_of)


def stamp(
    ticks: DataFrame,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
    order=ARRIVAL_COLUMNS,
    block=None,
) -> DataFrame:
    """Add watermark, window_end, behind and late to every valid tick."""
    t = with_prior_max(ticks, order, block)
    wm = F.col("prior_max") - F.make_dt_interval(secs=F.lit(delay_seconds))
    end = window_end(F.col("event_time"), window_seconds)
    return (
        t.withColumn("watermark", wm)
        .withColumn("window_end", end)
        .withColumn("behind", F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False)))
        .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
    )


def closed_windows(event_time: Column, watermark: Column, size_seconds: int, slide_seconds: int) -> Column:
    """How many of the sliding windows that hold a tick had closed when it arrived."""
    slide = slide_seconds * 1_000_000
    first_end = (F.floor(F.unix_micros(event_time) / F.lit(slide)) + 1) * F.lit(slide)
    closed = F.floor((F.unix_micros(watermark) - first_end) / F.lit(slide)) + 1
    return F.coalesce(F.least(F.greatest(closed, F.lit(0)), F.lit(size_seconds // slide_seconds)), F.lit(0)).cast("long")


def lateness_summary(ticks: DataFrame, threshold_ms: int = 10_000, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: ticks, ticks later than the threshold, the largest lateness
    and approximate p50/p90/p99, all in milliseconds.

    Lateness is how far a tick's event time trails the newest event time seen
    before it arrived (0 when it does not trail, or for the first tick).
    """
    t = with_prior_max(ticks)
    lag = F.unix_millis(F.col("prior_max")) - F.unix_millis(F.col("event_time"))
    t = t.withColumn("lateness", F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)).cast("long"))
    q = F.percentile_approx("lateness", [0.5, 0.9, 0.99], accuracy)
    return (
        t.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.count_if(F.col("lateness") > F.lit(threshold_ms)).alias("late_10s"),
            F.max("lateness").alias("max_lateness"),
            q.alias("_q"),
        )
        .select(
            "symbol",
            "ticks",
            "late_10s",
            "max_lateness",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )
