"""Price bars: one row per key and event-time window holding ticks.

Open and close are the first- and last-arriving prices, which need not be
those with the earliest or latest event time.  Both are built-in aggregates
(``min_by`` / ``max_by`` over an arrival-order struct) with map-side partial
aggregation, so a hot symbol costs one partial row per window and map task in
the shuffle, never its raw ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIVE_MINUTES = "5 minutes"
ONE_MINUTE = "1 minute"


def window_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    size = seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(size)) + F.lit(1)) * F.lit(size))


def bars(
    ticks: DataFrame,
    order: Sequence[str],
    key: str = "symbol",
    time_col: str = "event_time",
    size: str = FIVE_MINUTES,
    slide: str | None = None,
    counts: bool = True,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Bars of ``ticks`` per ``key`` and window of ``time_col``.

    Windows are epoch-aligned, ``[start, start + size)``; with ``slide`` they
    overlap and a tick lands in every window that holds it.  ``order`` names the
    arrival-order columns.  Returns key, window_start, window_end, open, close,
    (with ``counts``) ticks, and the named aggregates in ``also``.
    """
    arrival = F.struct(*[F.col(c) for c in order])
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    aggs = [F.min_by("price", arrival).alias("open"), F.max_by("price", arrival).alias("close")]
    if counts:
        aggs.append(F.count(F.lit(1)).alias("ticks"))
    grouped = ticks.filter(F.col("price").isNotNull()).groupBy(F.col(key), w.alias("w")).agg(*aggs, *also)
    cols = [key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "open", "close"]
    if counts:
        cols.append("ticks")
    return grouped.select(*cols, *grouped.columns[2 + len(aggs) :])
