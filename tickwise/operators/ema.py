"""Fast and slow exponential moving averages over bars, and crossover advice.

The average is a recurrence, ``e[i] = a * close[i] + (1 - a) * e[i-1]`` with
``a = 2 / (span + 1)``, evaluated in double arithmetic in exactly that order so
that results are reproducible bit for bit.  No window frame computes it in
linear time, so bars are hash-partitioned by key, sorted within partitions, and
scanned by ``mapInPandas`` carrying the running state from one Arrow batch to
the next.  A key's bars are never gathered into one pandas frame, and a key
holds at most one bar per window, so a symbol with a third of all ticks costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAST_SPAN = 38
SLOW_SPAN = 100
# Advice labels of the main job and of the file-based report.
TRADE_LABELS = ("Buy", "Sell")
BREAKOUT_LABELS = ("Bullish Breakout", "Bearish Breakout")


def _scan(
    batches: Iterator[pd.DataFrame],
    key: str,
    fast: int,
    slow: int,
    seed: str,
    labels: tuple[str, str],
    resume: bool,
) -> Iterator[pd.DataFrame]:
    a_fast = 2 / (fast + 1)
    a_slow = 2 / (slow + 1)
    current = object()
    prev_fast = prev_slow = None
    for pdf in batches:
        n = len(pdf)
        keys = pdf[key].tolist()
        closes = pdf["close"].tolist()
        seeds = pdf["open"].tolist() if seed == "open" else closes
        init_fast = pdf["_init_fast"].tolist() if resume else None
        init_slow = pdf["_init_slow"].tolist() if resume else None
        out_fast = [0.0] * n
        out_slow = [0.0] * n
        advice = [None] * n
        for i in range(n):
            if keys[i] != current:
                current = keys[i]
                if resume and init_fast[i] is not None and not pd.isna(init_fast[i]):
                    prev_fast, prev_slow = float(init_fast[i]), float(init_slow[i])
                else:
                    prev_fast = prev_slow = None
            c = closes[i]
            if prev_fast is None:
                f = s = float(seeds[i])
            else:
                f = (a_fast * c) + ((1 - a_fast) * prev_fast)
                s = (a_slow * c) + ((1 - a_slow) * prev_slow)
                if f > s and prev_fast <= prev_slow:
                    advice[i] = labels[0]
                elif s > f and prev_slow <= prev_fast:
                    advice[i] = labels[1]
            out_fast[i] = f
            out_slow[i] = s
            prev_fast, prev_slow = f, s
        out = pdf.drop(columns=[c for c in ("_init_fast", "_init_slow") if c in pdf.columns])
        out["ema_38"] = out_fast
        out["ema_100"] = out_slow
        out["advice"] = advice
        yield out


def ema_scan(
    bars: DataFrame,
    key: str = "symbol",
    order: str = "window_start",
    fast: int = FAST_SPAN,
    slow: int = SLOW_SPAN,
    seed: str = "close",
    labels: tuple[str, str] = TRADE_LABELS,
    state: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ema_38, ema_100 and advice to every bar, per ``key`` in ``order``.

    The first bar of a key seeds both averages with its close (or, with
    ``seed="open"``, its open) and never has advice.  Bar i > 1 gets
    ``labels[0]`` when the fast average rises above the slow one and
    ``labels[1]`` when it falls below, each test inclusive on the previous pair.

    ``state`` (key, ema_38, ema_100) continues keys from saved averages instead
    of seeding them, so a later run picks up where an earlier one stopped.
    """
    if seed not in ("close", "open"):
        raise ValueError("seed is 'close' or 'open'")
    resume = state is not None
    src = bars
    if resume:
        saved = state.select(
            F.col(key), F.col("ema_38").alias("_init_fast"), F.col("ema_100").alias("_init_slow")
        )
        src = src.join(saved, key, "left")
    n = partitions or src.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = src.repartition(int(n), key).sortWithinPartitions(key, order)
    fields = [f for f in ordered.schema.fields if f.name not in ("_init_fast", "_init_slow")]
    out_schema = T.StructType(
        fields
        + [
            T.StructField("ema_38", T.DoubleType()),
            T.StructField("ema_100", T.DoubleType()),
            T.StructField("advice", T.StringType()),
        ]
    )

    def scan(batches):
        return _scan(batches, key, fast, slow, seed, labels, resume)

    return ordered.mapInPandas(scan, out_schema)


def with_advice_time(trends: DataFrame, end_col: str = "window_end") -> DataFrame:
    """advice_timestamp: the window end in epoch milliseconds, on advice rows only."""
    return trends.withColumn(
        "advice_timestamp", F.when(F.col("advice").isNotNull(), F.unix_millis(F.col(end_col)))
    )
