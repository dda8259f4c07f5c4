"""The advice topic, read back into typed window-result rows.

Two body layouts circulate.  The current one names its fields for their
content; the older one (recognised by a ``type`` member) carries the symbol in
``timestamp``, the window start in ``symbol`` and the window end in ``type``.
Placeholders for missing values (advice '', advice_timestamp -1, an average of
exactly 0.0) become nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.text import field, json_fields, last_wins
from tickwise.sources.feed import distinct_messages

ADVICE_COLUMNS = [
    "partition",
    "offset",
    "symbol",
    "window_start",
    "window_end",
    "ema_38",
    "ema_100",
    "advice",
    "advice_timestamp",
    "corrupt",
]


def advice_rows(messages: DataFrame) -> DataFrame:
    d = messages.select("timestamp", "partition", "offset", json_fields(F.col("value")).alias("_raw"))
    d = d.select("timestamp", "partition", "offset", last_wins(F.col("_raw")).alias("_m"))
    fm = F.col("_m")
    old = F.coalesce(F.map_contains_key(fm, F.lit("type")), F.lit(False))
    symbol = F.when(old, field(fm, "timestamp")).otherwise(field(fm, "symbol"))
    start = F.when(old, field(fm, "symbol")).otherwise(field(fm, "window_start"))
    end = F.when(old, field(fm, "type")).otherwise(field(fm, "window_end"))
    e38 = field(fm, "ema_38").try_cast("double")
    e100 = field(fm, "ema_100").try_cast("double")
    corrupt = fm.isNull() | symbol.isNull() | e38.isNull() | e100.isNull()
    advice = field(fm, "advice")
    ts = field(fm, "advice_timestamp").try_cast("long")

    def keep(c):
        return F.when(~corrupt, c)

    return d.select(
        "timestamp",
        "partition",
        "offset",
        keep(symbol).alias("symbol"),
        keep(start).alias("window_start"),
        keep(end).alias("window_end"),
        keep(F.when(e38 != F.lit(0.0), e38)).alias("ema_38"),
        keep(F.when(e100 != F.lit(0.0), e100)).alias("ema_100"),
        keep(F.when(advice != F.lit(""), advice)).alias("advice"),
        keep(F.when(ts != F.lit(-1), ts)).alias("advice_timestamp"),
        corrupt.alias("corrupt"),
    )


def advisory_feed(messages: DataFrame) -> DataFrame:
    """One typed row per distinct (partition, offset) of the advice topic."""
    return advice_rows(distinct_messages(messages))
