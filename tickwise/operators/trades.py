"""Trades that follow the Buy and Sell advice of a bar series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.ema import TRADE_LABELS


def trades(trends: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """One row per trade opened by following the advice of ``trends``, per ``keys``.

    Advice is acted on at the open of the next bar, so advice on a last bar is not
    acted on. Only a Buy that follows a Sell, or comes first, opens a trade, and the
    next Sell closes it. A trade left open has no sell_time, sell_price or gain. The
    gain is also null if either price is not above zero.
    """
    buy, sell = TRADE_LABELS
    by_bar = Window.partitionBy(*keys).orderBy("window_start")
    acted = trends.select(
        *keys, "advice", F.lead("window_start").over(by_bar).alias("at"), F.lead("open").over(by_bar).alias("price")
    ).filter("advice is not null and at is not null")
    by_time = Window.partitionBy(*keys).orderBy("at")
    turns = acted.withColumn("_held", F.lag("advice", 1, sell).over(by_time)).filter("advice <> _held")
    paired = turns.select(
        *keys,
        "advice",
        F.col("at").alias("buy_time"),
        F.lead("at").over(by_time).alias("sell_time"),
        F.col("price").alias("buy_price"),
        F.lead("price").over(by_time).alias("sell_price"),
    )
    return paired.filter(F.col("advice") == buy).drop("advice").withColumn("gain", change("buy_price", "sell_price"))


def change(before: str, after: str):
    """Relative move between two prices; null unless both are above zero."""
    return F.when((F.col(before) > 0) & (F.col(after) > 0), F.col(after) / F.col(before) - 1)
