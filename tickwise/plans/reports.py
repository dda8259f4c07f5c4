"""Reports over the whole market and over trading days, and a topic without replayed messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.text import json_fields
from tickwise.operators import validate
from tickwise.operators.bars import bars
from tickwise.operators.ema import ema_scan
from tickwise.plans.trend import checked_feed, feed_bars
from tickwise.session import configure, new_work_dir
from tickwise.sources.feed import ARRIVAL_COLUMNS, FEED_SCHEMA, MESSAGE_ID, read_messages

log = logging.getLogger(__name__)


def day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's trading days: prices, change since its previous day, signals and standing advice.

    Everything comes from one pass over the bars, so the raw ticks are read once.
    """
    ticks = validate.valid_ticks(checked_feed(spark, tables_dir))
    extremes = [F.max("price").alias("high"), F.min("price").alias("low")]
    trends = ema_scan(bars(ticks, ARRIVAL_COLUMNS, also=extremes))
    days = trends.groupBy("symbol", F.to_date("window_start").alias("day")).agg(
        F.min_by("open", "window_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "window_start").alias("close"),
        F.sum("ticks").alias("ticks"),
        F.count("advice").alias("signals"),
        F.max_by("advice", F.when(F.col("advice").isNotNull(), F.col("window_start"))).alias("advice"),
    )
    by_day = Window.partitionBy("symbol").orderBy("day")
    previous = F.lag("close").over(by_day)
    change = F.when((previous > 0) & (F.col("close") > 0), F.col("close") / previous - 1)
    standing = F.last("advice", ignorenulls=True).over(by_day)
    return days.select(
        "symbol", "day", "open", "high", "low", "close", change.alias("change"), "ticks", "signals", standing.alias("advice")
    )


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many symbols trend up, down or neither in every window, each by its latest bar.

    A bar changes the counts only where its symbol's trend differs from the one before. The
    changes are added up per window, and only those sums, one for each window in time, are
    run through in order.
    """
    trends = ema_scan(feed_bars(checked_feed(spark, tables_dir, distinct=False), counts=False))
    fast, slow = F.col("ema_38"), F.col("ema_100")
    trend = F.when(fast > slow, "rising").when(fast < slow, "falling").otherwise("level")
    before = F.lag("trend").over(Window.partitionBy("symbol").orderBy("window_start"))
    moved = trends.select("symbol", "window_start", trend.alias("trend")).withColumn("before", before)
    kinds = ("rising", "falling", "level")
    changes = moved.groupBy("window_start").agg(
        *((F.count_if(F.col("trend") == k) - F.count_if(F.col("before") == k)).alias(k) for k in kinds)
    )
    in_time = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("window_start", *(F.sum(k).over(in_time).alias(k) for k in kinds))


def first_messages(messages: DataFrame) -> DataFrame:
    """Messages without those whose body, a JSON object, an earlier message had already.

    Null bodies and bodies that are no objects are never taken for replays.
    """
    replayable = json_fields(F.col("value")).isNotNull()
    own = [F.when(~replayable, F.col(c)).alias(f"_{c}") for c in MESSAGE_ID]
    rest = [c for c in FEED_SCHEMA.names if c not in ("value", *ARRIVAL_COLUMNS)]
    first = F.min(F.struct(*ARRIVAL_COLUMNS, *rest)).alias("_first")
    return messages.groupBy("value", *own).agg(first).select("value", "_first.*").select(*FEED_SCHEMA.names)


def topic_replay_removal(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tick topic anew without the messages that feed restarts published again.

    The number of messages left out is logged.
    """
    configure(spark)
    messages = read_messages(spark, tables_dir)
    path = out_dir or f"{new_work_dir(spark, 'clean_topic')}/messages"
    first_messages(messages).write.parquet(path)
    kept = spark.read.schema(FEED_SCHEMA).parquet(path)
    log.info("%d replayed messages dropped", messages.select(*MESSAGE_ID).distinct().count() - kept.count())
    return kept.select("partition", "offset", "timestamp", "key", "value")
