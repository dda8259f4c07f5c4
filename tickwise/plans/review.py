"""Jobs that judge the signals and the feed: what the advice would have earned, which
signals rest on implausible prices, and whether files, topic and advice agree."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.parsing import ascii_lower
from tickwise.operators import lateness, validate
from tickwise.operators.bars import bars
from tickwise.operators.ema import ema_scan
from tickwise.operators.trades import change, trades
from tickwise.plans.files import file_ticks_checked
from tickwise.plans.trend import checked_feed, feed_bars, materialized_ticks, signals, trends_from_ticks
from tickwise.session import checkpoint_root, table_path
from tickwise.sources import files
from tickwise.sources.advice import advice_rows
from tickwise.sources.feed import ARRIVAL_COLUMNS, distinct_messages, read_messages

FAST_SPANS, SLOW_SPANS = (10, 20, 38), (50, 100, 200)
FAR = 0.2  # share of the day's median price beyond which a price is suspect
WATERMARK_MICROS = 10_000_000
NOTE_TIME_FORMATS = ("dd-MM-yyyy HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "dd-MM-yyyy")


def advice_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade that following the Buy and Sell signals would have made, with its gain."""
    b = feed_bars(checked_feed(spark, tables_dir, distinct=False), counts=False)
    return trades(ema_scan(b))


def span_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals, trades and gains per symbol for several pairs of moving-average spans.

    The bars are built once. They and the scans are saved, since each is read more than once.
    """
    checkpoint_root(spark)
    b = feed_bars(checked_feed(spark, tables_dir, distinct=False), counts=False).checkpoint()
    keys = ["symbol", "fast_span", "slow_span"]
    scans = reduce(
        DataFrame.union,
        (
            ema_scan(b, fast=fast, slow=slow).select(
                "symbol", F.lit(fast).alias("fast_span"), F.lit(slow).alias("slow_span"), "window_start", "open", "advice"
            )
            for fast, slow in product(FAST_SPANS, SLOW_SPANS)
        ),
    ).checkpoint()
    earned = trades(scans, keys).groupBy(*keys).agg(
        F.count("gain").alias("trades"), F.count_if(F.col("gain") > 0).alias("wins"), F.avg("gain").alias("mean_gain")
    )
    found = scans.groupBy(*keys).agg(F.count("advice").alias("signals")).join(earned, keys, "left")
    return found.fillna(0, ["trades", "wins"]).select(*keys, "signals", "trades", "wins", "mean_gain")


def with_day_median(ticks: DataFrame) -> DataFrame:
    """Add the exact median price of the tick's symbol and UTC day, and whether the price is far from it.

    The median is the price at the middle rank, the lower one of two. It comes from the
    count of each distinct price, so a busy symbol's ticks never meet in one task.
    """
    day = F.to_date("event_time")
    prices = ticks.groupBy("symbol", day.alias("day"), "price").count()
    of_day = Window.partitionBy("symbol", "day")
    ranked = prices.select(
        "symbol", "day", "price",
        F.sum("count").over(of_day.orderBy("price")).alias("upto"), F.sum("count").over(of_day).alias("n"),
    )
    medians = ranked.filter("2 * upto >= n").groupBy("symbol", "day").agg(F.min("price").alias("median"))
    far = F.abs(F.col("price") - F.col("median")) > F.lit(FAR) * F.abs("median")
    return ticks.withColumn("day", day).join(medians, ["symbol", "day"]).withColumn("suspect", far).drop("day")


def suspect_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks whose price is over a fifth away from the symbol's median price that day."""
    ticks = with_day_median(materialized_ticks(spark, tables_dir)).filter("suspect")
    return ticks.select("partition", "offset", "symbol", "event_time", "price", "median")


def false_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals from all ticks beside those without the suspect prices, to show which rest on them."""
    ticks = materialized_ticks(spark, tables_dir)
    plausible = with_day_median(ticks).filter("not suspect")
    every, clean = (
        signals(trends_from_ticks(t)).select("symbol", "window_start", F.col("advice").alias(name))
        for t, name in ((ticks, "advice"), (plausible, "clean_advice"))
    )
    return every.join(clean, ["symbol", "window_start"], "full")


def advice_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the published advice with signals recomputed from the ticks.

    Only windows that the watermark has closed are expected. A signal is ``missing``,
    ``unexpected``, ``differs`` or ``ok``; the last message published for it counts.
    """
    ticks = materialized_ticks(spark, tables_dir)
    newest = ticks.agg(F.max(F.unix_micros("event_time"))).first()[0] or 0
    trends = ema_scan(bars(lateness.stamp(ticks).filter(~F.col("late")), ARRIVAL_COLUMNS, counts=False))
    closed = trends.filter(F.unix_micros("window_end") <= newest - WATERMARK_MICROS)
    expected = signals(closed).select("symbol", "window_start", F.col("advice").alias("expected"))
    messages = advice_rows(distinct_messages(read_messages(spark, tables_dir, "advice_messages")))
    published = (
        messages.filter("not corrupt and symbol is not null and window_start is not null and advice is not null")
        .groupBy("symbol", "window_start")
        .agg(F.max_by("advice", F.struct(*ARRIVAL_COLUMNS)).alias("published"), F.count("*").alias("messages"))
    )
    status = (
        F.when(F.col("published").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("expected") != F.col("published"), "differs")
        .otherwise("ok")
    )
    both = expected.join(published, ["symbol", "window_start"], "full").fillna(0, ["messages"])
    return both.select("symbol", "window_start", "expected", "published", "messages", status.alias("status"))


def feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and trading day, the ticks of the landed files that the topic lacks or has too often."""
    topic = validate.priced_ticks(checked_feed(spark, tables_dir))
    landed = files.distinct_lines(validate.priced_ticks(file_ticks_checked(files.read_lines(spark, tables_dir))))
    point = ["symbol", "ts_text", "price"]
    f, t = F.col("f"), F.col("t")
    points = (
        landed.select(*point, F.lit(1).alias("f"), F.lit(0).alias("t"))
        .union(topic.select(*point, F.lit(0), F.lit(1)))
        .groupBy(*point)
        .agg(F.sum("f").alias("f"), F.sum("t").alias("t"))
    )
    return points.groupBy("symbol", F.substring_index("ts_text", " ", 1).alias("trading_day")).agg(
        F.sum("f").alias("file_ticks"),
        F.sum("t").alias("topic_ticks"),
        F.sum(F.greatest(f - t, F.lit(0))).alias("missing"),
        F.sum(F.greatest(t - f, F.lit(0))).alias("surplus"),
    )


def _minute(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 60)


def prices_around(notes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add price_before and price_after to notes (root, note_time): the nearest ticks at or
    before, and after, the note's time. ``root`` is the symbol in lower case.

    Ticks in the note's own minute are compared one by one. Beyond it, the first and last
    price of each minute decide, so the ordered scan grows with time, not with ticks.
    """
    ticks = ticks.select(
        ascii_lower(F.col("symbol")).alias("root"), "price", "event_time",
        _minute(F.col("event_time")).alias("minute"), F.struct("event_time", *ARRIVAL_COLUMNS).alias("order"),
    )
    notes = notes.withColumn("minute", _minute(F.col("note_time")))
    minutes = ticks.groupBy("root", "minute").agg(
        F.min_by("price", "order").alias("_first"), F.max_by("price", "order").alias("_last")
    )
    until = F.col("event_time") <= F.col("note_time")
    same = notes.select("root", "minute", "note_time").distinct().join(ticks, ["root", "minute"])
    same = same.groupBy("root", "note_time").agg(
        F.max_by("price", F.when(until, F.col("order"))).alias("_before"),
        F.min_by("price", F.when(~until, F.col("order"))).alias("_after"),
    )
    # Each window sees the minutes strictly before, or strictly after, the note's.
    line = notes.withColumn("_note", F.lit(True)).unionByName(minutes, allowMissingColumns=True).withColumn("_back", -F.col("minute"))
    earlier, later = (
        Window.partitionBy("root").orderBy(c).rangeBetween(Window.unboundedPreceding, -1) for c in ("minute", "_back")
    )
    line = line.withColumn("_last", F.last("_last", True).over(earlier)).withColumn("_first", F.last("_first", True).over(later))
    dated = F.col("note_time").isNotNull()
    return (
        line.filter("_note")
        .join(same, ["root", "note_time"], "left")
        .withColumn("price_before", F.when(dated, F.coalesce("_before", "_last")))
        .withColumn("price_after", F.when(dated, F.coalesce("_after", "_first")))
        .select(*(c for c in notes.columns if c != "minute"), "price_before", "price_after")
    )


def note_price_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each annotation note with the last price before it, the first one after it, and the move."""
    ticks = materialized_ticks(spark, tables_dir)
    notes = spark.read.parquet(table_path(tables_dir, "stock_notes")).select("timestamp", "symbol", "type").distinct()
    time = F.coalesce(*(F.try_to_timestamp("timestamp", F.lit(f)) for f in NOTE_TIME_FORMATS))
    placed = prices_around(notes.select("*", time.alias("note_time"), ascii_lower(F.col("symbol")).alias("root")), ticks)
    return placed.withColumn("move", change("price_before", "price_after")).drop("root")
