"""Trend advice: per symbol, 5-minute bars of the tick topic, fast and slow
moving averages of the closes, and Buy/Sell advice where they cross."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parsing import event_time, split_symbol, window_text
from tickwise.operators import lateness, validate
from tickwise.operators.bars import FIVE_MINUTES, ONE_MINUTE, bars
from tickwise.operators.ema import ema_scan, with_advice_time
from tickwise.session import checkpoint_root, configure, new_work_dir
from tickwise.sources.feed import ARRIVAL_COLUMNS, distinct_messages, read_messages

log = logging.getLogger(__name__)

SIGNAL_COLUMNS = ["symbol", "window_start", "window_end", "ema_38", "ema_100", "advice", "advice_timestamp"]


def checked_feed(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    configure(spark)
    return validate.validated(read_messages(spark, tables_dir), distinct)


def feed_bars(
    checked: DataFrame, size: str = FIVE_MINUTES, slide: str | None = None, counts: bool = True
) -> DataFrame:
    return bars(validate.valid_ticks(checked), ARRIVAL_COLUMNS, size=size, slide=slide, counts=counts)


def signals(trends: DataFrame) -> DataFrame:
    """Advice rows in the result layout: bounds as text, advice time in epoch ms."""
    t = with_advice_time(trends).filter(F.col("advice").isNotNull())
    return t.select(
        "symbol",
        window_text(F.col("window_start")).alias("window_start"),
        window_text(F.col("window_end")).alias("window_end"),
        "ema_38",
        "ema_100",
        "advice",
        "advice_timestamp",
    )


def trends_from_ticks(ticks: DataFrame, order=ARRIVAL_COLUMNS, size: str = FIVE_MINUTES, slide=None) -> DataFrame:
    return ema_scan(bars(ticks, order, size=size, slide=slide, counts=False))


# ---- jobs -------------------------------------------------------------------


def tick_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable message's tick fields as text, before validation."""
    configure(spark)
    n = validate.normalize(distinct_messages(read_messages(spark, tables_dir)))
    return n.filter(~F.col("corrupt")).select("partition", "offset", "symbol", "sec_type", "last", "ts_text")


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message body as a name -> text map, flagged when not a JSON object."""
    configure(spark)
    d = validate.decode(distinct_messages(read_messages(spark, tables_dir)))
    return d.select("partition", "offset", "fields", "corrupt")


def tick_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with typed tick fields and at most one reject reason."""
    return checked_feed(spark, tables_dir).select(*validate.VALIDATE_COLUMNS)


def tick_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages and distinct symbols per reject reason."""
    return validate.quarantine_report(checked_feed(spark, tables_dir))


def event_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct tick time text of the feed with the event time it denotes."""
    texts = tick_normalize(spark, tables_dir).select("ts_text").filter(F.col("ts_text").isNotNull()).distinct()
    ts = event_time(F.col("ts_text"))
    return texts.select("ts_text", ts.alias("event_time"), ts.isNotNull().alias("readable"))


def symbol_exchange_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct tick ID split into symbol root and exchange suffix."""
    ids = tick_normalize(spark, tables_dir).select(F.col("symbol").alias("id")).filter(F.col("id").isNotNull())
    ids = ids.distinct()
    root, exchange = split_symbol(F.col("id"))
    return ids.select("id", root.alias("root"), exchange.alias("exchange"))


def bars_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars per symbol with open, close (by arrival) and tick count."""
    return feed_bars(checked_feed(spark, tables_dir))


def sliding_5m_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars advancing every minute."""
    return feed_bars(checked_feed(spark, tables_dir), slide=ONE_MINUTE)


def crossover_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5-minute bar with both averages and its advice, for charting."""
    b = feed_bars(checked_feed(spark, tables_dir), counts=False)
    t = with_advice_time(ema_scan(b))
    return t.select("symbol", "window_start", "window_end", "close", "ema_38", "ema_100", "advice", "advice_timestamp")


def trend_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy/Sell signals where the 38- and 100-bar averages of closes cross.

    Only the last-arriving price of a window matters, and redelivered copies
    are identical, so copies need no separate de-duplication shuffle.
    """
    b = feed_bars(checked_feed(spark, tables_dir, distinct=False), counts=False)
    return signals(ema_scan(b))


def result_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window result in the main job's document layout, with placeholders."""
    t = crossover_advice(spark, tables_dir)
    return t.select(
        "symbol",
        window_text(F.col("window_start")).alias("window_start"),
        window_text(F.col("window_end")).alias("window_end"),
        F.coalesce(F.col("ema_38"), F.lit(0.0)).alias("ema_38"),
        F.coalesce(F.col("ema_100"), F.lit(0.0)).alias("ema_100"),
        F.coalesce(F.col("advice"), F.lit("")).alias("advice"),
        F.coalesce(F.col("advice_timestamp"), F.lit(-1).cast("long")).alias("advice_timestamp"),
    )


def sliding_trend_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals over sliding 5-minute windows every minute, one EMA step per window."""
    b = feed_bars(checked_feed(spark, tables_dir, distinct=False), slide=ONE_MINUTE, counts=False)
    return signals(ema_scan(b))


def ema_open_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both averages per bar, seeded with the first bar's open."""
    b = feed_bars(checked_feed(spark, tables_dir, distinct=False), counts=False)
    return ema_scan(b, seed="open").select("symbol", "window_start", "ema_38", "ema_100")


def snapshot(trends: DataFrame) -> DataFrame:
    """The averages each symbol holds after its last bar, and its bar count."""
    last = F.struct("window_start", "close", "ema_38", "ema_100")
    return trends.groupBy("symbol").agg(
        F.max_by(last, "window_start").alias("_last"), F.count(F.lit(1)).alias("bars")
    ).select(
        "symbol",
        F.col("_last.window_start").alias("last_window_start"),
        F.col("_last.close").alias("last_close"),
        F.col("_last.ema_38").alias("ema_38"),
        F.col("_last.ema_100").alias("ema_100"),
        "bars",
    )


def ema_state_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the per-symbol average state after all bars."""
    b = feed_bars(checked_feed(spark, tables_dir, distinct=False), counts=False)
    snap = snapshot(ema_scan(b))
    path = out_dir or f"{new_work_dir(spark, 'ema_state')}/snapshot"
    snap.write.parquet(path)
    return spark.read.parquet(path)


# ---- lateness -----------------------------------------------------------------


def materialized_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks, decoded once and saved to the checkpoint folder.

    The watermark reads the ticks twice (a per-block maximum, then each block
    in order); saving the narrow checked columns keeps the JSON decode from
    running twice.
    """
    checkpoint_root(spark)
    return validate.valid_ticks(checked_feed(spark, tables_dir)).checkpoint(eager=True)


def stamped_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.stamp(materialized_ticks(spark, tables_dir))


def tick_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid tick with the 10-second watermark at its arrival and its lateness."""
    s = stamped_ticks(spark, tables_dir)
    return s.select("partition", "offset", "symbol", "event_time", "watermark", "behind", "late")


def late_tick_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticks a 10-second watermark drops because their window had closed."""
    s = stamped_ticks(spark, tables_dir).filter(F.col("late"))
    return s.select("partition", "offset", "symbol", "event_time", "window_end", "watermark")


def trend_advice_late_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signals with the stream's late-tick drop on, for auditing live output.

    The number of ticks dropped as late is logged.  It is observed while the bars of the
    other ticks are written.
    """
    dropped = Observation("late_ticks")
    ticks = stamped_ticks(spark, tables_dir).observe(dropped, F.count_if(F.col("late")).alias("ticks"))
    path = f"{new_work_dir(spark, 'on_time_bars')}/bars"
    on_time = bars(ticks.filter(~F.col("late")), ARRIVAL_COLUMNS, counts=False)
    on_time.write.parquet(path)
    log.info("%d ticks dropped as late", dropped.get["ticks"])
    return signals(ema_scan(spark.read.schema(on_time.schema).parquet(path)))


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how far ticks trail the newest event time seen, to pick a delay."""
    return lateness.lateness_summary(materialized_ticks(spark, tables_dir))


def ticker_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced ticks of the watched symbols, exact and case-sensitive."""
    from tickwise.plans.history import watched_symbols

    checked = validate.priced_ticks(checked_feed(spark, tables_dir))
    watch = watched_symbols(spark, tables_dir).select("symbol").distinct()
    sel = checked.join(watch, "symbol", "left_semi")
    return sel.select("partition", "offset", "symbol", "ts_text", "price")


def price_series_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (symbol, time text, price) points of the priced ticks."""
    checked = validate.priced_ticks(checked_feed(spark, tables_dir, distinct=False))
    return checked.select("symbol", "ts_text", "price").distinct()

