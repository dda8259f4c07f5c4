"""Streams must end equal to the batch jobs that state their result."""

import pyspark.sql.functions as F
import pytest

from tickwise.plans import history, streams, trend
from tickwise.streaming.trend import read_sink


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def closed(spark, d):
    """Largest valid event time minus the delay: windows ending by then are emitted."""
    t = trend.tick_watermark(spark, d)
    return t.agg(F.max("event_time")).first()[0]


SIGNAL = ["symbol", "window_start", "window_end", "ema_38", "ema_100", "advice"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_stream_trend_advice_equals_batch_with_late_drop(spark, data_root, sf):
    import datetime as dt

    d = f"{data_root}/{sf}"
    limit = (closed(spark, d) - dt.timedelta(seconds=10)).strftime("%Y-%m-%d %H:%M:%S")
    batch = trend.trend_advice_late_drop(spark, d).filter(F.col("window_end") <= F.lit(limit))
    got = streams.stream_trend_advice(spark, d)
    assert rows(got, SIGNAL) == rows(batch, SIGNAL)
    assert got.filter(F.col("advice_timestamp").isNull()).count() == 0


def test_stream_tick_validate_equals_batch(spark, odd):
    cols = ["partition", "offset", "symbol", "sec_type", "ts_text", "event_time", "price", "reject_reason"]
    assert rows(streams.stream_tick_validate(spark, odd), cols) == rows(trend.tick_validate(spark, odd), cols)


def test_stream_ticker_history_equals_batch(spark, odd):
    cols = ["index_name", "doc_id", "timestamp", "last_price"]
    assert rows(streams.stream_ticker_history(spark, odd), cols) == rows(history.ticker_history(spark, odd), cols)


def test_message_stream_source_keeps_each_message_once(spark, odd):
    got = streams.message_stream_source(spark, odd)
    raw = spark.read.parquet(f"{odd}/feed_messages.parquet")
    assert got.count() == raw.select("partition", "offset").distinct().count()
    assert got.select("partition", "offset").distinct().count() == got.count()


def test_restart_equals_one_run(spark, sf0001, tmp_path):
    """Feed the topic in three arrival-order slices with a stop after each."""
    import datetime as dt

    from tickwise.plans.streams import TickStreams

    feed = spark.read.parquet(f"{sf0001}/feed_messages.parquet")
    ts = feed.select(F.unix_micros("timestamp").alias("t"))
    q1, q2 = ts.approxQuantile("t", [0.3, 0.7], 0.0)
    source = str(tmp_path / "topic")
    root = str(tmp_path / "run")
    t = F.unix_micros("timestamp")
    slices = [feed.filter(t < q1), feed.filter((t >= q1) & (t < q2)), feed.filter(t >= q2)]
    for i, part in enumerate(slices):
        part.coalesce(1).write.parquet(f"{source}/slice={i}")
        s = TickStreams(spark, source, root)
        s.land()
        s.signals()
    got = read_sink(spark, f"{root}/signals")
    limit = (closed(spark, sf0001) - dt.timedelta(seconds=10)).strftime("%Y-%m-%d %H:%M:%S")
    want = trend.trend_advice_late_drop(spark, sf0001).filter(F.col("window_end") <= F.lit(limit))
    assert got.count() == got.select("symbol", "window_start").distinct().count()
    assert rows(got, SIGNAL) == rows(want, SIGNAL)


def test_stream_sliding_equals_batch_with_per_window_drop(spark, sf0001):
    import datetime as dt

    from tickwise.operators.ema import ema_scan
    from tickwise.plans.trend import signals

    stamped = trend.stamped_ticks(spark, sf0001)
    w = F.window("event_time", "5 minutes", "1 minute")
    pairs = stamped.select("*", w.alias("w")).filter(
        F.col("watermark").isNull() | (F.col("w.end") > F.col("watermark"))
    )
    arrival = F.struct("timestamp", "partition", "offset")
    bars = pairs.groupBy("symbol", "w").agg(F.max_by("price", arrival).alias("close")).select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "close"
    )
    limit = (closed(spark, sf0001) - dt.timedelta(seconds=10)).strftime("%Y-%m-%d %H:%M:%S")
    want = signals(ema_scan(bars)).filter(F.col("window_end") <= F.lit(limit))
    got = streams.stream_sliding_trend_advice(spark, sf0001)
    assert rows(got, SIGNAL) == rows(want, SIGNAL)


def test_advice_publish_carries_each_signal_once(spark, sf0001):
    import json

    got = streams.advice_publish(spark, sf0001)
    msgs = [(r.key, r.window_start, json.loads(r.value)) for r in got.collect()]
    assert len({(k, w) for k, w, _ in msgs}) == len(msgs)
    want = {(r.symbol, r.window_start): (r.window_end, r.ema_38, r.ema_100, r.advice)
            for r in streams.stream_trend_advice(spark, sf0001).collect()}
    have = {(k, w): (v["window_end"], v["ema_38"], v["ema_100"], v["advice"]) for k, w, v in msgs}
    assert have == want
    assert all(v["symbol"] == k and isinstance(v["advice_timestamp"], int) for k, _, v in msgs)


def test_stream_tumbling_equals_batch_bars_of_on_time_ticks(spark, sf0001):
    import datetime as dt

    from tickwise.operators.bars import bars

    limit = closed(spark, sf0001) - dt.timedelta(seconds=10)
    stamped = trend.stamped_ticks(spark, sf0001)
    want = bars(stamped.filter(~F.col("late")), ["timestamp", "partition", "offset"]).filter(
        F.col("window_end") <= F.lit(limit)
    )
    cols = ["symbol", "window_start", "window_end", "open", "close", "ticks"]
    assert rows(streams.stream_tumbling_5m(spark, sf0001), cols) == rows(want, cols)


def test_stream_price_series_upsert_equals_batch(spark, sf0001):
    cols = ["index_name", "doc_id", "timestamp", "last_price"]
    got = streams.stream_price_series_upsert(spark, sf0001)
    assert rows(got, cols) == rows(history.price_series_upsert(spark, sf0001), cols)


def test_stream_advisory_feed_equals_batch(spark, odd):
    from tickwise.plans import outputs

    cols = ["partition", "offset", "symbol", "window_start", "window_end", "ema_38", "ema_100", "advice",
            "advice_timestamp", "corrupt"]
    assert rows(streams.stream_advisory_feed_read(spark, odd), cols) == rows(outputs.advisory_feed_read(spark, odd), cols)


def test_stream_fanout_and_document_sink(spark, sf0001):
    from tickwise.operators.validate import VALIDATE_COLUMNS

    shared = streams.stream_fanout(spark, sf0001)
    want = trend.tick_validate(spark, sf0001).filter(
        F.col("reject_reason").isNull() | (F.col("reject_reason") == "bad_time")
    )
    assert rows(shared, VALIDATE_COLUMNS) == rows(want, VALIDATE_COLUMNS)
    docs = streams.stream_ema_document_sink(spark, sf0001)
    assert rows(docs, SIGNAL) == rows(streams.stream_trend_advice(spark, sf0001), SIGNAL)
