"""The signal board after a stop and restart, against the streamed signals and the validated ticks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwise.plans import streams, trend
from tickwise.streaming.board import SignalBoard


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_board_after_a_restart(spark, data_root, sf, tmp_path):
    tables, feed = f"{tmp_path}/tables", spark.read.parquet(f"{data_root}/{sf}/feed_messages.parquet")
    middle = feed.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    early, shown = F.unix_micros("timestamp") < middle, []
    for part in (feed.filter(early), feed.filter(~early)):
        part.coalesce(1).write.mode("append").parquet(f"{tables}/feed_messages.parquet")
        board = streams.stream_signal_board(spark, tables, f"{tmp_path}/board", shown.append).collect()
    signals = streams.stream_trend_advice(spark, f"{data_root}/{sf}").collect()
    assert Counter(shown) == Counter(f"{s.window_end} {s.advice} {s.symbol}" for s in signals)
    latest, count, price = {}, Counter(s.symbol for s in signals), {}
    for s in sorted(signals, key=lambda s: s.window_start):
        latest[s.symbol] = (s.advice, s.window_start, s.window_end)
    ticks = trend.checked_feed(spark, f"{data_root}/{sf}").filter("reject_reason is null")
    for t in ticks.orderBy("timestamp", "partition", "offset").collect():
        price[t.symbol] = (t.price, t.event_time)
    assert sorted(map(tuple, board)) == sorted((s, *latest[s], count[s], *price[s]) for s in latest)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    schema = "symbol string, advice string, window_start string, window_end string, signals long, last_price double, last_event_time timestamp, arrived struct<timestamp: timestamp, partition: int, offset: long>"
    rows = spark.createDataFrame([("A", "Buy", "1", "2", 1, None, None, None)], schema)
    shown = []
    for batch in (0, 1, 1, 2, 3):
        SignalBoard(f"{tmp_path}/board", shown.append)(rows, batch)
    board = SignalBoard(f"{tmp_path}/board").current(spark).collect()
    assert [r.signals for r in board] == [4] and len(shown) == 4


def test_a_live_topic_is_chosen_by_settings(spark, odd, monkeypatch):
    monkeypatch.setattr(streams, "kafka_stream", lambda spark, *topic: topic)
    assert streams._source(spark, odd) == f"{odd}/feed_messages.parquet"
    settings = {"spark.tickwise.topic.servers": "broker:9092", "spark.tickwise.topic.name": "ticks"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert streams._source(spark, odd) == ("broker:9092", "ticks")
    finally:
        for key in settings:
            spark.conf.unset(key)
