"""Every job that drops late ticks reports how many, equal to a count over the stamped ticks."""

import logging

from pyspark.sql import functions as F

from tickwise.operators.bars import window_end
from tickwise.plans import streams, trend
from tickwise.streaming.ticks import TickLanding


def total(landing, spark, column):
    return landing.batch_stats(spark).agg(F.sum(column)).first()[0]


def test_batch_job_logs_dropped_ticks(spark, odd, caplog):
    late = trend.late_tick_drop(spark, odd).count()
    with caplog.at_level(logging.INFO, "tickwise.plans.trend"):
        trend.trend_advice_late_drop(spark, odd)
    assert late > 0 and f"{late} ticks dropped as late" in caplog.text


def test_sliding_stream_counts_dropped_pairs(spark, odd, tmp_path):
    streams.stream_sliding_trend_advice(spark, odd, str(tmp_path))
    pairs = trend.stamped_ticks(spark, odd).select("watermark", F.window("event_time", "5 minutes", "1 minute").alias("w"))
    landing = TickLanding(f"{tmp_path}/ticks")
    assert total(landing, spark, "late_pairs") == pairs.filter("w.end <= watermark").count() > 0
    assert total(landing, spark, "late_ticks") == trend.late_tick_drop(spark, odd).count()
