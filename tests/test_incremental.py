"""Signals updated slice by slice equal a full run, and dates that no slice touches keep their files."""

from pathlib import Path

from pyspark.sql import functions as F

from tickwise.plans import trend
from tickwise.plans.incremental import TrendTables


def files(root):
    return {p.name for p in Path(root).rglob("*.parquet")}


def test_three_slices_equal_one_run(spark, odd, tmp_path):
    feed = spark.read.parquet(f"{odd}/feed_messages.parquet")
    at = F.unix_micros("timestamp")
    low, high = feed.select(at.alias("t")).approxQuantile("t", [0.4, 0.9], 0.0)
    tables = TrendTables(spark, str(tmp_path))
    assert tables.signals().count() == 0
    for part in (at < low, (at >= low) & (at < high), at >= high, at < 0):
        tables.fold(feed.filter(part))
    assert sorted(tables.signals().collect()) == sorted(trend.trend_advice(spark, odd).collect())
    assert set(tables.dates().values()) <= {0, 1, 2}


def test_other_dates_keep_their_files(spark, tmp_path):
    from tests.test_rules import feed

    days = [feed(spark, [("AAA.FR", f"{h}:00:00.000", str(h * 3 % 7 + 1)) for h in range(9, 17)])]
    for date in ("09-11-2021", "10-11-2021"):
        days.append(days[0].withColumn("value", F.replace(F.col("value"), F.lit("08-11-2021"), F.lit(date))))
    tables = TrendTables(spark, str(tmp_path))
    tables.fold(days[0].union(days[1]))
    before = files(tmp_path)
    tables.fold(days[2])
    assert tables.dates() == {"2021-11-08": 0, "2021-11-09": 0, "2021-11-10": 1}
    assert before < files(tmp_path) and tables.trends().count() == 24
