import pytest

from tests.compare import assert_same, duck
from tickwise.plans import trend, trend_sql


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_trend_advice_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    n = assert_same(trend.trend_advice(spark, d), duck(d), trend_sql.TREND_ADVICE_SQL, ["symbol", "window_start"])
    assert n > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tick_validate_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(trend.tick_validate(spark, d), duck(d), trend_sql.TICK_VALIDATE_SQL, ["partition", "offset"])


def test_bars_and_crossover_match_sql(spark, sf001):
    con = duck(sf001)
    assert_same(trend.bars_5m(spark, sf001), con, trend_sql.BARS_5M_SQL, ["symbol", "window_start"])
    assert_same(trend.crossover_advice(spark, sf001), con, trend_sql.CROSSOVER_ADVICE_SQL, ["symbol", "window_start"])


def test_quarantine_report_matches_sql(spark, odd):
    assert_same(
        trend.tick_quarantine_report(spark, odd), duck(odd), trend_sql.TICK_QUARANTINE_REPORT_SQL, ["reject_reason"]
    )


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_incremental_equals_full_run(spark, data_root, sf):
    from tickwise.plans.incremental import trend_advice_incremental

    d = f"{data_root}/{sf}"
    cols = ["symbol", "window_start", "window_end", "ema_38", "ema_100", "advice", "advice_timestamp"]
    got = sorted(trend_advice_incremental(spark, d).select(*cols).collect())
    want = sorted(trend.trend_advice(spark, d).select(*cols).collect())
    assert got == want


ORACLES = [
    ("price_series_dedup", "PRICE_SERIES_DEDUP_SQL", ["symbol", "ts_text", "price"]),
    ("ticker_filter", "TICKER_FILTER_SQL", ["partition", "offset"]),
    ("tick_watermark", "TICK_WATERMARK_SQL", ["partition", "offset"]),
    ("late_tick_drop", "LATE_TICK_DROP_SQL", ["partition", "offset"]),
    ("trend_advice_late_drop", "TREND_ADVICE_LATE_DROP_SQL", ["symbol", "window_start"]),
    ("result_format", "RESULT_FORMAT_SQL", ["symbol", "window_start"]),
]


@pytest.mark.parametrize("name,sql,keys", ORACLES)
def test_feed_jobs_match_sql(spark, odd, name, sql, keys):
    assert_same(getattr(trend, name)(spark, odd), duck(odd), getattr(trend_sql, sql), keys)
