"""Properties of the moving-average scan over generated bars."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators.ema import ema_scan

prices = st.lists(st.integers(min_value=1, max_value=100_000).map(lambda c: c / 100), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=prices, b=prices)
def test_scan_is_bounded_and_independent_of_partitioning(spark, a, b):
    start = dt.datetime(2025, 11, 3, 9, 0)
    rows = [
        (sym, start + dt.timedelta(minutes=5 * i), c, c)
        for sym, closes in (("A.FR", a), ("B.NL", b))
        for i, c in enumerate(closes)
    ]
    bars = spark.createDataFrame(rows, "symbol string, window_start timestamp, open double, close double")
    one = {(r.symbol, r.window_start): (r.ema_38, r.ema_100, r.advice) for r in ema_scan(bars, partitions=1).collect()}
    four = {(r.symbol, r.window_start): (r.ema_38, r.ema_100, r.advice) for r in ema_scan(bars, partitions=4).collect()}
    assert one == four
    for sym, closes in (("A.FR", a), ("B.NL", b)):
        for i in range(len(closes)):
            lo, hi = min(closes[: i + 1]), max(closes[: i + 1])
            f, s, advice = one[(sym, start + dt.timedelta(minutes=5 * i))]
            eps = 1e-9 * hi
            assert lo - eps <= f <= hi + eps and lo - eps <= s <= hi + eps
            if i == 0:
                assert advice is None and f == s == closes[0]
