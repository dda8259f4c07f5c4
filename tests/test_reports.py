"""Day report, market breadth and replay removal against plain Python, and totals over ranges."""

import json
import logging
from collections import Counter, defaultdict

import pytest

from tickwise.operators.sequence import running_total
from tickwise.plans import reports, trend


def by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_day_report(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    bars = by(sorted(trend.bars_5m(spark, tables).collect(), key=lambda r: r.window_start), lambda r: r.symbol)
    ticks = by(trend.checked_feed(spark, tables).filter("reject_reason is null").collect(), lambda r: (r.symbol, r.event_time.date()))
    signals = by(sorted(trend.trend_advice(spark, tables).collect(), key=lambda r: r.window_start), lambda r: r.symbol)
    want = []
    for symbol, all_bars in bars.items():
        before = None
        for day, some in by(all_bars, lambda r: r.window_start.date()).items():
            prices = [t.price for t in ticks[symbol, day]]
            close = some[-1].close
            change = close / before - 1 if before and before > 0 and close > 0 else None
            told = [s for s in signals[symbol] if s.window_start[:10] <= str(day)]
            today = sum(s.window_start[:10] == str(day) for s in told)
            want.append((symbol, day, some[0].open, max(prices), min(prices), close, change, len(prices), today, told[-1].advice if told else None))
            before = close
    key = lambda row: row[:2]
    assert sorted(map(tuple, reports.day_report(spark, tables).collect()), key=key) == sorted(want, key=key)


def test_market_breadth(spark, odd):
    latest, want = {}, []
    for start, bars in sorted(by(trend.crossover_advice(spark, odd).collect(), lambda r: r.window_start).items()):
        latest |= {b.symbol: (b.ema_38 > b.ema_100) - (b.ema_38 < b.ema_100) for b in bars}
        count = Counter(latest.values())
        want.append((start, count[1], count[-1], count[0]))
    assert sorted(map(tuple, reports.market_breadth(spark, odd).collect())) == want


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except (TypeError, ValueError):
        return False


def test_replays_are_dropped_once(spark, odd, tmp_path, caplog):
    rows = {(r.timestamp, r.partition, r.offset): r for r in spark.read.parquet(f"{odd}/feed_messages.parquet").collect()}
    seen, want = set(), []
    for _, r in sorted(rows.items()):
        if not is_object(r.value) or r.value not in seen:
            want.append((r.partition, r.offset, r.timestamp, r.key, r.value))
        seen.add(r.value)
    with caplog.at_level(logging.INFO, "tickwise.plans.reports"):
        got = reports.topic_replay_removal(spark, odd, f"{tmp_path}/feed_messages.parquet")
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert f"{len(rows) - len(want)} replayed messages dropped" in caplog.text
    again = reports.topic_replay_removal(spark, str(tmp_path))
    assert again.count() == len(want)


def test_running_total_over_ranges(spark):
    rows = [(f"f{i % 7}", i, i % 5) for i in range(500)]
    got = running_total(spark.createDataFrame(rows, "a string, b int, n int"), ["a", "b"], "n", "before")
    total, want = 0, []
    for a, b, n in sorted(rows):
        want.append((a, b, n, total))
        total += n
    assert sorted(map(tuple, got.collect())) == want
