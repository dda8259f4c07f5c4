"""The review jobs against plain Python over the rows they are derived from."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tickwise.operators import validate
from tickwise.plans import outputs, review, trend
from tickwise.sources.feed import read_messages


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def ticks(spark, tables):
    """Checked ticks in arrival order."""
    rows = validate.validated(read_messages(spark, tables)).collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))


def gain(before, after):
    return after / before - 1 if before is not None and after is not None and before > 0 and after > 0 else None


def trades_of(spark, tables):
    opens = {(r.symbol, r.window_start): r.open for r in trend.bars_5m(spark, tables).collect()}
    series = defaultdict(list)
    for r in trend.crossover_advice(spark, tables).collect():
        series[r.symbol].append((r.window_start, r.advice))
    found = {}
    for symbol, bars in series.items():
        bars.sort(key=lambda bar: bar[0])
        held = None
        for (_, advice), (at, _) in zip(bars, bars[1:]):
            price = opens[symbol, at]
            if advice == "Buy" and held is None:
                held = at
                found[symbol, at] = (None, price, None, None)
            elif advice == "Sell" and held is not None:
                bought = found[symbol, held][1]
                found[symbol, held] = (at, bought, price, gain(bought, price))
                held = None
    return found


def test_backtest_and_span_search(spark, tables):
    expected = trades_of(spark, tables)
    rows = review.advice_backtest(spark, tables).collect()
    assert expected and len(rows) == len(expected)
    assert {(r.symbol, r.buy_time): (r.sell_time, r.buy_price, r.sell_price, r.gain) for r in rows} == expected

    spans = review.span_search(spark, tables).collect()
    symbols = Counter(r.symbol for r in spans)
    assert set(symbols) == {r.symbol for r in trend.bars_5m(spark, tables).select("symbol").distinct().collect()}
    assert set(symbols.values()) == {9}
    gains = defaultdict(list)
    for (symbol, _), trade in expected.items():
        if trade[3] is not None:
            gains[symbol].append(trade[3])
    signals = Counter(r.symbol for r in trend.trend_advice(spark, tables).collect())
    for r in spans:
        if (r.fast_span, r.slow_span) == (38, 100):
            mine = gains[r.symbol]
            assert (r.signals, r.trades, r.wins) == (signals[r.symbol], len(mine), sum(g > 0 for g in mine))
            assert r.mean_gain == (pytest.approx(sum(mine) / len(mine)) if mine else None)


def test_suspect_prices_and_false_signals(spark, tables, ticks):
    days = defaultdict(list)
    for r in ticks:
        if r.reject_reason is None:
            days[r.symbol, r.event_time.date()].append(r)
    expected = {}
    for rows in days.values():
        median = sorted(r.price for r in rows)[(len(rows) + 1) // 2 - 1]
        expected |= {(r.partition, r.offset): (r.price, median) for r in rows if abs(r.price - median) > 0.2 * abs(median)}
    rows = review.suspect_prices(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {(r.partition, r.offset): (r.price, r.median) for r in rows} == expected

    signals = review.false_signals(spark, tables).collect()
    advice = {(r.symbol, r.window_start): r.advice for r in trend.trend_advice(spark, tables).collect()}
    assert {(r.symbol, r.window_start): r.advice for r in signals if r.advice} == advice
    doubtful = {r.symbol for r in rows}
    assert all(r.advice == r.clean_advice for r in signals if r.symbol not in doubtful)
    if tables.endswith("odd"):  # the smallest regular tables hold no suspect price
        assert expected and any(r.advice != r.clean_advice for r in signals)


def test_advice_audit(spark, tables, ticks):
    closed = max(r.event_time for r in ticks if r.reject_reason is None) - dt.timedelta(seconds=10)
    expected = {
        (r.symbol, r.window_start): r.advice
        for r in trend.trend_advice_late_drop(spark, tables).collect()
        if dt.datetime.fromisoformat(r.window_end) <= closed
    }
    at = {(r.partition, r.offset): r.timestamp for r in read_messages(spark, tables, "advice_messages").collect()}
    published = defaultdict(list)
    for r in outputs.advisory_feed_read(spark, tables).collect():
        if not r.corrupt and None not in (r.symbol, r.window_start, r.advice):
            published[r.symbol, r.window_start].append((at[r.partition, r.offset], r.partition, r.offset, r.advice))
    rows = review.advice_audit(spark, tables).collect()
    assert len(rows) == len(expected.keys() | published.keys())
    for r in rows:
        key = r.symbol, r.window_start
        last = max(published[key])[3] if published[key] else None
        assert (r.expected, r.published, r.messages) == (expected.get(key), last, len(published[key]))
        status = "missing" if last is None else "unexpected" if key not in expected else "ok" if last == expected[key] else "differs"
        assert r.status == status


def test_note_price_move(spark, tables, ticks):
    prices = defaultdict(list)
    for nth, r in enumerate(ticks):
        if r.reject_reason is None:
            prices[r.symbol.lower()].append((r.event_time, nth, r.price))
    notes = spark.read.parquet(f"{tables}/stock_notes.parquet").distinct().collect()
    rows = review.note_price_move(spark, tables).collect()
    assert {(r.timestamp, r.symbol, r.type) for r in rows} == {(r.timestamp, r.symbol, r.type) for r in notes}
    assert len(rows) == len(notes)
    for r in rows:
        time = None
        for form in ("%d-%m-%Y %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%d-%m-%Y"):
            try:
                time = dt.datetime.strptime(r.timestamp, form)
            except ValueError:
                continue
        near = prices[r.symbol.lower()] if time else []
        before = max((p for p in near if p[0] <= time), default=(None,) * 3)[2]
        after = min((p for p in near if p[0] > time), default=(None,) * 3)[2]
        assert (r.note_time, r.price_before, r.price_after, r.move) == (time, before, after, gain(before, after))
