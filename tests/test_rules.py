"""Rules checked on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickwise.functions.parsing import decimal_price, event_time, shortest_decimal, split_symbol
from tickwise.operators import lateness, validate
from tickwise.operators.bars import bars
from tickwise.operators.ema import BREAKOUT_LABELS, ema_scan
from tickwise.sinks.bulk import BulkRefused, send_batches
from tickwise.sources.feed import ARRIVAL_COLUMNS, FEED_SCHEMA

T0 = dt.datetime(2026, 1, 5, 7, 0, 0)


def feed(spark, ticks):
    """Messages in arrival order from (ID, Trading time, Last) on 08-11-2021.

    The ticks are made up for the test."""
    rows = []
    for i, (sym, tt, last) in enumerate(ticks):
        body = json.dumps({"ID": sym, "SecType": "E", "Date": "08-11-2021", "Last": last, "Trading time": tt})
        rows.append((None, body, "market_ticks", 0, i, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, FEED_SCHEMA)


# Made-up ticks: open, a close that is not the latest event time, a window
# boundary, a second symbol, a late tick, a gap and two crossings.
GOLDEN = [
    ("AAA.FR", "09:00:01.000", "9"),
    ("AAA.FR", "09:04:59.999", "11"),
    ("AAA.FR", "09:04:55.000", "10"),
    ("BBB.NL", "09:04:58.000", "50"),
    ("AAA.FR", "09:05:00.000", "12"),
    ("BBB.NL", "09:06:00.000", "40"),
    ("AAA.FR", "09:03:00.000", "99"),
    ("AAA.FR", "09:11:00.000", "8"),
    ("AAA.FR", "09:31:00.000", "8"),
    ("AAA.FR", "09:36:00.000", "20"),
]


def test_golden_trend_with_late_drop(spark):
    checked = validate.validated(feed(spark, GOLDEN))
    stamped = lateness.stamp(validate.valid_ticks(checked))
    late = {r.offset for r in stamped.filter("late").collect()}
    assert late == {6}
    b = bars(stamped.filter(~F.col("late")), ARRIVAL_COLUMNS)
    got = {
        (r.symbol, r.window_start.strftime("%H:%M")): (r.close, r.ema_38, r.ema_100, r.advice)
        for r in ema_scan(b).collect()
    }
    assert got == {
        ("AAA.FR", "09:00"): (10.0, 10.0, 10.0, None),
        ("AAA.FR", "09:05"): (12.0, 10.102564102564102, 10.03960396039604, "Buy"),
        ("AAA.FR", "09:10"): (8.0, 9.994740302432609, 9.999215763160475, "Sell"),
        ("AAA.FR", "09:30"): (8.0, 9.892445927948886, 9.959627332206802, None),
        ("AAA.FR", "09:35"): (20.0, 10.410782034207918, 10.158446592955181, "Buy"),
        ("BBB.NL", "09:00"): (50.0, 50.0, 50.0, None),
        ("BBB.NL", "09:05"): (40.0, 49.48717948717948, 49.801980198019805, "Sell"),
    }


def test_open_seed_and_flat_prices(spark):
    rows = [("S", dt.datetime(2021, 1, 1, 9, 0), 13.0, 10.0), ("S", dt.datetime(2021, 1, 1, 9, 5), 12.0, 12.0)]
    b = spark.createDataFrame(rows, "symbol string, window_start timestamp, open double, close double")
    out = sorted(ema_scan(b, seed="open", labels=BREAKOUT_LABELS).collect(), key=lambda r: r.window_start)
    assert [(r.ema_38, r.ema_100, r.advice) for r in out] == [
        (13.0, 13.0, None),
        (12.948717948717947, 12.98019801980198, "Bearish Breakout"),
    ]
    assert sorted(ema_scan(b).collect(), key=lambda r: r.window_start)[1].advice == "Buy"
    for price, want in ((10.0, [None, None, None]), (100.0, [None, "Sell", None])):
        flat = spark.createDataFrame(
            [("F", dt.datetime(2021, 1, 1, 9, 5 * i), price, price) for i in range(3)],
            "symbol string, window_start timestamp, open double, close double",
        )
        got = [r.advice for r in sorted(ema_scan(flat).collect(), key=lambda r: r.window_start)]
        assert got == want


def test_symbols_do_not_affect_each_other(spark):
    both = spark.createDataFrame(
        [(s, dt.datetime(2021, 1, 1, 9, 5 * i), float(p), float(p)) for s in "AB" for i, p in enumerate([5, 7, 3, 9])],
        "symbol string, window_start timestamp, open double, close double",
    )
    together = {(r.symbol, r.window_start): r.ema_38 for r in ema_scan(both, partitions=1).collect()}
    alone = {(r.symbol, r.window_start): r.ema_38 for r in ema_scan(both.filter("symbol = 'A'")).collect()}
    assert all(together[k] == v for k, v in alone.items())


PRICE_CASES = [
    ("0", 0.0), ("-1", -1.0), (" 1.5 ", 1.5), ("1e2", 100.0), (".5", 0.5), ("1.25e1", 12.5),
    ("abc", None), (" ", None), ("1d", None), ("nan", None), ("inf", None), ("1e999", None), ("N/A", None),
]


def test_price_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "t string")
    got = dict(df.select("t", decimal_price(F.col("t")).alias("p")).collect())
    assert got == dict(PRICE_CASES)


TIME_CASES = [
    ("8-1-2021 9:0:1.5", dt.datetime(2021, 1, 8, 9, 0, 1, 500000)),
    ("08-11-2021 09:00:01.1234", dt.datetime(2021, 11, 8, 9, 0, 1, 123000)),
    ("08-11-2021 09:00:01", None),
    ("08-11-2021 09:00:01.1234567", None),
    ("31-02-2021 09:00:00.000", None),
    ("08-11-2021 25:61:00.000", None),
    ("2025-11-05 09:00:00.000", None),
    (" 09:00:00.000", None),
]


def test_arrival_time_falls_back(spark):
    from tickwise.functions.parsing import arrival_time

    df = spark.createDataFrame([("2021-11-08T09:00:01.250",), ("not a time",)], "t string")
    got = [r[0] for r in df.select(arrival_time(F.col("t"), F.lit(T0).cast("timestamp"))).collect()]
    assert got == [dt.datetime(2021, 11, 8, 9, 0, 1, 250000), T0]


def test_time_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = dict(df.select("t", event_time(F.col("t")).alias("e")).collect())
    assert got == dict(TIME_CASES)


def test_reject_reasons_first_failure_wins(spark):
    # Made-up bodies covering each check.
    bodies = [
        '{"ID": "A.FR", "SecType": "E", "Last": "abc", "Trading time": "bad"}',
        '{"ID": "", "SecType": "E", "Last": "abc"}',
        '{bad',
        "[1]",
        None,
        '{"Id": "A.FR", "SecType": "E", "Last": "1"}',
        '{"ID": "A.FR", "SecType": "E", "Last": 0, "Date": "08-11-2021", "Trading time": "09:00:00.1"}',
        '{"ID": "A.FR", "SecType": "E", "Last": "2", "Date": "08-11-2021", "Trading date": "", "Trading time": "9:0:0.1"}',
        '{"ID": "A.FR", "SecType": "E", "Last": "2", "Trading date": "08-11-2021"}',
    ]
    rows = [(None, b, "t", 0, i, T0) for i, b in enumerate(bodies)]
    out = validate.validated(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("offset").collect()
    assert [r.reject_reason for r in out] == [
        "bad_price", "missing_field", "bad_json", "bad_json", "bad_json", "missing_field", None, None, "bad_time",
    ]
    assert out[6].price == 0.0 and out[7].ts_text == "08-11-2021 9:0:0.1"
    assert out[8].ts_text == "08-11-2021 "


def test_symbol_split_and_shortest_decimal(spark):
    ids = spark.createDataFrame([(x,) for x in [" AAA.FR\t", "AAA", "A.B.FR", ".FR", "aaa.fr"]], "id string")
    root, ex = split_symbol(F.col("id"))
    got = [tuple(r) for r in ids.select(root, ex).collect()]
    assert got == [("AAA", "FR"), (None, None), (None, None), ("", "FR"), ("aaa", "fr")]
    vals = [12.5, 100.0, 1e7, 12345678.25, 1e-4, 1.5e-7, 0.001, -2e8, 0.1 + 0.2]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    texts = [r[0] for r in df.select(shortest_decimal(F.col("v"))).collect()]
    assert texts == ["12.5", "100.0", "10000000.0", "12345678.25", "0.0001", "0.00000015", "0.001",
                     "-200000000.0", "0.30000000000000004"]
    assert [float(t) for t in texts] == vals


def test_bulk_batches_fail_on_refused_item():
    sent = []

    def ok(body):
        sent.append(body.count("\n"))
        return {"errors": False, "items": [{"index": {"status": 201}}]}

    lines = [(f'{{"index":{{"_id":"{i}"}}}}', '{"x":1}') for i in range(7)]
    assert send_batches(lines, ok, 3) == 7
    assert sent == [6, 6, 2]

    def refuse(body):
        return {"errors": True, "items": [{"index": {"status": 400, "error": {"type": "mapper_parsing_exception"}}}]}

    with pytest.raises(BulkRefused):
        send_batches(lines, refuse, 3)


def test_repeated_member_name_last_wins(spark):
    # Made-up bodies for the test.
    df = spark.createDataFrame([('{"a": "1", "b": 2, "a": "3"}',), ("{}",), ("[1]",), (None,)], "v string")
    from tickwise.functions.text import json_fields, last_wins

    raw = df.select(json_fields(F.col("v")).alias("m"))
    got = [r[0] for r in raw.select(last_wins(F.col("m"))).collect()]
    assert got == [{"a": "3", "b": "2"}, {}, None, None]
