"""Jobs checked against plain-Python readings of the same rules over the same tables."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re

import pandas as pd
import pytest

from tickwise.plans import history, outputs, trend

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TIME = re.compile(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}$")


def price_of(text):
    if text is None:
        return None
    t = text.strip()
    if not DECIMAL.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def time_of(text):
    if text is None or not TIME.match(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%d-%m-%Y %H:%M:%S.%f")
    except ValueError:
        return None
    return t.replace(microsecond=t.microsecond // 1000 * 1000)


def table(d, name):
    return pd.read_parquet(f"{d}/{name}.parquet")


def distinct_lines(d):
    lines = table(d, "tick_lines").drop_duplicates(["file_path", "line_no"])
    return lines.sort_values(["file_path", "line_no"]).reset_index(drop=True)


def header_rows(d):
    """CSV rows per file by its own header, with Python's csv module."""
    out = []
    for path, g in distinct_lines(d).groupby("file_path", sort=True):
        if not path.endswith(".csv"):
            continue
        header = None
        for no, line in zip(g["line_no"], g["line"]):
            if header is None:
                if "ID" in line.split(","):
                    header = line.split(",")
                continue
            if line == "":
                continue
            fields = next(csv.reader([line]))
            row = {name: (fields[i] if i < len(fields) else None) for i, name in enumerate(header)}
            out.append((path, int(no), header, row))
    return out


def positional(d):
    out = {}
    for r in distinct_lines(d).itertuples():
        line = r.line
        if line.startswith("#") or line.strip() == "":
            continue
        f = line.split(",")
        if len(f) < 28:
            continue
        f = [x.strip() for x in f]
        parts = f[0].split(".")
        price = price_of(f[22])
        if len(parts) != 2 or price is None:
            continue
        out[(r.file_path, int(r.line_no))] = (
            parts[0], parts[1], f[1], f"{f[2]} {f[3]}", price, f[23], f[27], r.received_at
        )
    return out


def ema_rows(keys_bars, seed_open, labels):
    a38, a100 = 2 / 39, 2 / 101
    out = {}
    for key, bars in keys_bars.items():
        pf = ps = None
        for ws, we, o, c in sorted(bars):
            adv = None
            if pf is None:
                f = s = o if seed_open else c
            else:
                f = (a38 * c) + ((1 - a38) * pf)
                s = (a100 * c) + ((1 - a100) * ps)
                if f > s and pf <= ps:
                    adv = labels[0]
                elif s > f and ps <= pf:
                    adv = labels[1]
            out[(key, ws)] = (we, f, s, adv)
            pf, ps = f, s
    return out


def checked_messages(d):
    msgs = table(d, "feed_messages").drop_duplicates(["partition", "offset"])
    rows = []
    for m in msgs.itertuples():
        obj = None
        if m.value is not None:
            try:
                obj = json.loads(m.value)
            except ValueError:
                obj = None
        if not isinstance(obj, dict):
            rows.append((m.partition, m.offset, m.timestamp, None, None, None, None, "bad_json"))
            continue

        def text(k):
            v = obj.get(k)
            if v is None or isinstance(v, str):
                return v
            return json.dumps(v)

        sym, sec, last = text("ID"), text("SecType"), text("Last")
        day = text("Trading date") or text("Date") or ""
        ts_text = f"{day} {text('Trading time') or ''}"
        price = price_of(last)
        t = time_of(ts_text)
        if not sym or not sec or not last:
            reason = "missing_field"
        elif price is None:
            reason = "bad_price"
        elif t is None:
            reason = "bad_time"
        else:
            reason = None
        rows.append((m.partition, m.offset, m.timestamp, sym, ts_text, t, price, reason))
    return rows


def test_tick_watermark_matches_python(spark, odd):
    valid = [r for r in checked_messages(odd) if r[7] is None]
    valid.sort(key=lambda r: (r[2], r[0], r[1]))
    want = {}
    newest = None
    for p, o, _, sym, _, t, _, _ in valid:
        wm = newest - dt.timedelta(seconds=10) if newest is not None else None
        ms = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        end = dt.datetime.fromtimestamp((ms // 300000 + 1) * 300, dt.timezone.utc).replace(tzinfo=None)
        want[(p, o)] = (wm, wm is not None and t < wm, wm is not None and end <= wm)
        newest = t if newest is None or t > newest else newest
    got = {(r.partition, r.offset): (r.watermark, r.behind, r.late) for r in trend.tick_watermark(spark, odd).collect()}
    assert got == want


def test_lateness_counts_match_python(spark, odd):
    valid = [r for r in checked_messages(odd) if r[7] is None]
    valid.sort(key=lambda r: (r[2], r[0], r[1]))
    per = {}
    newest = None
    for _, _, _, sym, _, t, _, _ in valid:
        lag = 0 if newest is None else max(0, int((newest - t).total_seconds() * 1000))
        per.setdefault(sym, []).append(lag)
        newest = t if newest is None or t > newest else newest
    got = {r.symbol: r for r in trend.lateness_quantiles(spark, odd).collect()}
    assert set(got) == set(per)
    for sym, lags in per.items():
        r = got[sym]
        assert (r.ticks, r.late_10s, r.max_lateness) == (len(lags), sum(x > 10000 for x in lags), max(lags))
        s = sorted(lags)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - q * len(s)) for k in ranks) <= max(1, 0.01 * len(s)) + 1


def test_price_series_dedup_and_ticker_filter(spark, odd):
    rows = [r for r in checked_messages(odd) if r[7] in (None, "bad_time")]
    want = {(r[3], r[4], r[6]) for r in rows}
    got = {tuple(r) for r in trend.price_series_dedup(spark, odd).collect()}
    assert got == want
    watch = set(table(odd, "watchlist")["symbol"])
    want_f = {(r[0], r[1], r[3], r[4], r[6]) for r in rows if r[3] in watch}
    got_f = {tuple(r) for r in trend.ticker_filter(spark, odd).collect()}
    assert got_f == want_f


def test_event_time_parse_matches_strptime(spark, odd):
    got = {r.ts_text: (r.event_time, r.readable) for r in trend.event_time_parse(spark, odd).collect()}
    texts = {r[4] for r in checked_messages(odd) if r[4] is not None}
    want = {t: (time_of(t), time_of(t) is not None) for t in texts}
    assert got == want


def test_ticker_history_adds_only_new_points_and_is_idempotent(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    first = history.ticker_history(spark, odd, store_dir=None)
    stored = table(odd, "chart_points")
    got = {(r.index_name, r.doc_id): (r.timestamp, r.last_price) for r in first.collect()}
    for r in stored.itertuples():
        assert got[(r.index_name, r.doc_id)] == (r.timestamp, r.last_price)
    watch = table(odd, "watchlist")[["symbol", "index_name"]].drop_duplicates()
    want = {(r.index_name, r.doc_id) for r in stored.itertuples()}
    rows = [r for r in checked_messages(odd) if r[7] in (None, "bad_time")]
    for w in watch.itertuples():
        for r in rows:
            if r[3] == w.symbol:
                want.add((w.index_name, f"{r[4]}_{r[6]!r}"))
    assert set(got) == want
    assert first.count() == len(want)


def test_chart_store_replay_adds_nothing(spark, odd, tmp_path):
    from tickwise.sinks.chart_store import ChartStore

    path = str(tmp_path / "charts")
    store = ChartStore(spark, path)
    store.load(spark.read.parquet(f"{odd}/chart_points.parquet"))
    once = history.ticker_history(spark, odd, store_dir=path).count()
    twice = history.ticker_history(spark, odd, store_dir=path).count()
    assert once == twice


def test_advisory_feed_read_matches_python(spark, odd):
    msgs = table(odd, "advice_messages").drop_duplicates(["partition", "offset"])
    want = {}
    for m in msgs.itertuples():
        obj = None
        if m.value is not None:
            try:
                obj = json.loads(m.value)
            except ValueError:
                obj = None
        key = (m.partition, m.offset)
        if not isinstance(obj, dict):
            want[key] = (None,) * 7 + (True,)
            continue
        old = "type" in obj
        sym = obj.get("timestamp") if old else obj.get("symbol")
        start = obj.get("symbol") if old else obj.get("window_start")
        end = obj.get("type") if old else obj.get("window_end")
        e38, e100 = obj.get("ema_38"), obj.get("ema_100")
        if sym is None or e38 is None or e100 is None:
            want[key] = (None,) * 7 + (True,)
            continue
        adv = obj.get("advice")
        ts = obj.get("advice_timestamp")
        want[key] = (
            sym,
            start,
            end,
            None if float(e38) == 0.0 else float(e38),
            None if float(e100) == 0.0 else float(e100),
            None if adv == "" else adv,
            None if ts == -1 else ts,
            False,
        )
    got = {(r.partition, r.offset): tuple(r)[2:] for r in outputs.advisory_feed_read(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("job", ["ema_document_sink", "static_bulk_load"])
def test_document_sinks_append_every_row(spark, odd, tmp_path, job):
    root = str(tmp_path / job)
    once = getattr(outputs, job)(spark, odd, root=root).count()
    twice = getattr(outputs, job)(spark, odd, root=root).count()
    assert twice == 2 * once
    if job == "static_bulk_load":
        assert once == len(table(odd, "stock_notes"))


def test_ensure_outputs_creates_once(spark, odd, tmp_path):
    root = str(tmp_path / "outputs")
    first = {r.name: r.created for r in outputs.ensure_output_table(spark, odd, root=root).collect()}
    stored = set(table(odd, "chart_points")["index_name"])
    for name in set(table(odd, "watchlist")["index_name"]):
        assert first[name] == (name not in stored)
    assert first["ema_documents"] and first["static_documents"]
    second = {r.name: r.created for r in outputs.ensure_output_table(spark, odd, root=root).collect()}
    assert set(second) == set(first) and not any(second.values())
