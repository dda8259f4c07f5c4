"""The document store: bounded requests, refusals, and what a run adds, against a stand-in in a folder."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest

from tickwise.plans import history, trend
from tickwise.plans.documents import load_documents
from tickwise.sinks import bulk


class Store:
    """Keeps each document in a file, and logs the size of every request."""

    def __init__(self, root, refuse=""):
        self.root, self.refuse = str(root), refuse

    def __call__(self):
        return self.answer

    def answer(self, method, path, body):
        root = Path(self.root)
        if path == "/_bulk":
            lines, items = body.splitlines(), []
            for action, document in zip(lines[::2], lines[1::2]):
                ((kind, at),) = json.loads(action).items()
                file = root / "c" / at["_index"] / hashlib.sha1(at["_id"].encode()).hexdigest()
                status = 400 if self.refuse and self.refuse in document else 409 if file.exists() and kind == "create" else 201
                if status == 201:
                    file.parent.mkdir(parents=True, exist_ok=True)
                    file.write_text(document)
                items.append({kind: {"status": status} | ({"error": {"type": "refused"}} if status > 201 else {})})
            (root / f"log-{hashlib.sha1(body.encode()).hexdigest()}").write_text(str(len(items)))
            return 200, {"errors": any(i[k]["status"] > 201 for i in items for k in i), "items": items}
        if path.startswith("/_cat"):
            return 200, [{"index": p.name, "docs.count": str(len(list(p.iterdir())))} for p in (root / "c").glob("*")]
        if method == "PUT":
            (root / "c" / path[1:]).mkdir(parents=True)
        return (200 if path == "/_refresh" or (root / "c" / path[1:]).exists() else 404), {}


def test_a_second_run_adds_signals_and_notes_but_no_point(spark, odd, tmp_path):
    store, stored = Store(tmp_path), spark.read.parquet(f"{odd}/chart_points.parquet")
    bulk.DocumentStore(store).create(history.bulk_lines(stored))
    start = Counter(r.index_name for r in stored.collect())
    after = Counter(r.index_name for r in history.ticker_history(spark, odd).collect())
    signals, notes = trend.trend_advice(spark, odd).count(), spark.read.parquet(f"{odd}/stock_notes.parquet").count()
    watched = {r.index_name for r in spark.read.parquet(f"{odd}/watchlist.parquet").collect()}
    want = {name: (after[name] - start[name], after[name]) for name in after.keys() | watched}
    got = {r.index_name: (r.added, r.documents) for r in load_documents(spark, odd, store).collect()}
    assert got == want | {"ema_data": (signals, signals), "stock_data": (notes, notes)}
    again = {r.index_name: (r.added, r.documents) for r in load_documents(spark, odd, store).collect()}
    assert again == {n: (0, c) for n, (_, c) in want.items()} | {
        "ema_data": (signals, 2 * signals), "stock_data": (notes, 2 * notes)
    }
    assert max(int(f.read_text()) for f in tmp_path.glob("log-*")) <= bulk.REQUEST_DOCUMENTS


def test_bulk_lines_are_sent_and_a_refusal_fails_the_job(spark, odd, tmp_path):
    lines = history.index_bulk_lines(spark, odd, Store(tmp_path / "all")).collect()
    assert len(list((tmp_path / "all" / "c").glob("*/*"))) == len(lines) > 0
    with pytest.raises(Exception, match="1 documents refused"):
        history.index_bulk_lines(spark, odd, Store(tmp_path / "some", refuse=json.loads(lines[0].document)["timestamp"]))


def test_requests_are_bounded_in_bytes_and_every_document_is_answered():
    sizes = []

    def transport(body):
        sizes.append(len(body))
        return {"items": [{"create": {"status": 201}}] * (body.count("\n") // 2)}

    assert bulk.send_batches([("{}", "x" * n) for n in (40, 40, 40, 300, 5)], transport, 500, max_bytes=100) == 5
    assert sizes == [88, 44, 304, 9]


def test_every_document_must_be_answered(spark):
    lines = spark.createDataFrame([("{}", "{}")], "action string, document string")
    with pytest.raises(Exception, match="every document"):
        bulk.send(lines, lambda: lambda method, path, body: (200, {"errors": False, "items": []}))


def test_the_store_is_named_by_settings(spark, odd):
    assert bulk.configured(spark) is None
    with pytest.raises(RuntimeError, match="spark.tickwise.store.url"):
        load_documents(spark, odd)
    spark.conf.set("spark.tickwise.store.url", "https://store.example")
    try:
        assert callable(bulk.configured(spark))
    finally:
        spark.conf.unset("spark.tickwise.store.url")
