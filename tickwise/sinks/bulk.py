"""Write to a document store over its HTTP interface, in bulk requests sent from the executors.

Each task sends its lines in requests of bounded size.  A request whose answer reports a
refused document raises, so Spark retries the task.  Documents are created under an id of
their own, and one that is there already is left alone, so a retry duplicates nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A request: method, path and body give the status and the decoded answer.
Request = Callable[[str, str, str | None], tuple[int, dict | list]]
Transport = Callable[[str], dict]

SETTINGS = "spark.tickwise.store"  # .url, .user, .password and .ca_file of the store
REQUEST_DOCUMENTS = 500
REQUEST_BYTES = 5 << 20
STORED = 409  # status of a document whose id exists


class BulkRefused(RuntimeError):
    """The store refused at least one document of a batch."""


def refused_items(response: dict) -> list[dict]:
    """The answers of a bulk response that report a failure. Creating a document that exists is none."""
    answers = [(action, result) for item in response.get("items", []) for action, result in item.items()]
    stored = [r for action, r in answers if action == "create" and r.get("status") == STORED]
    bad = [r for _, r in answers if r not in stored and (r.get("error") or int(r.get("status", 200)) >= 300)]
    if response.get("errors") and not bad and not stored:
        bad.append({"error": "response flagged errors"})
    return bad


def send_batches(
    lines: Iterable[tuple[str, str]], transport: Transport, batch_size: int, max_bytes: int = REQUEST_BYTES
) -> int:
    """Send (action, document) pairs in batches; returns the number sent.

    A batch ends with ``batch_size`` documents or before ``max_bytes``, which only a single
    larger document exceeds.
    """
    sent = size = 0
    batch: list[str] = []

    def flush():
        nonlocal sent, size, batch
        if not batch:
            return
        response = transport("".join(batch))
        bad = refused_items(response)
        if bad:
            raise BulkRefused(f"{len(bad)} documents refused, first: {json.dumps(bad[0])[:500]}")
        sent += len(batch)
        batch, size = [], 0

    for action, document in lines:
        line = f"{action}\n{document}\n"
        if size + len(line.encode()) > max_bytes:
            flush()
        batch.append(line)
        size += len(line.encode())
        if len(batch) >= batch_size:
            flush()
    flush()
    return sent


def _bulk(request: Request) -> Transport:
    def post(body: str) -> dict:
        status, answer = request("POST", "/_bulk", body)
        if status != 200:
            raise BulkRefused(f"status {status}: {json.dumps(answer)[:500]}")
        if 2 * len(answer["items"]) != body.count("\n"):
            raise BulkRefused("the store did not answer for every document")
        return answer

    return post


def send(lines: DataFrame, connect: Callable[[], Request], batch_size: int = REQUEST_DOCUMENTS) -> None:
    """Send an (action, document) DataFrame, every task over a connection of its own."""

    def per_partition(rows):
        send_batches(((r["action"], r["document"]) for r in rows), _bulk(connect()), batch_size)

    lines.select("action", "document").foreachPartition(per_partition)


def https_requests(url: str, user: str | None = None, password: str | None = None, ca_file: str | None = None):
    """Connections to the store at ``url``, with TLS verification on."""

    def connect() -> Request:
        import base64
        import ssl
        import urllib.error
        import urllib.request

        context = ssl.create_default_context(cafile=ca_file)
        headers = {"Content-Type": "application/x-ndjson"}
        if user is not None:
            token = base64.b64encode(f"{user}:{password}".encode()).decode()
            headers["Authorization"] = f"Basic {token}"

        def request(method: str, path: str, body: str | None = None) -> tuple[int, dict | list]:
            kind = {} if path == "/_bulk" else {"Content-Type": "application/json"}
            sent = urllib.request.Request(url.rstrip("/") + path, body and body.encode(), headers | kind, method=method)
            try:
                with urllib.request.urlopen(sent, context=context) as answer:
                    return answer.status, json.loads(answer.read() or b"{}")
            except urllib.error.HTTPError as error:
                return error.code, {"error": error.read().decode("utf-8", "replace")}

        return request

    return connect


def configured(spark: SparkSession) -> Callable[[], Request] | None:
    """Connections to the store that the session's settings name; None if they name none."""
    url, *login = (spark.conf.get(f"{SETTINGS}.{key}", None) for key in ("url", "user", "password", "ca_file"))
    return https_requests(url, *login) if url else None


class DocumentStore:
    """Collections of documents behind a connection."""

    def __init__(self, connect: Callable[[], Request]):
        self.connect = connect

    def ensure(self, name: str, fields: dict[str, str]) -> bool:
        """Create a collection with typed fields unless it exists; returns whether it was created."""
        request = self.connect()
        if request("HEAD", f"/{name}", None)[0] == 200:
            return False
        mapping = {"mappings": {"properties": {field: {"type": kind} for field, kind in fields.items()}}}
        status, answer = request("PUT", f"/{name}", json.dumps(mapping))
        if status != 200:
            raise RuntimeError(f"could not create {name}: {json.dumps(answer)[:500]}")
        return True

    def counts(self) -> dict[str, int]:
        """How many documents each collection holds."""
        request = self.connect()
        request("POST", "/_refresh", None)
        status, answer = request("GET", "/_cat/indices?format=json&h=index,docs.count", None)
        if status != 200:
            raise RuntimeError(f"could not list the collections: {json.dumps(answer)[:500]}")
        return {row["index"]: int(row["docs.count"] or 0) for row in answer}

    def create(self, documents: DataFrame) -> None:
        """Add documents (index_name, doc_id, document) whose ids their collections do not hold."""
        name = F.struct(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id"))
        send(documents.select(F.to_json(F.struct(name.alias("create"))).alias("action"), "document"), self.connect)
