"""Find credentials in texts, and confirm encoded keys by their structure.

Patterns find assigned passwords, access key ids and long hex runs. Base64 and hex
candidates are also decoded, and reported as keys only if the bytes parse as one.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import configure_text
from tickwise.session import table_path

# Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "key", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
ASSIGN_LENGTH, ACCESS_LENGTH = 6, 20

LONG_HEX = re.compile(r"[0-9a-f]{24,}")
# Lines of base64 characters. Inside JSON strings, a line break is written \n or \r\n.
ENCODED = re.compile(r"(?:\\[rn])*+[A-Za-z0-9+/_-]{40,}(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/_-]+)*={0,2}")
LINE = re.compile(r"(?:\\[rn])*+([A-Za-z0-9+/_-]+)")
FIRST_LINE = 40  # characters that the first line of an encoded key has at least
ENCODED_HEX = re.compile(r"(?:[0-9A-Fa-f]{2}){24,}")
SIGNED = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
OPENSSH = b"openssh-key-v1\x00"
INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30  # tags of nested key fields


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tagged fields that fill ``data`` exactly, or None if a length does not fit."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size = int.from_bytes(data[at : at + wide])
            at += wide
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def _key_size(data: bytes) -> int:
    """Bytes of the key that ``data`` starts with, by the key's own length fields. 0 if none can start so."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
        left = int.from_bytes(data[at : at + 4]) + 1  # public keys, and the private part
        at += 4
        while left and at < len(data):
            at, left = at + 4 + int.from_bytes(data[at : at + 4]), left - 1
        return at
    if len(data) < 2 or data[0] != SEQUENCE:
        return 0
    wide = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + wide + (int.from_bytes(data[2 : 2 + wide]) if wide else data[1])


def _is_private_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key: RSA, elliptic-curve, wrapped (PKCS #8) or OpenSSH."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            size = int.from_bytes(data[at : at + 4])
            at += 4 + size
        return at + 4 <= len(data) and int.from_bytes(data[at : at + 4]) >= 1
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    inner = _fields(outer[0][1])
    if not inner or inner[0][0] != INTEGER or inner[0][1] not in (b"\x00", b"\x01"):
        return False
    tags = [tag for tag, _ in inner]
    rsa = len(tags) >= 9 and tags[:9] == [INTEGER] * 9
    wrapped = tags[1:3] == [SEQUENCE, OCTETS] and bool(_fields(inner[1][1]))
    return rsa or wrapped or (tags[1:2] == [OCTETS] and inner[0][1] == b"\x01")


def _base64(text: str) -> bytes | None:
    text = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _encoded_keys(text: str) -> list[tuple[int, int]]:
    """Spans of the private keys in lines of base64 characters.

    A key starts with a line and ends where its length fields say. Without padding, nothing
    else parts it from a next line of words or dashes.
    """
    lines = list(LINE.finditer(text))
    plain = "".join(line[1] for line in lines)
    starts = list(accumulate((len(line[1]) for line in lines), initial=0))
    found, done = [], 0
    for line, at in zip(lines, starts):
        if at < done or len(line[1]) < FIRST_LINE:
            continue
        head = _base64(plain[at : at + FIRST_LINE])
        if head.startswith(OPENSSH):
            rest = len(plain) - at
            head = _base64(plain[at : len(plain) - (rest % 4 == 1)])  # one character alone encodes nothing
        done = at + (_key_size(head) * 4 + 2) // 3
        if done == at or not _is_private_key(_base64(plain[at:done]) or b""):
            done = at
            continue
        done = min(done, len(plain))  # an OpenSSH key may be cut short
        last = bisect_left(starts, done) - 1
        end = lines[last].start(1) + done - starts[last]
        found.append((line.start(1), end if text[end:].strip("=") else len(text)))
    return found


def _is_signed_token(match: re.Match) -> bool:
    """Whether a dotted token's header names its algorithm and its body is an object."""
    try:
        header, body = (json.loads(_base64(part) or b"") for part in match.groups())
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in characters, by start and then by kind."""
    text = text or ""
    found = []
    if ASSIGN_HINT.search(text.lower()):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [("hex", *m.span()) for m in LONG_HEX.finditer(text)]
    for m in ENCODED.finditer(text):
        found += [("key", m.start() + a, m.start() + b) for a, b in _encoded_keys(m[0])]
    for m in ENCODED_HEX.finditer(text):
        data = bytes.fromhex(m[0])
        size = min(_key_size(data), len(data))
        if _is_private_key(data[:size]):
            found.append(("key", m.start(), m.start() + 2 * size))
    if "eyJ" in text:
        found += [("token", *m.span()) for m in SIGNED.finditer(text) if _is_signed_token(m)]
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of each row: (key, spans). A null or empty text has none."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts], dtype=object)

    return docs.select(key, spans(F.col(text)).alias("spans"))


def mask(text: str | None) -> str | None:
    """A text with every secret replaced by the name of its kind."""
    if text is None:
        return None
    parts, at = [], 0
    for kind, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """Mask the secrets in ``text`` and count ``n_chars`` anew. Every row stays."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    return docs.withColumn("text", masked("text")).withColumn("n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern spans, and all spans."""
    configure_text(spark)
    found = scan(spark.read.parquet(table_path(tables_dir, "documents")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
