"""Encode texts with a byte-pair vocabulary in constant memory, and decode them again.

A change at the end of a text can alter the tokens before it, but only so far back: each
merge that crosses the change moves it left by one part, and later merges have higher ranks.
The longest such chain in the merge list is its lookahead. Tokens that end further from the
end of what has been read are final, so long runs of text are encoded a window at a time.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.common import configure_text
from tickwise.session import table_path

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies split a text before merging bytes.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SEEN_AHEAD = 2  # characters after a piece that decide where it ends
BLOCK = 1 << 16  # characters split into pieces at a time, and ids decoded at a time
REMEMBERED, SHORT = 1 << 19, 64  # pieces whose ids are kept for the next time, and their greatest length


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes before the end of a text in which tokens may still change as text is added.

    ``merges`` are pairs of tokens by rank, a character to a byte. A merge moves the change
    back by its left part if its right part starts with the token that the last one moved
    it to. Merges of one rank pair up from the left, so each counts once.
    """
    reach: dict[str, int] = {}
    first: dict[str, str] = {}
    for left, right in merges:
        back, part = 0, right
        while part:
            back = max(back, reach.get(part, 0))
            part = first.get(part, "")
        reach[left] = max(reach.get(left, 0), back + len(left))
        first[left + right] = left
    return max(reach.values(), default=0)


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters for themselves, the others, in order, as the characters from U+0100 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens:
    """The bytes of a vocabulary's tokens by id, and their sizes."""

    def __init__(self, tokens: dict[int, bytes]):
        known = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in known])
        self._starts, self._joined = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(known), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids, one after the other."""
        sizes = self.sizes[ids]
        skipped = self._starts[ids] - np.cumsum(sizes) + sizes  # from a place in the result to one in the vocabulary
        return self._joined[np.arange(sizes.sum()) + np.repeat(skipped, sizes)].tobytes()


class _Pieces(dict):
    """Ids of the short pieces met so far. Emptied when full, which keeps memory constant."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> list[int]:
        ids = list(chain.from_iterable(self.encode(piece, 0, len(piece))))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= SHORT:
            self[piece] = ids
        return ids


class BytePairs:
    """A byte-level vocabulary file: ``encode`` gives the ids of a text, ``decode`` the text of ids.

    With ``special`` the vocabulary's special tokens are recognised in texts; without, their
    strings are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte = byte_characters()
        self.characters = {b: c for c, b in byte.items()}
        self.merged = Tokenizer.from_file(path).model.tokenize
        merges = (m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"])
        self.lookahead = lookahead(merges)
        added = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = {i: bytes(byte[c] for c in token) for token, i in content["model"]["vocab"].items()}
        tokens |= {i: token.encode() for token, i in added.items()}
        self.tokens = Tokens(tokens)
        self.window = 2 * (self.lookahead + int(self.tokens.sizes.max()))
        self.special = added if special else {}
        self.parts = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.known = _Pieces(self._stable)

    def _stable(self, text: str, start: int, end: int) -> Iterator[list[int]]:
        """Ids of one piece of text, given out as soon as no later byte can change them."""
        held = ""  # a character to a byte
        while start < end:
            stop = min(start + self.window, end)
            held += text[start:stop].encode("utf-8", "replace").decode("latin-1").translate(self.characters)
            tokens = self.merged(held)
            if stop < end:
                ends = list(accumulate(len(t.value) for t in tokens))
                final = bisect_right(ends, len(held) - self.lookahead)
                tokens, held = tokens[:final], held[ends[final - 1] if final else 0 :]
            yield [t.id for t in tokens]
            start = stop

    def _plain(self, text: str) -> Iterator[Iterable[int]]:
        start, known = 0, self.known.__getitem__
        while start < len(text):
            end = min(start + BLOCK, len(text))
            pieces, left = SPLIT.findall(text, start, end), 0
            while end < len(text) and pieces and (left < SEEN_AHEAD or left == 0):
                left += len(pieces.pop())
            if pieces:
                yield chain.from_iterable(map(known, pieces))
                start = end - left
            else:  # one piece fills the block
                end = SPLIT.match(text, start).end()
                yield from self._stable(text, start, end)
                start = end

    def stream(self, text: str) -> Iterator[Iterable[int]]:
        """Ids of a text, some at a time."""
        start = 0
        if any(token in text for token in self.special):
            for found in self.parts.finditer(text):
                yield from self._plain(text[start : found.start()])
                yield (self.special[found[0]],)
                start = found.end()
        yield from self._plain(text[start:] if start else text)

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text; none if it is null."""
        return np.fromiter(chain.from_iterable(self.stream(text or "")), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids. Bytes that are no UTF-8 become U+FFFD, also where tokens split a character."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [characters.decode(self.tokens.join(ids[at : at + BLOCK])) for at in range(0, len(ids), BLOCK)]
        return "".join([*parts, characters.decode(b"", True)])


@lru_cache(maxsize=2)
def load(path: str, special: bool = True) -> BytePairs:
    """The vocabulary of a file, read once in each Python process."""
    return BytePairs(path, special)


def default_vocabulary() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names, which every node must have."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every row's text: (key, ids). Null and empty texts have none.

    Every row gives one row, also where keys repeat. Other columns are ignored.
    """
    path = vocabulary or default_vocabulary()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [load(path).encode(t.as_py()) for t in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values)], [key, "ids"])

    return docs.select(key, text).mapInArrow(encoded, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_texts(rows: DataFrame, vocabulary: str | None = None, key: str = "doc_id") -> DataFrame:
    """Add to rows (key, ids) the text that their ids stand for. Null ids give an empty text."""
    path = vocabulary or default_vocabulary()

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [load(path).decode(i.values.to_numpy() if i.is_valid else ()) for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [key, "ids", "text"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "ids").mapInArrow(decoded, f"`{key}` {kind}, ids array<int>, text string")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of ids and text."""
    configure_text(spark)
    rows = decode_texts(encode_texts(spark.read.parquet(table_path(tables_dir, "documents"))))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
