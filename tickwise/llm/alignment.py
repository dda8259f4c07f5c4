"""Align the tokens of two vocabularies over the same texts.

Both token lists are turned into cumulative byte ends. Ends that occur in both lists cut
them into groups of tokens that cover the same bytes. Where two tokens end together they
are linked, and the corpus-wide counts of linked ids tell which tokens stand for each other.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickwise.llm import bpe
from tickwise.llm.common import configure_text, saved
from tickwise.llm.packing import VOCABULARY as RANKS, encode
from tickwise.session import table_path

PIECES = "piece_bpe_32k.model"
ROWS = 64  # texts whose tokens are held at once


class Pieces:
    """A piece vocabulary with byte fallback, which puts a space before each text."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = bpe.Tokens({i: self._bytes(i) for i in range(self.model.get_piece_size())})

    def _bytes(self, token: int) -> bytes:
        piece = self.model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    """The piece vocabulary of a file, read once in each Python process."""
    return Pieces(path)


def common_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two token lists over the same bytes are cut into groups: the end of each group in either list.

    Takes the tokens' sizes in bytes. The last tokens of a group end at the same byte.
    """
    a_index = dict(zip(np.cumsum(a_sizes).tolist(), range(1, len(a_sizes) + 1)))
    b_index = dict(zip(np.cumsum(b_sizes).tolist(), range(1, len(b_sizes) + 1)))
    ends = sorted(a_index.keys() & b_index.keys())
    return np.array([a_index[e] for e in ends], int), np.array([b_index[e] for e in ends], int)


@lru_cache(maxsize=4)
def _written(size: int, last: str) -> np.ndarray:
    """Ids as text: followed by a comma in the first row, and by ``last`` in the second."""
    return np.array([[f"{i}{end}" for i in range(size)] for end in (",", last)], object)


def group_text(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> str:
    """Groups of ids as text: ``5,7|9;8|3,4`` has the group of 5 and 7 with 9, and that of 8 with 3 and 4."""
    parts = np.empty(len(a) + len(b), object)
    for ids, ends, others, last in ((a, a_ends, np.append(0, b_ends[:-1]), "|"), (b, b_ends, a_ends, ";")):
        closing = np.zeros(len(ids), int)
        closing[ends - 1] = 1
        place = np.arange(len(ids)) + np.repeat(others, np.diff(ends, prepend=0))
        parts[place] = _written(1 << int(ids.max()).bit_length(), last)[closing, ids]
    return "".join(parts.tolist())[:-1]


def _aligned(text: str, a: np.ndarray, b: np.ndarray, first: bpe.Tokens, second: bpe.Tokens) -> tuple:
    """Numbers of tokens and groups, the groups as text, and linked ids with their counts."""
    whole = f" {text}".encode()
    if not text or first.join(a) != whole or second.join(b) != whole:
        return 0, 0, 0, "", (np.empty(0, int),) * 3
    a_ends, b_ends = common_ends(first.sizes[a], second.sizes[b])
    pairs, n = np.unique(a[a_ends - 1].astype(np.int64) << 32 | b[b_ends - 1], return_counts=True)
    return len(a), len(b), len(a_ends), group_text(a, b, a_ends, b_ends), (pairs >> 32, pairs & 0xFFFFFFFF, n)


def align(docs: DataFrame, ranks: str, vocabulary: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align every text's tokens in a byte-level vocabulary (its rank file and .json file) and in a piece vocabulary.

    Returns (key, n_a, n_b, n_groups, groups, links) per row: groups joined by semicolons, and
    links as (a, b, n), n being how often tokens a and b end together in the text. Both
    vocabularies see the text with a space before it. A text that is null or empty, or that one
    of them does not give back byte for byte, has no tokens, groups or links. Rows that repeat a
    key stay apart, and other columns are ignored.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = bpe.load(vocabulary, special=False).tokens, load_pieces(pieces)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = [
                    _aligned(t, encode(ranks, f" {t}", special=False), np.array(b, int), first, second.tokens)
                    for t, b in zip(texts, second.encode(texts))
                ]
                *columns, links = zip(*found)
                ends = np.cumsum([0, *(len(some[0]) for some in links)], dtype=np.int32)
                flat = [pa.array(np.concatenate(c).astype(np.int32)) for c in zip(*links)]
                pairs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, ["a", "b", "n"]))
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays, pairs], names)

    names = [key, "n_a", "n_b", "n_groups", "groups", "links"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
    return docs.select(key, text).mapInArrow(rows, schema)


def link_counts(rows: DataFrame) -> DataFrame:
    """How often each id pair is linked in all rows: (a, b, total, best), best being whether no other a is linked to b more often.

    Of two linked tokens one ends with the other's bytes. So there are at most as many pairs
    as the vocabularies have bytes, however many texts there are.
    """
    pairs = rows.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("total"))
    pairs = saved(pairs, "linked_pairs")
    most = pairs.groupBy("b").agg(F.max("total").alias("most"))
    return pairs.join(most, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))


def with_support(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The given columns of saved rows, and how well the corpus supports each row's links.

    Adds n_links, n_best (links whose pair is the most frequent one of its second id) and
    count_sum (the pair's count, added up over the links). Rows without links get zeros.
    """
    counts = F.broadcast(link_counts(rows))  # bounded by the vocabularies, see there
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    links = numbered.select("_row", *columns, F.explode_outer("links").alias("l"))
    found = links.join(counts, (F.col("l.a") == counts["a"]) & (F.col("l.b") == counts["b"]), "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return found.groupBy("_row").agg(
        *(F.first(c).alias(c) for c in columns),
        total(F.col("l.n").cast("long")).alias("n_links"),
        total(F.when(F.col("best"), F.col("l.n").cast("long"))).alias("n_best"),
        total(F.col("l.n") * F.col("total")).alias("count_sum"),
    ).drop("_row")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies, aligned, with the support its links have in the corpus."""
    configure_text(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    rows = align(docs, *(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (RANKS, bpe.VOCABULARY, PIECES)))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = saved(rows.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "alignments")
    return with_support(rows, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
