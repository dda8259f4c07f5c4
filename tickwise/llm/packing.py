"""Pack tokenized documents into fixed-length training sequences.

Pieces of equal length are interchangeable, so the best-fit plan is made on the
number of pieces of each length. That table has one row per length whatever the
corpus size. Spark then gives every piece its place from the piece's rank among
those of its length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.bpe import load
from tickwise.llm.common import configure_text, saved
from tickwise.session import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0
LONG = 100_000  # characters above which a text is not encoded at once


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE encoder of a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode(path: str, text: str, special: bool = True) -> np.ndarray:
    """Token ids of a text by a rank file.

    Very long texts are read a window at a time, from the same vocabulary in the .json file
    beside it: splitting a long run of white space at once would need too much stack.
    """
    if len(text) > LONG:
        return load(path.removesuffix(".tiktoken") + ".json", special).encode(text)
    tokenizer = load_tokenizer(path)
    return np.array(tokenizer.encode(text, allowed_special="all") if special else tokenizer.encode_ordinary(text), np.int32)


def cut(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` tokens.

    All pieces of a cut document are full, except that the first may be shorter.
    Returns (key, piece, start, length, ids, task, nth): ids are little-endian 32-bit
    values, and nth numbers the pieces of one length within a task. A null or empty
    text is one piece that holds the end-of-document id.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for row, value in enumerate(batch.column(1)):
                ids = np.append(encode(tokenizer, value.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                start, end = 0, len(ids) % capacity or min(capacity, len(ids))
                piece = 0
                while start < len(ids):
                    rows.append((row, piece, start, end - start, ids[start:end].tobytes(), task, seen[end - start]))
                    seen[end - start] += 1
                    start, end, piece = end, end + capacity, piece + 1
            if rows:
                source, *values = zip(*rows)
                arrays = [pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(source)), *arrays], names)

    names = [key, "piece", "start", "length", "ids", "task", "nth"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids binary, task int, nth long"
    return docs.select(key, text).mapInArrow(pieces, schema)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into as few sequences as possible.

    Pieces longer than a third of the capacity fit at most twice. From the longest
    down, each takes the longest partner that still fits. Then shorter pieces, from the
    longest down, go to the smallest remaining gap that holds them, or open a sequence.

    Sequences with equal gaps are kept as number ranges. Returns rows (length,
    first_rank, end_rank, sequence, each, offset): pieces of those ranks go, ``each`` to
    a sequence, to consecutive sequences from ``sequence`` on, starting at ``offset``.
    """
    left, rank = dict(counts), defaultdict(int)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    sequences = 0

    def place(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, rank[length], rank[length] + pieces, sequence, each, offset))
        rank[length] += pieces
        left[length] -= pieces

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((sequence, many))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for longer in large:
        for partner in [n for n in large if n <= min(longer, capacity - longer)]:
            pairs = left[longer] // 2 if partner == longer else min(left[longer], left[partner])
            if pairs:
                place(longer, pairs, sequences, 1, 0)
                place(partner, pairs, sequences, 1, longer)
                leave(capacity - longer - partner, sequences, pairs)
                sequences += pairs
        if alone := left[longer]:
            place(longer, alone, sequences, 1, 0)
            leave(capacity - longer, sequences, alone)
            sequences += alone

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            gap = sizes[at] if at < len(sizes) else capacity
            each = gap // length
            wanted = -(-left[length] // each)
            if at < len(sizes):
                sequence, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
                used = min(many, wanted)
                leave(gap, sequence + used, many - used)
            else:
                sequence, used = sequences, wanted
                sequences += wanted
            pieces = min(left[length], used * each)
            place(length, pieces, sequence, each, capacity - gap)
            full, rest = divmod(pieces, each)
            leave(gap - each * length, sequence, full)
            leave(gap - rest * length, sequence + full, 1 if rest else 0)
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece of ``cut`` its sequence_id and offset. All other columns stay.

    Only the count per length, at most ``capacity`` rows, reaches the driver. The plan
    sent back is bounded by the capacity too, so it is broadcast.
    """
    spark = pieces.sparkSession
    runs = pieces.groupBy("length", "task").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(counts, capacity), "length long, _first long, _end long, _sequence long, _each long, _offset long"
    )
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("length", "task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.join(runs, ["length", "task"]).withColumn("_rank", F.col("_before") + F.col("nth")).alias("p")
    step = F.col("_rank") - F.col("_first")
    return (
        ranked.join(
            F.broadcast(plan).alias("q"),
            (F.col("p.length") == F.col("q.length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")),
        )
        .withColumn("sequence_id", F.col("_sequence") + F.floor(step / F.col("_each")))
        .withColumn("offset", F.col("_offset") + step % F.col("_each") * F.col("p.length"))
        .select(*(f"p.{c}" for c in pieces.columns if c not in ("task", "nth")), "sequence_id", "offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Join packed pieces (with ids) into whole sequences: (sequence_id, ids)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_corpus(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack documents. ``tokenizer`` is a rank file that every node can
    read, by default the 50k vocabulary in the folder that TOKENIZER_DIR names.

    Returns (doc_id, piece, start, length, ids, sequence_id, offset) per piece, ids being
    little-endian 32-bit values; ``sequences`` joins them. Rows that repeat a doc_id are
    packed each, texts of any length are cut, and null and empty ones are one token.
    """
    return pack(saved(cut(docs, tokenizer or default_ranks(), capacity), "pieces"), capacity)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents go in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    configure_text(spark)
    pieces = cut(spark.read.parquet(table_path(tables_dir, "documents")), default_ranks(), 2048)
    return pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), 2048)
