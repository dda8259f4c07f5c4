"""Compress vectors to one byte per part with codebooks learnt by Lloyd's algorithm.

Each block of vectors gets a cover tree per part: nested balls of points, and the running
sums of the points in tree order. In a round, a whole ball goes to one codebook entry if the
triangle inequality shows that no other can be nearest to any of its points. Only the points
of undecided balls are compared one by one. All arithmetic on components is in whole numbers.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import saved
from tickwise.session import configure, table_path

PARTS, ENTRIES, ROUNDS = 8, 16, 6
STEPS = 4096  # whole numbers to a unit of a component
LARGEST = 1 << 15  # components must be smaller, so that squared distances fit 64 bits
BLOCK_ROWS = 4096  # vectors in one tree
LEAF = 12  # points of a ball that is not divided further
FAR = np.iinfo(np.int64).max
SMALL_ROWS = 1_000_000  # sums per label, up to which they are sent to every task


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Divide points into nested balls, each half as wide as the one around it.

    Returns the order of the points in the tree, the balls as rows (start, end, first_child,
    end_child) and their radii. A ball's points lie together in that order, its centre first.
    Centres of balls in one ball are further apart than the balls' radius.
    """
    order, balls, radii = np.arange(len(points)), [[0, len(points), 0, 0]], [0.0]
    at = 0
    while at < len(balls):
        start, end, *_ = balls[at]
        left = order[start:end].copy()
        away = np.sqrt(((points[left] - points[left[0]]) ** 2).sum(1))
        radii[at] = width = float(away.max())
        if len(left) > LEAF and width > 0:
            balls[at][2] = len(balls)
            while len(left):
                near = away <= width / 2
                order[start : start + near.sum()] = left[near]
                balls.append([start, start + int(near.sum()), 0, 0])
                radii.append(0.0)
                start, left = start + int(near.sum()), left[~near]
                if len(left):
                    away = np.sqrt(((points[left] - points[left[0]]) ** 2).sum(1))
            balls[at][3] = len(balls)
        at += 1
    return order, np.array(balls), np.array(radii)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances to every entry. Those equal to an earlier entry are never the nearest."""
    found = ((points[:, None, :] - entries[None]) ** 2).sum(2)
    known: set[tuple] = set()
    for i, entry in enumerate(map(tuple, entries.tolist())):
        if entry in known:
            found[:, i] = FAR
        known.add(entry)
    return found


def nearest_entries(points: np.ndarray, balls: np.ndarray, radii: np.ndarray, entries: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The nearest entry (of equals, the first) of all points, as runs (start, end, entry) in tree order."""
    runs, level = [], np.zeros(min(len(points), 1), int)
    while len(level):
        start, end, child, last = balls[level].T
        away = _distances(points[start], entries)
        best = away.argmin(1)
        two = np.sqrt(np.partition(np.column_stack([away, np.full(len(away), FAR)]), 1, axis=1)[:, :2].astype(float))
        whole = (two[:, 0] + 2 * radii[level]) * (1 + 1e-9) < two[:, 1]
        runs.append((start[whole], end[whole], best[whole]))
        leaf = ~whole & (last == child)
        if leaf.any():
            sizes = (end - start)[leaf]
            each = np.repeat(start[leaf] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            runs.append((each, each + 1, _distances(points[each], entries).argmin(1)))
        inner = ~whole & (last > child)
        sizes = (last - child)[inner]
        level = np.repeat(child[inner] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return runs


def _packed(vectors: np.ndarray) -> bytes:
    """The trees of a block of vectors, one per part."""
    parts = vectors.reshape(len(vectors), PARTS, -1)
    arrays = {}
    for p in range(PARTS):
        order, balls, radii = cover_tree(parts[:, p])
        arrays |= {f"order{p}": order.astype(np.int32), f"points{p}": parts[order, p].astype(np.int32)}
        arrays |= {f"balls{p}": balls.astype(np.int32), f"radii{p}": radii}
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def _trees(block: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """(order, points, balls, radii) of each part."""
    with np.load(io.BytesIO(block)) as arrays:
        for p in range(PARTS):
            order, points, balls = (arrays[f"{name}{p}"].astype(np.int64) for name in ("order", "points", "balls"))
            yield order, points, balls, arrays[f"radii{p}"]


def _whole_numbers(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST}")
    return np.floor(values * STEPS).astype(np.int64).reshape(len(vectors), len(values) // max(len(vectors), 1))


def build_trees(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors (id, label, vector) as rows (ids, labels, trees), saved for all rounds."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ends = pa.array([0, part.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, part.column(i)) for i in (0, 1)]
                trees = pa.array([_packed(_whole_numbers(part.column(2)))], pa.binary())
                yield pa.RecordBatch.from_arrays([*lists, trees], ["ids", "labels", "trees"])

    kinds = [vectors.schema[c].dataType.simpleString() for c in ("id", "label")]
    return saved(vectors.mapInArrow(blocks, f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, trees binary"), "vector_trees")


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: assign every part to its nearest entry, and move each entry to the mean of
    its parts, rounded down. Entries without parts stay. Only sums per entry leave the tasks."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            for block in batch.column(0).to_pylist():
                for p, (_, points, balls, radii) in enumerate(_trees(block)):
                    before = np.vstack([np.zeros(points.shape[1], np.int64), points.cumsum(0)])
                    for start, end, entry in nearest_entries(points, balls, radii, codebooks[p]):
                        np.add.at(total[p], entry, np.column_stack([before[end] - before[start], end - start]))
        place = np.indices(total.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*map(pa.array, place), pa.array(total.ravel())], ["part", "entry", "at", "total"])

    found = blocks.select("trees").mapInArrow(sums, "part int, entry int, at int, total long")
    moved, total = codebooks.copy(), np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for row in found.groupBy("part", "entry", "at").agg(F.sum("total").alias("total")).collect():
        total[row["part"], row["entry"], row["at"]] = row["total"]
    used = total[..., -1] > 0
    moved[used] = total[used][:, :-1] // total[used][:, -1:]
    return moved


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each vector's entry per part, as two hex digits each, and its squared distance to them: (id, label, code, error)."""

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch.column(2).to_pylist()):
                ids, labels = (batch.column(i).slice(row, 1).flatten() for i in (0, 1))
                codes, error = np.zeros((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
                for p, (order, points, balls, radii) in enumerate(_trees(block)):
                    for start, end, entry in nearest_entries(points, balls, radii, codebooks[p]):
                        sizes = end - start
                        each = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                        codes[order[each], p] = np.repeat(entry, sizes)
                    error[order] += ((points - codebooks[p][codes[order, p]]) ** 2).sum(1)
                text = pa.array([c.tobytes().hex() for c in codes], pa.string())
                yield pa.RecordBatch.from_arrays([ids, labels, text, pa.array(error)], ["id", "label", "code", "error"])

    kinds = [blocks.schema[c].dataType.elementType.simpleString() for c in ("ids", "labels")]
    return blocks.mapInArrow(coded, f"id {kinds[0]}, label {kinds[1]}, code string, error long")


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors, and encode each: rows (id, label, code, error), and the codebooks.

    Codebooks start with the parts of the vectors with the smallest keys. Rows whose vector is
    null, empty or holds null or non-finite components are left out, as are those of another
    length than the vector with the smallest key, which must be a multiple of the number of
    parts. Repeated rows count as often as they occur. Without vectors the codebooks are empty.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.filter(finite & (F.size("vector") > 0))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    head = valid.orderBy(*order).select(F.size("vector")).first()
    length = head[0] if head else PARTS
    if length % PARTS:
        raise ValueError(f"vectors of {length} components have no {PARTS} equal parts")
    valid = valid.filter(F.size("vector") == length)
    start = pa.array([r["vector"] for r in valid.orderBy(*order).limit(ENTRIES).collect()], pa.list_(pa.float64()))
    codebooks = _whole_numbers(start).reshape(len(start), PARTS, length // PARTS).transpose(1, 0, 2)
    blocks = build_trees(valid)
    for _ in range(ROUNDS if len(start) else 0):
        codebooks = next_codebooks(blocks, codebooks)
    return encode(blocks, codebooks), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as eight-byte codes, with the error of each and of all with its label."""
    configure(spark)
    coded, codebooks = compress(spark.read.parquet(table_path(tables_dir, "embeddings")))
    coded = saved(coded, "vector_codes")
    errors = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors").withColumnRenamed("label", "_label")
    errors = F.broadcast(errors) if errors.count() <= SMALL_ROWS else errors
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
