"""Near-duplicate embeddings by lattice hashing.

Vectors are projected at random to eight dimensions, twice per table, and rounded to the
densest packing of that space, the E8 lattice. Close vectors fall into the same or a
neighbouring cell of some table. Their cosine is then computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import configure_text, saved, smallest_member
from tickwise.session import table_path

TABLES, BLOCKS, SCALE = 12, 2, 0.65  # lattice points per table; scale of the projected unit vectors
BLOCK_ROWS = 1024  # members of a cell that are compared with one another at a time
PAIRS = 1 << 15  # linked pairs whose cells are looked up at a time
CELL = ["label", "code", "low", "high"]


def _even_sum(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum: where the sum is odd, the coordinate
    that was rounded furthest goes the other way."""
    near = np.round(x)
    off, rows = x - near, np.arange(len(x))
    worst = np.abs(off).argmax(1)
    near[rows, worst] += np.where(near.sum(1) % 2 != 0, np.where(off[rows, worst] >= 0, 1, -1), 0)
    return near


def nearest_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The E8 lattice point nearest to each row, and the nearest one of the other half of the lattice."""
    whole, half = _even_sum(x), _even_sum(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None]
    return np.where(first, whole, half), np.where(first, half, whole)


def cell_codes(unit: np.ndarray) -> np.ndarray:
    """Cells of each unit vector, TABLES x (1 + BLOCKS) to a row: the cell it lies in, and one
    neighbour per lattice point. Vectors of unequal length share no cell."""
    draw = np.random.default_rng(8)
    codes = []
    for _ in range(TABLES):
        mix = draw.integers(1, 1 << 62, (BLOCKS, 8)) * 2 + 1
        start = np.random.default_rng([draw.integers(1 << 62), unit.shape[1]]).integers(1 << 62)
        home, other = [], []
        for block in range(BLOCKS):
            projection = np.random.default_rng(draw.integers(1 << 32)).standard_normal((unit.shape[1], 8))
            points = nearest_points(unit @ projection * SCALE)
            home.append(((2 * points[0]).astype(np.int64) * mix[block]).sum(1))
            other.append(((2 * points[1]).astype(np.int64) * mix[block]).sum(1))
        total = sum(home) + start
        codes += [total, *(total - home[b] + other[b] for b in range(BLOCKS))]
    return np.column_stack(codes)


def _unit(vectors: Iterable[np.ndarray]) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small values would leave the range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codes(vectors: Column) -> Column:
    @F.pandas_udf("array<long>")
    def of(values: pd.Series) -> pd.Series:
        found = pd.Series(index=values.index, dtype=object)
        for _, same in values.groupby(values.map(len)):
            found.loc[same.index] = pd.Series(list(cell_codes(_unit(same))), index=same.index)
        return found

    return of(vectors)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect what a symmetric link matrix connects."""
    left, links = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        queue = [root] if left[root] else []
        left[root] = False
        while queue:
            at = queue.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            links += [(at, n) for n in new]
            queue += new.tolist()
    return links


def _links(unit: np.ndarray, codes: np.ndarray, code: int, block: np.ndarray, crossing: bool, cosine: float) -> np.ndarray:
    """The symmetric matrix of links between the rows of one cell that meet in no smaller cell code.

    With ``crossing``, only rows of different blocks are compared."""
    close = np.triu(unit @ unit.T >= cosine, 1)
    if crossing:
        close &= block[:, None] != block
    linked = np.zeros(close.shape, bool)
    a, b = np.nonzero(close)
    for at in range(0, len(a), PAIRS):
        x, y = a[at : at + PAIRS], b[at : at + PAIRS]
        shared = (codes[x][..., None] == codes[y][:, :, None, :]).any(3)
        first = np.where(shared, codes[x], np.iinfo(np.int64).max).min((1, 2)) == code
        linked[x[first], y[first]] = True
    return linked | linked.T


def _compare(cells: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within each of several whole cells, which follow one another."""
    starts = np.flatnonzero((cells[CELL] != cells[CELL].shift()).any(axis=1))
    node, copies, code, block = (cells[c].to_numpy() for c in ("node", "copies", "code", "block"))
    crossing = (cells["low"] != cells["high"]).to_numpy()
    codes = np.array(cells["codes"].tolist()).reshape(len(cells), TABLES, -1)
    vectors, found = cells["embedding"].tolist(), [np.empty((0, 3), np.int64)]
    for at, end in zip(starts, [*starts[1:], len(cells)]):
        if end - at < 2 or len({len(v) for v in vectors[at:end]}) > 1:
            continue
        linked = _links(_unit(vectors[at:end]), codes[at:end], code[at], block[at:end], crossing[at], cosine)
        if linked.any():
            own, counts = node[at:end], linked @ copies[at:end]
            found.append(np.column_stack([own, np.full(len(own), -1), counts])[counts > 0])
            found.append(np.array([(own[i], own[j], 0) for i, j in _spanning(linked)]))
    a, b, links = np.concatenate(found).T
    return pd.DataFrame({"a": a, "b": pd.arrays.IntegerArray(b.copy(), b < 0), "links": links})


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Compare distinct vectors (node, label, embedding, copies) that share a lattice cell.

    Returns rows (a, null, links), which add up to the number of vectors linked to node a,
    copies included, and rows (a, b, 0), which connect what the links connect. A pair that
    shares several cells counts in one. Only cells with two members or more load vectors,
    and large cells are compared block by block in separate groups.
    """

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            rest = pd.concat([rest, batch], ignore_index=True)
            open_ = (rest[CELL] == rest[CELL].iloc[-1]).all(axis=1)
            if not open_.all():
                yield _compare(rest[~open_], cosine)
            rest = rest[open_]
        if len(rest):
            yield _compare(rest, cosine)

    coded = saved(vectors.withColumn("codes", _codes(F.col("embedding"))), "vectors")
    cells = coded.select("node", "label", F.explode(F.array_distinct("codes")).alias("code"))
    sizes = cells.groupBy("label", "code").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("n"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = (
        cells.join(sizes.filter("n > 1"), ["label", "code"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .select("node", "code", "block", other.alias("other"))
        .select("node", "code", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    groups = met.join(coded, "node").repartition(*CELL).sortWithinPartitions(*CELL)
    return saved(groups.mapInPandas(compare, "a long, b long, links long"), "vector_links")


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label at a cosine of ``cosine`` or more.

    Returns (vec_id, n_links, component_id, kept) per row: the number of other rows it links
    to, the smallest vec_id reachable, and whether that is its own. Equal vectors are compared
    once and counted as often as they occur. Rows whose label is null, or whose vector is null,
    empty, zero or holds a null or non-finite value, link with nothing. Vectors of unequal
    length never link. Other columns are ignored.
    """
    rows = rows.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    classes = saved(
        rows.filter(valid).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector_classes",
    )
    links = vector_links(classes.drop("smallest"), cosine)
    components = smallest_member(classes.select("node", "smallest"), links.filter("b is not null").select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (
        classes.join(components, "node").join(counts, "node", "left")
        .select("label", "embedding", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98."""
    configure_text(spark)
    return near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
