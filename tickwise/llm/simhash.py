"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its two-bit segments. The Manhattan
distance between two such embeddings never exceeds the number of differing bits, so
a grid join on the counts finds every candidate, and the bits are compared after.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import configure_text, saved, smallest_member
from tickwise.session import table_path

SEED = 42
BLOCK = 1 << 16  # shingles counted at once, which bounds memory on very long texts
CROWDED = 64  # members of a grid cell above which pairs are found through shared neighbours
_EVEN = 0x5555555555555555


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are split at ASCII white space after A-Z are lower-cased. A bit is set if
    more than half of the shingle hashes have it. No words: 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    runs = max(1, len(parts) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, runs, BLOCK):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(parts[i : i + words]), SEED) for i in range(at, min(at + BLOCK, runs))
        ]
        rows = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > runs, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return of(text)


def _sorted_segments(bits: Column) -> Column:
    """The bit count of each two-bit segment in unary: 00, 01 or 11. Two embeddings
    then differ in as many bits as their Manhattan distance."""
    low, high = bits.bitwiseAND(_EVEN), F.shiftrightunsigned(bits, 1).bitwiseAND(_EVEN)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _grid(max_bits: int) -> list[int]:
    """Masks of the grid's cells. The segments form max_bits + 2 bands. At most
    max_bits bands of two linked embeddings differ, so two bands at least agree."""
    edges = [64 * i // (max_bits + 2) // 2 * 2 for i in range(max_bits + 3)]
    bands = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(bands, 2)]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``node`` exactly as
    all pairs at ``max_bits`` (1 or 2) or fewer differing bits do.

    Cells with few members are compared in pairs. In a crowded cell that would grow
    with the square of its members. There each fingerprint lists itself and its 64
    one-bit neighbours: two of them share an entry if and only if they differ in two
    bits or fewer, and each entry links its members to the smallest.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    counts = _sorted_segments(F.col("node"))
    cells = prints.select(
        "node",
        counts.alias("counts"),
        F.posexplode(F.array(*(counts.bitwiseAND(F.lit(m)) for m in _grid(max_bits)))).alias("grid", "cell"),
    )
    sizes = cells.groupBy("grid", "cell").agg(F.count("*").alias("members")).filter("members > 1")
    shared = saved(cells.join(sizes, ["grid", "cell"]), "simhash_cells")
    few = shared.filter(F.col("members") <= CROWDED)
    x, y = few.alias("x"), few.alias("y")
    pairs = x.join(
        y,
        (F.col("x.grid") == F.col("y.grid"))
        & (F.col("x.cell") == F.col("y.cell"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.bit_count(F.col("x.counts").bitwiseXOR(F.col("y.counts"))) <= max_bits)
        & (F.bit_count(F.col("x.node").bitwiseXOR(F.col("y.node"))) <= max_bits),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    crowded = shared.filter(F.col("members") > CROWDED).select("node").distinct()
    flips = [F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64))]
    near = crowded.select("node", F.explode(F.array(*(F.col("node").bitwiseXOR(f) for f in flips))).alias("entry"))
    if max_bits == 1:
        near = near.join(crowded.select(F.col("node").alias("entry")), "entry", "left_semi")
    hubs = near.groupBy("entry").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    stars = near.join(hubs, "entry").filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return pairs.union(stars)


def near_duplicates(
    docs: DataFrame, words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's fingerprint and the smallest key reachable over links of at
    most ``max_bits`` differing bits: (key, fingerprint, component_id).

    Documents with equal fingerprints are one node, so copies cost nothing extra.
    Empty and null texts have fingerprint zero and link like any other. Rows with a
    null key are placed too, but never name a component unless all its keys are null.
    Other columns are ignored.
    """
    prints = saved(docs.select(F.col(key), fingerprint_column(F.col(text), words).alias("node")), "simhash")
    nodes = saved(prints.groupBy("node").agg(F.min(key).alias("smallest")), "simhash_nodes")
    groups = smallest_member(nodes, fingerprint_links(nodes, max_bits))
    return prints.join(groups, "node").select(
        key, F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group, all columns unchanged.

    Rows that repeat a doc_id count as one document. Rows without a doc_id stay,
    except for exact copies of one another.
    """
    groups = near_duplicates(docs, words, max_bits)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    same = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("_same")
    return (
        docs.join(first, F.col("doc_id") == F.col("_kept"), "left")
        .filter("_kept is not null or doc_id is null")
        .withColumn("_same", same)
        .dropDuplicates(["doc_id", "_same"])
        .drop("_kept", "_same")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 2 differing bits."""
    configure_text(spark)
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
