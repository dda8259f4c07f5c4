"""Steps that several training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import configure, new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from committed files: a lost executor costs a reread,
    not the whole lineage, and values made once (row numbers) never change.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fingerprint_of(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected edge list (a, b).

    Alternates two star steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest of them. The number of
    rounds grows with the logarithm of the longest chain. Minima are aggregated
    before the shuffle, and the joins may be split by Spark where one node has a
    large share of the edges.

    Returns (node, root) for nodes that have an edge; self-loops are ignored.
    """
    edges = saved(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = _fingerprint_of(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("root").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        edges = saved(small, "links")
        now = _fingerprint_of(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def smallest_member(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Give each of nodes (node, smallest) the least ``smallest`` of its component.

    Returns (node, component_id). Nodes without an edge keep their own value.
    """
    roots = connected_components(edges)
    roots = saved(roots.union(roots.select("root", "root")).distinct().join(nodes, "node"), "roots")
    least = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    linked = roots.join(least, "root").select("node", "component_id")
    return nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component_id", "smallest").alias("component_id")
    )


def configure_text(spark) -> None:
    """Session settings for jobs over long texts: Arrow batches of few rows, so that a
    Python worker never holds thousands of very long texts at once."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents that have a label of their own: (doc_id, text, label).

    The choice follows a hash of doc_id, so it is the same on every run. Documents whose
    crc32(doc_id) is divisible by five are never taken; they stay for evaluation.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids


def held_out(key: str) -> Column:
    """Whether a row is kept for evaluation: crc32 of its key's text is divisible by five."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))
