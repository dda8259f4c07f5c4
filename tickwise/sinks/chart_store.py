"""The chart store: one collection of price points per symbol.

Collections are partitions of one Parquet dataset (``index_name=...``), so a
chart reading one symbol touches only that symbol's files.  A point's
``doc_id`` is its time text and price, so writing a point that is already
stored is a no-op: new points are found with an anti-join on
(index_name, doc_id) and appended.  Empty collections are recorded in a
small ``_collections`` table next to the points.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sinks.tables import exists, written

POINT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("last_price", T.DoubleType()),
        T.StructField("indexed_at", T.TimestampType()),
        T.StructField("index_name", T.StringType()),
    ]
)
COLLECTION_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("created_at", T.TimestampType())]
)
NAMED_COLLECTIONS = 1000  # collections listed by name when stored points are looked up
STORE_COLUMNS = ["index_name", "doc_id", "timestamp", "last_price", "indexed_at"]


class ChartStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.registry = f"{self.path}/_collections"

    def points(self) -> DataFrame:
        """Every stored point."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], POINT_SCHEMA).select(*STORE_COLUMNS)
        return self.spark.read.schema(POINT_SCHEMA).parquet(self.path).select(*STORE_COLUMNS)

    def collections(self) -> DataFrame:
        """Names of the collections that exist: those with points or created empty."""
        names = self.points().select(F.col("index_name").alias("name"))
        if exists(self.spark, self.registry):
            names = names.unionByName(self.spark.read.schema(COLLECTION_SCHEMA).parquet(self.registry).select("name"))
        return names.distinct()

    def ensure(self, names: DataFrame) -> DataFrame:
        """Create the missing collections among ``names`` (a ``name`` column).

        Returns (name, created) per distinct name; existing collections keep
        every point.
        """
        wanted = names.select("name").distinct()
        have = self.collections().withColumn("_have", F.lit(True))
        status = wanted.join(have, "name", "left").select("name", F.col("_have").isNull().alias("created"))
        # The status must be fixed before the registry changes, so it is written first.
        run = f"{self.path}/_ensure/{uuid.uuid4().hex}"
        status.write.parquet(run)
        fixed = self.spark.read.parquet(run)
        fixed.filter("created").select("name", F.current_timestamp().alias("created_at")).write.mode(
            "append"
        ).parquet(self.registry)
        return fixed

    def load(self, rows: DataFrame) -> None:
        """Write existing rows as they are (used to start a store from an export)."""
        rows.select(*STORE_COLUMNS).write.mode("append").partitionBy("index_name").parquet(self.path)

    def new_points(self, points: DataFrame) -> DataFrame:
        """The points (index_name, doc_id, timestamp, last_price) not yet stored.

        Only the collections the points go to are read.  A moderate number of them is
        named in the scan's partition filter; beyond that they are semi-joined.
        """
        targets = points.select("index_name").distinct()
        names = [r["index_name"] for r in targets.limit(NAMED_COLLECTIONS + 1).collect()]
        stored = self.points().select("index_name", "doc_id")
        if len(names) <= NAMED_COLLECTIONS:
            stored = stored.filter(F.col("index_name").isin(names))
        else:
            stored = stored.join(targets, "index_name", "left_semi")
        return points.join(stored, ["index_name", "doc_id"], "left_anti")

    def upsert(self, points: DataFrame, create: bool = False) -> None:
        """Append the points whose doc_id is not yet in their collection.

        With ``create`` collections that are missing are recorded first.  The points are
        computed once.  Each collection's new points are written by one task, or by
        several if they are many.
        """
        with written(points.dropDuplicates(["index_name", "doc_id"]), "new_points") as fresh:
            if create:
                self.ensure(fresh.select(F.col("index_name").alias("name")))
            new = self.new_points(fresh).withColumn("indexed_at", F.current_timestamp())
            new.select(*STORE_COLUMNS).hint("rebalance", F.col("index_name")).write.mode("append").partitionBy(
                "index_name"
            ).parquet(self.path)
