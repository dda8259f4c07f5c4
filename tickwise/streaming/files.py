"""Streams over landed tick file lines.

Lines arrive as (file_path, line_no, line, received_at), a file's lines in
line order.  Redelivered copies are dropped with streaming de-duplication on
(file_path, line_no).

``CsvFeedLanding`` turns CSV data rows into messages as files land.  A file's
header, once seen, is remembered in a headers table that grows by one row per
file, and applies to the file's later lines in later micro-batches.

``PositionalLanding`` parses lines by field position and stamps each tick with
the arrival-time watermark in force when it arrived: the latest received_at
among earlier-arrived ticks, with no delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.text import csv_fields, header_names, json_object
from tickwise.operators.positional import positional_ticks
from tickwise.operators.sequence import ordinal_block, prior_max
from tickwise.sinks.tables import exists
from tickwise.sources.files import LINE_ID, comment_free
from tickwise.streaming.commit import commit

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
HEADER_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("header_line_no", T.LongType()),
        T.StructField("header", T.StringType()),
    ]
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)


def line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    from tickwise.streaming.ticks import parquet_stream

    raw = parquet_stream(spark, LINE_SCHEMA, path, files_per_trigger)
    return raw.dropDuplicates(LINE_ID)


class CsvFeedLanding:
    """Messages of CSV data rows, per micro-batch, under ``root``."""

    def __init__(self, root: str, suffix: str = ".csv"):
        self.root = root.rstrip("/")
        self.suffix = suffix

    def headers(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, f"{self.root}/batches"):
            return spark.createDataFrame([], HEADER_SCHEMA)
        return spark.read.schema(HEADER_SCHEMA).parquet(f"{self.root}/batches/*/headers")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.filter(F.col("file_path").endswith(self.suffix))
        known = self.headers(spark)
        found = (
            lines.filter(F.array_contains(header_names(F.col("line")), "ID"))
            .join(known.select("file_path"), "file_path", "left_anti")
            .groupBy("file_path")
            .agg(F.min("line_no").alias("header_line_no"), F.min_by("line", "line_no").alias("header"))
        )
        all_headers = known.unionByName(found)
        rows = (
            lines.join(all_headers, "file_path")
            .filter((F.col("line_no") > F.col("header_line_no")) & (F.col("line") != F.lit("")))
            .select("file_path", "line_no", header_names(F.col("header")).alias("hf"), csv_fields(F.col("line")).alias("f"))
        )
        pos = F.array_position(F.col("hf"), F.lit("ID"))
        values = F.transform(F.sequence(F.lit(1), F.size("hf")), lambda i: F.try_element_at(F.col("f"), i))
        msgs = comment_free(
            rows.select(
                "file_path",
                "line_no",
                F.when(pos > 0, F.try_element_at(F.col("f"), pos.cast("int"))).alias("id"),
                json_object(F.col("hf"), values).alias("value"),
            )
        )
        # seq follows arrival: the micro-batch, then the line number.
        seq = F.lit(batch_id).cast("long") * F.lit(1 << 40) + F.col("line_no")
        out = msgs.select("file_path", "line_no", F.col("id").alias("key"), "value", seq.alias("seq"))

        def write(staging: str) -> None:
            found.write.parquet(f"{staging}/headers")
            out.write.parquet(f"{staging}/messages")

        commit(spark, self.root, batch_id, write)

    def messages(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self.root}/batches/*/messages")


TICK_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
    ]
)
MAX_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("max_arrival", T.TimestampType()),
        T.StructField("late_ticks", T.LongType()),
    ]
)


class PositionalLanding:
    """Positional ticks stamped with the arrival-time watermark, per micro-batch."""

    def __init__(self, root: str, window_seconds: int = 60):
        self.root = root.rstrip("/")
        self.window = window_seconds

    def carried_max(self, spark: SparkSession, batch_id: int):
        if not exists(spark, f"{self.root}/batches"):
            return None
        previous = f"{self.root}/batches/{batch_id - 1:012d}/max"
        path = previous if batch_id > 0 and exists(spark, previous) else f"{self.root}/batches/*/max"
        maxima = spark.read.schema(MAX_SCHEMA).parquet(path)
        return maxima.filter(F.col("batch_id") < batch_id).agg(F.max("max_arrival")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from tickwise.operators.bars import window_end

        spark = batch.sparkSession
        ticks = positional_ticks(batch)
        carried = F.lit(self.carried_max(spark, batch_id)).cast("timestamp")
        stamped = prior_max(
            ticks.withColumnRenamed("arrival_time", "event_time"),
            "event_time",
            list(LINE_ID),
            "prior",
            [F.col("file_path"), ordinal_block("line_no")],
        ).withColumnRenamed("event_time", "arrival_time")
        wm = F.greatest(F.col("prior"), carried)
        end = window_end(F.col("arrival_time"), self.window)
        out = stamped.select(
            "file_path",
            "line_no",
            "symbol",
            "price",
            "arrival_time",
            wm.alias("watermark"),
            F.coalesce(end <= wm, F.lit(False)).alias("late"),
        )
        bid = F.lit(batch_id).cast("long").alias("batch_id")

        def write(staging: str) -> None:
            out.write.parquet(f"{staging}/ticks")
            landed = spark.read.schema(TICK_SCHEMA).parquet(f"{staging}/ticks")
            landed.agg(F.max("arrival_time").alias("m"), F.count_if("late").alias("late_ticks")).select(
                bid, F.greatest(F.col("m"), carried).alias("max_arrival"), "late_ticks"
            ).write.parquet(f"{staging}/max")

        commit(spark, self.root, batch_id, write)

    def batch_stats(self, spark: SparkSession) -> DataFrame:
        """Per landed batch: the latest arrival so far, and the ticks dropped as late."""
        return spark.read.schema(MAX_SCHEMA).parquet(f"{self.root}/batches/*/max")

    def ticks_stream(self, spark: SparkSession) -> DataFrame:
        from tickwise.streaming.ticks import ANY_AGE

        return spark.readStream.schema(TICK_SCHEMA).option("maxFileAge", ANY_AGE).parquet(f"{self.root}/batches/*/ticks")

    def ticks(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TICK_SCHEMA).parquet(f"{self.root}/batches/*/ticks")
