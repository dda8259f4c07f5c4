"""The tick stage of the streams: consume the topic, validate, stamp, land.

The tick topic is read as a stream from its earliest offset.  Redelivered
copies are dropped by the ranges of offsets that earlier batches have landed
(``tickwise.streaming.delivery``), so a partition may lag by any time without
losing messages.  Each micro-batch is decoded and checked, and every valid tick is stamped with the
event-time watermark in force when it arrived: the largest event time among
all earlier-arrived ticks, over all symbols, minus the delay.  That watermark
spans symbols and changes inside a micro-batch, so it is computed in
``foreachBatch`` from the batch (a blocked running maximum) and the maximum
carried from earlier batches.

Each batch lands in its own folder, ``batches/<id>``, holding the clean ticks
(valid or with an unreadable time), the quarantine (other rejects with their
raw body), the ranges of offsets seen so far and the running maximum.  The folder is written to a
staging place and renamed into position, so a batch is visible whole or not
at all, and a replayed batch whose folder exists is skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import lateness, validate
from tickwise.operators.bars import window_end
from tickwise.sources.feed import MESSAGE_ID
from tickwise.sinks.tables import exists, fs_path, written
from tickwise.streaming.commit import commit, committed
from tickwise.streaming.delivery import seen_before, unseen, write_seen

log = logging.getLogger(__name__)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("sec_type", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("sec_type", T.StringType()),
        T.StructField("ts_text", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
MAX_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("max_event_time", T.TimestampType()),
        T.StructField("late_ticks", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("late_pairs", T.LongType()),
    ]
)

# Files keep their own modification times when they are copied in, and by default
# the file source skips those a week older than the newest.
ANY_AGE = "36500d"

# A first run over a long backlog proceeds in batches of this size.
FILES_PER_TRIGGER = 1_000
MESSAGES_PER_TRIGGER = 50_000_000


def parquet_stream(
    spark: SparkSession, schema: T.StructType, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over a folder of Parquet files, or over one Parquet file."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs, p = fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


def kafka_stream(
    spark: SparkSession, servers: str, topic: str, messages_per_trigger: int = MESSAGES_PER_TRIGGER
) -> DataFrame:
    """The live topic, from the earliest offsets (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", messages_per_trigger)
        .load()
        .select(
            F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition", "offset", "timestamp"
        )
    )


class TickLanding:
    """Lands validated, stamped ticks of each micro-batch under ``root``."""

    def __init__(
        self,
        root: str,
        delay_seconds: int = lateness.WATERMARK_DELAY_SECONDS,
        window_seconds: int = 300,
        slide_seconds: int = 60,
    ):
        self.root = root.rstrip("/")
        self.delay = delay_seconds
        self.window = window_seconds
        self.slide = slide_seconds

    @property
    def clean_glob(self) -> str:
        return f"{self.root}/batches/*/clean"

    @property
    def quarantine_glob(self) -> str:
        return f"{self.root}/batches/*/quarantine"

    def carried_max(self, spark: SparkSession, batch_id: int):
        """Largest event time landed by earlier batches (a scalar), or None.

        Each batch records the running maximum, so the previous batch's row is
        enough; all rows are read only when that batch folder is missing.
        """
        if not exists(spark, f"{self.root}/batches"):
            return None
        previous = f"{self.root}/batches/{batch_id - 1:012d}/max"
        path = previous if batch_id > 0 and exists(spark, previous) else f"{self.root}/batches/*/max"
        maxima = spark.read.schema(MAX_SCHEMA).parquet(path)
        row = maxima.filter(F.col("batch_id") < batch_id).agg(F.max("max_event_time").alias("m")).first()
        return row["m"] if row else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed(spark, self.root, batch_id):
            return
        rejected = F.col("reject_reason") != F.lit(validate.BAD_TIME)
        checked = validate.check(validate.normalize(batch)).select(
            *validate.CHECKED_COLUMNS, F.when(rejected, F.col("value")).alias("value")
        )
        seen = seen_before(spark, self.root, batch_id)

        def write(staging: str) -> None:
            self._land(ticks, batch_id, staging)
            landed = (spark.read.parquet(f"{staging}/{part}").select(*MESSAGE_ID) for part in ("clean", "quarantine"))
            write_seen(seen, DataFrame.union(*landed), staging)

        with written(unseen(checked, batch, seen), "checked_ticks") as ticks:
            commit(spark, self.root, batch_id, write)

    def _land(self, checked: DataFrame, batch_id: int, staging: str) -> None:
        """Write a batch's clean ticks, its quarantine and its running maximum."""
        spark = checked.sparkSession
        carried = F.lit(self.carried_max(spark, batch_id)).cast("timestamp")
        bid = F.lit(batch_id).cast("long")
        stamped = lateness.with_prior_max(validate.valid_ticks(checked))
        wm = F.greatest(F.col("prior_max"), carried) - F.make_dt_interval(secs=F.lit(self.delay))
        stamped = stamped.withColumn("watermark", wm).withColumn(
            "late", F.coalesce(window_end(F.col("event_time"), self.window) <= F.col("watermark"), F.lit(False))
        )
        timeless = checked.filter(F.col("reject_reason") == F.lit(validate.BAD_TIME)).withColumns(
            {"watermark": F.lit(None).cast("timestamp"), "late": F.lit(False)}
        )
        clean, quarantine = (
            df.withColumn("batch_id", bid).select(*schema.fieldNames())
            for df, schema in (
                (stamped.unionByName(timeless, allowMissingColumns=True), CLEAN_SCHEMA),
                (checked.filter(F.col("reject_reason") != F.lit(validate.BAD_TIME)), QUARANTINE_SCHEMA),
            )
        )
        clean.write.parquet(f"{staging}/clean")
        quarantine.write.parquet(f"{staging}/quarantine")
        # One row per batch: the running maximum for the next batch, and how many ticks
        # were late or rejected, read back from the staged files.  Sliding windows drop
        # a tick from some windows only, so pairs of tick and window are counted too.
        closed = lateness.closed_windows(F.col("event_time"), F.col("watermark"), self.window, self.slide)
        landed = spark.read.parquet(f"{staging}/clean").agg(
            F.max(F.when(F.col("reject_reason").isNull(), F.col("event_time"))).alias("m"),
            F.count_if(F.col("late")).alias("late_ticks"),
            F.coalesce(F.sum(closed), F.lit(0)).alias("late_pairs"),
        ).first()
        rejected = spark.read.parquet(f"{staging}/quarantine").count()
        spark.createDataFrame(
            [(batch_id, landed["m"], landed["late_ticks"], rejected, landed["late_pairs"])], MAX_SCHEMA
        ).withColumn("max_event_time", F.greatest(F.col("max_event_time"), carried)).coalesce(1).write.parquet(
            f"{staging}/max"
        )
        log.info("batch %d: %d ticks late, %d messages rejected", batch_id, landed["late_ticks"], rejected)

    def batch_stats(self, spark: SparkSession) -> DataFrame:
        """Per landed batch: running maximum event time, ticks dropped as late, rejected
        messages, and pairs of tick and sliding window dropped as late."""
        return spark.read.schema(MAX_SCHEMA).parquet(f"{self.root}/batches/*/max")

    def clean(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CLEAN_SCHEMA).parquet(self.clean_glob)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_glob)

    def clean_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(CLEAN_SCHEMA).option("maxFileAge", ANY_AGE).parquet(self.clean_glob)


def land_ticks(
    messages: DataFrame, landing: TickLanding, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the tick stage; with ``available_now`` it stops when the input is drained."""
    w = messages.writeStream.foreachBatch(landing).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
