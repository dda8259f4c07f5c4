"""The signal stage of the streams: bars, moving-average state and advice.

Clean ticks landed by the tick stage are read as a stream.  Ticks that the
per-tick watermark marked late are left out; every other tick enters a
native event-time window aggregation with a 10-second watermark, which emits
each bar once, when the watermark passes its end.  (No tick left in is ever
behind Spark's own watermark: that one is taken from earlier micro-batches
only, so it never runs ahead of the per-tick one.)

The closed bars feed ``transformWithStateInPandas`` keyed by symbol.  Its
value state holds the symbol's two averages; each micro-batch sorts a
symbol's new bars by window start, continues the recurrence from the stored
averages and stores the new ones.  Bars close in window order, because the
watermark only moves forward and a tick for an earlier window would be late,
so the state never has to look back.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tickwise.functions.parsing import window_text
from tickwise.operators.ema import FAST_SPAN, SLOW_SPAN, TRADE_LABELS
from tickwise.sources.feed import ARRIVAL_COLUMNS
from tickwise.streaming.commit import commit

TREND_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("ema_38", T.DoubleType()),
        T.StructField("ema_100", T.DoubleType()),
        T.StructField("advice", T.StringType()),
        T.StructField("advice_timestamp", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("ema_38", T.DoubleType()), T.StructField("ema_100", T.DoubleType())])


class MovingAverageState(StatefulProcessor):
    """Per-symbol fast and slow averages carried across micro-batches."""

    def __init__(self, fast: int = FAST_SPAN, slow: int = SLOW_SPAN, labels=TRADE_LABELS, seed: str = "close"):
        self.fast = fast
        self.slow = slow
        self.labels = labels
        self.seed = seed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("averages", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bars = pd.concat(list(rows), ignore_index=True).sort_values("window_start", kind="stable")
        a_fast = 2 / (self.fast + 1)
        a_slow = 2 / (self.slow + 1)
        prev_fast = prev_slow = None
        if self.state.exists():
            prev_fast, prev_slow = self.state.get()
        now = int(time.time() * 1000)
        closes = bars["close"].tolist()
        seeds = bars["open"].tolist() if self.seed == "open" else closes
        fasts, slows, advice, stamps = [], [], [], []
        for i, c in enumerate(closes):
            label = None
            if prev_fast is None:
                f = s = float(seeds[i])
            else:
                f = (a_fast * c) + ((1 - a_fast) * prev_fast)
                s = (a_slow * c) + ((1 - a_slow) * prev_slow)
                if f > s and prev_fast <= prev_slow:
                    label = self.labels[0]
                elif s > f and prev_slow <= prev_fast:
                    label = self.labels[1]
            fasts.append(f)
            slows.append(s)
            advice.append(label)
            stamps.append(now if label is not None else None)
            prev_fast, prev_slow = f, s
        self.state.update((prev_fast, prev_slow))
        yield pd.DataFrame(
            {
                "symbol": bars["symbol"].values,
                "window_start": bars["window_start"].values,
                "window_end": bars["window_end"].values,
                "close": closes,
                "ema_38": fasts,
                "ema_100": slows,
                "advice": advice,
                "advice_timestamp": pd.array(stamps, dtype="Int64"),
            }
        )

    def close(self) -> None:
        pass


def closed_bars(
    clean_ticks: DataFrame,
    size: str = "5 minutes",
    delay: str = "10 seconds",
    key: str = "symbol",
    time_col: str = "event_time",
    order=ARRIVAL_COLUMNS,
) -> DataFrame:
    """Bars of the on-time ticks, emitted once their window has closed."""
    arrival = F.struct(*[F.col(c) for c in order])
    on_time = clean_ticks.filter(F.col("reject_reason").isNull() & ~F.col("late"))
    agg = (
        on_time.withWatermark(time_col, delay)
        .groupBy(F.col(key).alias("symbol"), F.window(time_col, size).alias("w"))
        .agg(
            F.min_by("price", arrival).alias("open"),
            F.max_by("price", arrival).alias("close"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )
    return agg.select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "open", "close", "ticks"
    )


def sliding_closed_bars(
    clean_ticks: DataFrame,
    size: str = "5 minutes",
    slide: str = "1 minute",
    delay: str = "10 seconds",
    order=ARRIVAL_COLUMNS,
) -> DataFrame:
    """Bars over sliding windows, emitted once their window has closed.

    A tick belongs to several windows. It is left out of those that had closed at its
    arrival (their end at or before the tick's watermark) and counts in the others.
    """
    arrival = F.struct(*[F.col(c) for c in order])
    pairs = (
        clean_ticks.filter(F.col("reject_reason").isNull())
        .withWatermark("event_time", delay)
        .select("symbol", "price", "watermark", arrival.alias("arrival"), F.window("event_time", size, slide).alias("w"))
        .filter(F.col("watermark").isNull() | (F.col("w.end") > F.col("watermark")))
    )
    return (
        pairs.groupBy("symbol", "w")
        .agg(
            F.min_by("price", "arrival").alias("open"),
            F.max_by("price", "arrival").alias("close"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "open", "close", "ticks")
    )


def streaming_trends(bars: DataFrame, **kwargs) -> DataFrame:
    """Every closed bar with its averages and advice, from per-symbol state."""
    return bars.groupBy("symbol").transformWithStateInPandas(
        statefulProcessor=MovingAverageState(**kwargs),
        outputStructType=TREND_SCHEMA,
        outputMode="Append",
        timeMode="None",
    )


def streaming_signals(trends: DataFrame) -> DataFrame:
    """Advice rows in the result layout; advice_timestamp is the emission time."""
    return trends.filter(F.col("advice").isNotNull()).select(
        "symbol",
        window_text(F.col("window_start")).alias("window_start"),
        window_text(F.col("window_end")).alias("window_end"),
        "ema_38",
        "ema_100",
        "advice",
        "advice_timestamp",
    )


def to_parquet(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once through its checkpoint."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def to_table(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a table that batch jobs append to as well.

    Each micro-batch is renamed into the table's folder whole.  The file sink would
    leave a list of its own files there, and readers would then ignore all others.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        commit(batch.sparkSession, path, batch_id, batch.write.parquet)

    return (
        df.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def to_console(df: DataFrame, rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's new rows, for watching a stream by eye."""
    return df.writeStream.format("console").option("numRows", rows).option("truncate", "false").start()


def read_sink(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
