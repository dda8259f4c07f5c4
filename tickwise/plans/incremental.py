"""Incremental trend advice: fold a new slice of the topic into stored results.

The stored tables hold every bar with its close and both averages, and the signals.  A new
slice arrives after everything stored, so wherever it has ticks for a window its last tick
is that window's new close.  For each symbol the first window the slice touches is found,
and the averages are run again from there on, starting from those of the bar before it.

Both tables are kept by date.  An update writes the dates on which a bar is new or may have
changed, and they take the place of the old ones in a single step.  Other dates keep their
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import validate
from tickwise.operators.bars import bars
from tickwise.operators.ema import ema_scan
from tickwise.plans.trend import signals
from tickwise.session import configure, new_work_dir
from tickwise.sinks.tables import EMA_DOCUMENT_SCHEMA, fs_path, written
from tickwise.sources.feed import ARRIVAL_COLUMNS, read_messages
from tickwise.streaming.commit import batch_dir, commit

TREND_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, close double, ema_38 double, ema_100 double, advice string"
)
TREND_COLUMNS = ["symbol", "window_start", "window_end", "close", "ema_38", "ema_100", "advice"]
DATE = "date_format(window_start, 'yyyy-MM-dd')"


def slice_bars(messages: DataFrame) -> DataFrame:
    ticks = validate.valid_ticks(validate.validated(messages, distinct=False))
    return bars(ticks, ARRIVAL_COLUMNS, counts=False)


class TrendTables:
    """Bars with their averages, and the signals among them, by date under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def dates(self) -> dict[str, int]:
        """The update that last wrote each date."""
        fs, pattern = fs_path(self.spark, f"{self.root}/batches/*/trends/date=*")
        newest: dict[str, int] = {}
        for path in (f.getPath() for f in fs.globStatus(pattern) or []):
            date, update = path.getName().removeprefix("date="), int(path.getParent().getParent().getName())
            newest[date] = max(update, newest.get(date, 0))
        return newest

    def _read(self, table: str, schema, dates: dict[str, int]) -> DataFrame:
        paths = [f"{batch_dir(self.root, update)}/{table}/date={date}" for date, update in dates.items()]
        if table == "signals":  # a date may have none
            paths = [p for p in paths if (at := fs_path(self.spark, p))[0].exists(at[1])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def trends(self) -> DataFrame:
        """Every bar with its averages and advice."""
        return self._read("trends", TREND_SCHEMA, self.dates())

    def signals(self) -> DataFrame:
        """The stored signal table."""
        return self._read("signals", EMA_DOCUMENT_SCHEMA, self.dates())

    def fold(self, messages: DataFrame) -> None:
        """Fold messages that arrived after all earlier ones into both tables."""
        dates, stored = self.dates(), self.trends()
        new_bars = slice_bars(messages).select("symbol", "window_start", "window_end", "close")
        with written(new_bars, "new_bars") as new:
            first = new.groupBy("symbol").agg(F.min("window_start").alias("_first"))
            old = stored.join(first, "symbol")
            later = old.filter(F.col("window_start") >= F.col("_first")).select(*new.columns)
            tail = later.join(new, ["symbol", "window_start"], "left_anti").unionByName(new)
            before = (
                old.filter(F.col("window_start") < F.col("_first"))
                .groupBy("symbol")
                .agg(F.max_by(F.struct("ema_38", "ema_100"), "window_start").alias("_s"))
                .select("symbol", "_s.ema_38", "_s.ema_100")
            )
            with written(ema_scan(tail, state=before).select(*TREND_COLUMNS), "new_trends") as changed:
                touched = {r[0] for r in changed.selectExpr(DATE).distinct().collect()}
                if not touched:
                    return
                same = self._read("trends", TREND_SCHEMA, {d: u for d, u in dates.items() if d in touched})
                same = same.join(changed.select("symbol", "window_start"), ["symbol", "window_start"], "left_anti")
                result = same.select(*TREND_COLUMNS).unionByName(changed)

                def write(staging: str) -> None:
                    result.withColumn("date", F.expr(DATE)).write.partitionBy("date").parquet(f"{staging}/trends")
                    found = signals(self.spark.read.schema(f"{TREND_SCHEMA}, date string").parquet(f"{staging}/trends"))
                    found.withColumn("date", F.substring("window_start", 1, 10)).write.partitionBy("date").parquet(f"{staging}/signals")

                commit(self.spark, self.root, max(dates.values(), default=-1) + 1, write)


def trend_advice_incremental(spark: SparkSession, tables_dir: str, cut=None, root: str | None = None) -> DataFrame:
    """Signals after a first run over messages published before ``cut`` and a
    second run folding in the rest; equal to a full recomputation.

    Without ``cut`` the median publish time is used."""
    configure(spark)
    msgs = read_messages(spark, tables_dir)
    if cut is None:
        micros = msgs.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [0.5], 0.001)[0]
        cut_col = F.timestamp_micros(F.lit(int(micros)))
    else:
        cut_col = F.lit(cut).cast("timestamp")
    tables = TrendTables(spark, root or new_work_dir(spark, "trend_incremental"))
    tables.fold(msgs.filter(F.col("timestamp") < cut_col))
    tables.fold(msgs.filter(F.col("timestamp") >= cut_col))
    return tables.signals()
