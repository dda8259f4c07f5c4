"""A live board with one row per symbol: its standing advice and its latest price.

Each micro-batch brings new ticks and new signals.  They are merged with the board as it
stands, and the new board takes the place of the old one in a single step, so readers see
one row per symbol at every moment.  A batch that is delivered again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.sinks.tables import exists, fs_path, written
from tickwise.sources.feed import ARRIVAL_COLUMNS
from tickwise.streaming.commit import batch_dir, commit, committed

BOARD_COLUMNS = ["symbol", "advice", "window_start", "window_end", "signals", "last_price", "last_event_time"]
ARRIVED = "struct<timestamp: timestamp, partition: int, offset: long>"
BOARD_SCHEMA = (
    "symbol string, advice string, window_start string, window_end string, signals long, "
    f"last_price double, last_event_time timestamp, arrived {ARRIVED}"
)
VERSIONS = 2  # boards that are kept, so that readers of the last one can finish


def board_rows(ticks: DataFrame, signals: DataFrame) -> DataFrame:
    """Ticks and signals of the streams as changes to the board."""
    valid = ticks.filter(F.col("reject_reason").isNull())
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    priced = valid.select(
        "symbol",
        *(none("string", c) for c in ("advice", "window_start", "window_end")),
        F.lit(0).cast("long").alias("signals"),
        F.col("price").alias("last_price"),
        F.col("event_time").alias("last_event_time"),
        F.struct(*ARRIVAL_COLUMNS).alias("arrived"),
    )
    advised = signals.select(
        *BOARD_COLUMNS[:4],
        F.lit(1).cast("long").alias("signals"),
        none("double", "last_price"), none("timestamp", "last_event_time"), none(ARRIVED, "arrived"),
    )
    return priced.unionByName(advised)


def merge(rows: DataFrame) -> DataFrame:
    """One row per symbol: the signal of the latest window, the last tick to arrive, and the signals counted."""
    return rows.groupBy("symbol").agg(
        *(F.max_by(c, "window_start").alias(c) for c in ("advice", "window_start", "window_end")),
        F.sum("signals").alias("signals"),
        *(F.max_by(c, "arrived").alias(c) for c in ("last_price", "last_event_time")),
        F.max("arrived").alias("arrived"),
    )


class SignalBoard:
    """The board under ``root``. ``show`` is called with the text of each new signal."""

    def __init__(self, root: str, show=print):
        self.root = root.rstrip("/")
        self.show = show
        self.made: list[int] = []

    def _newest(self, spark: SparkSession, before: int | None = None) -> str | None:
        if not exists(spark, f"{self.root}/batches"):
            return None
        fs, folder = fs_path(spark, f"{self.root}/batches")
        found = sorted(int(f.getPath().getName()) for f in fs.listStatus(folder))
        found = [batch for batch in found if before is None or batch < before]
        return f"{batch_dir(self.root, found[-1])}/board" if found else None

    def _state(self, spark: SparkSession, path: str | None) -> DataFrame:
        return spark.read.schema(BOARD_SCHEMA).parquet(path) if path else spark.createDataFrame([], BOARD_SCHEMA)

    def current(self, spark: SparkSession) -> DataFrame:
        """The board: every symbol that has had a signal."""
        return self._state(spark, self._newest(spark)).filter("signals > 0").select(*BOARD_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the board, then print its signals. A signal is printed once at most."""
        spark = batch.sparkSession
        if committed(spark, self.root, batch_id):
            return
        with written(batch, "board_rows") as rows:
            board = merge(self._state(spark, self._newest(spark, batch_id)).unionByName(rows))
            commit(spark, self.root, batch_id, lambda staging: board.write.parquet(f"{staging}/board"))
            for row in rows.filter("signals > 0").orderBy("window_start", "symbol").toLocalIterator():
                self.show(f"{row['window_end']} {row['advice']} {row['symbol']}")
        self.made.append(batch_id)
        while len(self.made) > VERSIONS:
            fs, old = fs_path(spark, batch_dir(self.root, self.made.pop(0)))
            fs.delete(old, True)


def keep_board(ticks: DataFrame, signals: DataFrame, board: SignalBoard, checkpoint: str) -> StreamingQuery:
    """Start the stream that keeps the board; it stops when the input is drained."""
    stream = board_rows(ticks, signals).writeStream.foreachBatch(board).option("checkpointLocation", checkpoint)
    return stream.trigger(availableNow=True).start()
