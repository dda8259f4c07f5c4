"""Streaming jobs over the tick topic and the advice topic.

Every job keeps its progress in checkpoints under one run folder, ``root``, and can be
stopped at any point. Called again with the same ``root`` it goes on from there; without
one it starts a new run. The ``availableNow`` triggers drain what has landed and stop.

The tick stage (``tickwise.streaming.ticks``) parses the topic once; the
signal branch and the chart branch each follow its landed output with their
own checkpoints, so one branch can fail or restart without touching the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import validate
from tickwise.plans.history import WATCHLIST_BROADCAST_ROWS, points_of, small, watched_symbols
from tickwise.session import configure_streaming, new_work_dir, table_path
from tickwise.sinks import tables
from tickwise.sinks.chart_store import ChartStore
from tickwise.sinks.messages import LOG_PARTITIONS
from tickwise.sources.advice import ADVICE_COLUMNS, advice_rows
from tickwise.sources.feed import FEED_SCHEMA
from tickwise.streaming.board import SignalBoard, keep_board
from tickwise.streaming.commit import commit
from tickwise.streaming.delivery import MessageLanding
from tickwise.streaming.ticks import (
    FILES_PER_TRIGGER,
    TickLanding,
    kafka_stream,
    land_ticks,
    parquet_stream,
)
from tickwise.streaming.trend import (
    closed_bars,
    read_sink,
    sliding_closed_bars,
    streaming_signals,
    streaming_trends,
    to_parquet,
    to_table,
)
from tickwise.functions.parsing import ascii_lower

TOPIC_SETTINGS = "spark.tickwise.topic"  # .servers and .name of a live tick topic


class TickStreams:
    """The streams of one deployment, all under ``root``.

    ``source`` is a folder of Parquet message files, or a stream of messages such as
    ``kafka_stream`` gives.  Started again with the same ``root``, every stream goes on
    where it stopped.
    """

    def __init__(
        self, spark: SparkSession, source: str | DataFrame, root: str, files_per_trigger: int = FILES_PER_TRIGGER
    ):
        self.spark = configure_streaming(spark)
        self.source = source
        self.root = root.rstrip("/")
        self.files_per_trigger = files_per_trigger
        self.landing = TickLanding(f"{self.root}/ticks")

    def ckpt(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- stages ------------------------------------------------------------

    def messages(self) -> DataFrame:
        """The topic as a stream, copies included."""
        if isinstance(self.source, DataFrame):
            return self.source
        return parquet_stream(self.spark, FEED_SCHEMA, self.source, self.files_per_trigger)

    def land(self) -> None:
        """Tick stage: validate, stamp and land the messages that have arrived."""
        land_ticks(self.messages(), self.landing, self.ckpt("ticks")).awaitTermination()

    def bars(self) -> None:
        bars = closed_bars(self.landing.clean_stream(self.spark))
        to_parquet(bars, self.out("bars"), self.ckpt("bars")).awaitTermination()

    def trends(self) -> DataFrame:
        return streaming_trends(closed_bars(self.landing.clean_stream(self.spark)))

    def signals(self, table: str | None = None, sliding: bool = False) -> None:
        """Signal branch: append each Buy/Sell signal once, to the given document table if any."""
        if sliding:
            trends = streaming_trends(sliding_closed_bars(self.landing.clean_stream(self.spark)))
        else:
            trends = self.trends()
        sig = streaming_signals(trends)
        if table:
            to_table(sig, table, self.ckpt("signals")).awaitTermination()
        else:
            to_parquet(sig, self.out("signals"), self.ckpt("signals")).awaitTermination()

    def charts(self, store: ChartStore, watch: DataFrame | None) -> None:
        """Chart branch: upsert the priced ticks' points into the chart store.

        Each micro-batch is merged by doc_id, so a replayed batch adds nothing.
        ``watch`` (symbol, index_name) restricts it to watched symbols; without
        it every symbol goes to its lower-cased collection.
        """
        ticks = self.landing.clean_stream(self.spark)
        if watch is not None:
            ticks = ticks.join(watch, "symbol")
        else:
            ticks = ticks.withColumn("index_name", ascii_lower(F.col("symbol")))
        points = points_of(ticks)

        def upsert(batch: DataFrame, batch_id: int) -> None:
            store.upsert(batch)

        q = (
            points.writeStream.foreachBatch(upsert)
            .option("checkpointLocation", self.ckpt(f"charts-{store.path.rsplit('/', 1)[-1]}"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def board(self, show=print) -> SignalBoard:
        """Board branch: standing advice and latest price per symbol, printing each new signal."""
        board = SignalBoard(self.out("board"), show)
        ticks = self.landing.clean_stream(self.spark)
        keep_board(ticks, streaming_signals(self.trends()), board, self.ckpt("board")).awaitTermination()
        return board

    def advice_log(self, path: str) -> None:
        """Publish signals as JSON messages keyed by symbol, in window order per key."""
        sig = streaming_signals(self.trends())

        def publish(batch: DataFrame, batch_id: int) -> None:
            from pyspark.sql import Window

            part = F.pmod(F.hash(F.col("symbol")), F.lit(LOG_PARTITIONS)).cast("int")
            rank = F.row_number().over(Window.partitionBy("partition").orderBy("window_start", "key"))
            body = F.to_json(
                F.struct("symbol", "window_start", "window_end", "ema_38", "ema_100", "advice", "advice_timestamp")
            )
            msgs = batch.select(
                F.col("symbol").alias("key"), "window_start", body.alias("value"), part.alias("partition")
            ).withColumn("offset", F.lit(batch_id).cast("long") * F.lit(1 << 32) + rank)
            commit(self.spark, path, batch_id, lambda staging: msgs.write.parquet(f"{staging}/messages"))

        q = (
            sig.writeStream.foreachBatch(publish)
            .option("checkpointLocation", self.ckpt("advice_log"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def _source(spark: SparkSession, tables_dir: str) -> str | DataFrame:
    """The live topic that the session's settings name, or else the folder's message files."""
    servers, topic = (spark.conf.get(f"{TOPIC_SETTINGS}.{key}", None) for key in ("servers", "name"))
    return kafka_stream(spark, servers, topic) if servers and topic else table_path(tables_dir, "feed_messages")


def _streams(spark: SparkSession, tables_dir: str, name: str, root: str | None) -> TickStreams:
    return TickStreams(spark, _source(spark, tables_dir), root or new_work_dir(spark, name))


def message_stream_source(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The tick topic consumed as a stream, each message once."""
    s = _streams(spark, tables_dir, "message_source", root)
    landing = MessageLanding(s.out("messages"), lambda m: m.select("partition", "offset", "timestamp", "key", "value"))
    _foreach(s.messages(), landing, s.ckpt("messages"))
    return landing.rows(spark)


def stream_tick_validate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Validate the topic continuously into a clean table and a quarantine."""
    s = _streams(spark, tables_dir, "tick_validate", root)
    s.land()
    cols = validate.VALIDATE_COLUMNS
    return s.landing.clean(spark).select(*cols).unionByName(s.landing.quarantine(spark).select(*cols))


def stream_tumbling_5m(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Five-minute bars emitted once per window after the watermark closes it."""
    s = _streams(spark, tables_dir, "tumbling_5m", root)
    s.land()
    s.bars()
    return read_sink(spark, s.out("bars"))


def stream_trend_advice(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Buy/Sell signals produced continuously from the tick topic."""
    s = _streams(spark, tables_dir, "trend_advice", root)
    s.land()
    s.signals()
    return read_sink(spark, s.out("signals"))


def stream_signal_board(spark: SparkSession, tables_dir: str, root: str | None = None, show=print) -> DataFrame:
    """Keep a board of every symbol's standing advice and latest price, and print each new signal."""
    s = _streams(spark, tables_dir, "signal_board", root)
    s.land()
    return s.board(show).current(spark)


def stream_sliding_trend_advice(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Streaming signals over sliding 5-minute windows advancing every minute."""
    s = _streams(spark, tables_dir, "sliding_trend", root)
    s.land()
    s.signals(sliding=True)
    return read_sink(spark, s.out("signals"))


def _store(spark: SparkSession, tables_dir: str, s: TickStreams) -> ChartStore:
    store = ChartStore(spark, s.out("chart_store"))
    if not tables.exists(spark, f"{store.path}/_SUCCESS"):
        store.load(spark.read.parquet(table_path(tables_dir, "chart_points")))
    return store


def stream_ticker_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the watched symbols' chart collections current from the topic."""
    s = _streams(spark, tables_dir, "ticker_history", root)
    store = _store(spark, tables_dir, s)
    watch = small(watched_symbols(spark, tables_dir), WATCHLIST_BROADCAST_ROWS)
    store.ensure(watch.select(F.col("index_name").alias("name")))
    s.land()
    s.charts(store, watch)
    return store.points()


def stream_price_series_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep every symbol's chart collection current from the topic."""
    s = _streams(spark, tables_dir, "price_series", root)
    store = _store(spark, tables_dir, s)
    s.land()
    s.charts(store, None)
    return store.points()


def stream_fanout(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One parse of the topic feeding the signal branch and the chart branch."""
    s = _streams(spark, tables_dir, "fanout", root)
    store = _store(spark, tables_dir, s)
    watch = small(watched_symbols(spark, tables_dir), WATCHLIST_BROADCAST_ROWS)
    store.ensure(watch.select(F.col("index_name").alias("name")))
    s.land()
    s.signals()
    s.charts(store, watch)
    return s.landing.clean(spark).select(*validate.VALIDATE_COLUMNS)


def stream_ema_document_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append streaming signals to the EMA document table, each once."""
    s = _streams(spark, tables_dir, "ema_documents", root)
    path = s.out("ema_documents")
    tables.ensure_table(spark, path, tables.EMA_DOCUMENT_SCHEMA)
    s.land()
    s.signals(path)
    return tables.read(spark, path, tables.EMA_DOCUMENT_SCHEMA)


def advice_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish each streaming signal on the advice log, keyed by symbol."""
    s = _streams(spark, tables_dir, "advice_publish", root)
    s.land()
    path = s.out("advice_log")
    s.advice_log(path)
    return spark.read.parquet(f"{path}/batches/*/messages").select("key", "window_start", "value")


def stream_advisory_feed_read(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Follow the advice topic and keep typed advice rows."""
    configure_streaming(spark)
    root = root or new_work_dir(spark, "advisory_feed")
    raw = parquet_stream(spark, FEED_SCHEMA, table_path(tables_dir, "advice_messages"))
    landing = MessageLanding(f"{root}/advice", lambda m: advice_rows(m).select(*ADVICE_COLUMNS))
    _foreach(raw, landing, f"{root}/_checkpoints/advice")
    return landing.rows(spark)


def _foreach(df: DataFrame, fn, checkpoint: str) -> None:
    df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def stream_csv_to_feed(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish CSV rows as messages while files land, each row once."""
    from tickwise.streaming.files import CsvFeedLanding, line_stream

    configure_streaming(spark)
    root = root or new_work_dir(spark, "csv_feed_stream")
    landing = CsvFeedLanding(f"{root}/feed")
    _foreach(line_stream(spark, table_path(tables_dir, "tick_lines")), landing, f"{root}/_checkpoints/feed")
    return landing.messages(spark)


def stream_breakout_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The file-based breakout report as a stream with a zero-delay arrival-time watermark."""
    from tickwise.operators.ema import BREAKOUT_LABELS
    from tickwise.streaming.files import PositionalLanding, line_stream

    configure_streaming(spark)
    root = root or new_work_dir(spark, "breakout_stream")
    landing = PositionalLanding(f"{root}/ticks")
    _foreach(line_stream(spark, table_path(tables_dir, "tick_lines")), landing, f"{root}/_checkpoints/ticks")
    on_time = landing.ticks_stream(spark).withColumn("reject_reason", F.lit(None).cast("string"))
    bars = closed_bars(
        on_time, size="1 minute", delay="0 seconds", time_col="arrival_time", order=("file_path", "line_no")
    )
    trends = streaming_trends(bars, seed="open", labels=BREAKOUT_LABELS)
    out = trends.select(
        "symbol",
        F.unix_millis("window_start").alias("window_start"),
        F.unix_millis("window_end").alias("window_end"),
        "ema_38",
        "ema_100",
        "advice",
        "advice_timestamp",
    )
    to_parquet(out, f"{root}/report", f"{root}/_checkpoints/report").awaitTermination()
    return read_sink(spark, f"{root}/report")
