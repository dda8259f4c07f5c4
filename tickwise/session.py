"""Session settings and the shared work folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job relies on.

    Tick times arrive as zone-less text and are read as UTC, and window bounds
    are printed in UTC, so the session zone is pinned.  Adaptive execution lets
    Spark coalesce small shuffle partitions, split skewed join partitions and
    switch to broadcast joins when a side turns out small at run time.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Settings for the stateful streams: RocksDB state, the only provider that
    supports transformWithState, keeps per-key state off the JVM heap."""
    configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    A cluster must name one (``spark.checkpoint.dir``); a session running in
    local mode without one gets a fresh temporary folder on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; "
                "the jobs keep their tables, progress and state there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tickwise/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
