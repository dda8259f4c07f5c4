"""Output tables with declared schemas, created only when absent."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.session import new_work_dir

EMA_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("ema_38", T.DoubleType()),
        T.StructField("ema_100", T.DoubleType()),
        T.StructField("advice", T.StringType()),
        T.StructField("advice_timestamp", T.LongType()),
    ]
)

STATIC_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (a metadata call on the driver)."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


@contextmanager
def written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a table in the work folder, for steps that read it more than once.

    The table is removed at the end of the block.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, p = fs_path(spark, path)
        fs.delete(p, True)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists.

    Returns True when it was created.  An existing table is never touched.
    """
    if exists(spark, path):
        return False
    spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(path)
    return True


def append(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows in the declared column order and types."""
    cols = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    df.select(*cols).write.mode("append").parquet(path)


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a table, those that streams committed in subfolders included."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
