"""Utilities for any file system supported by Spark, using Hadoop's ``FileSystem`` API."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# A task keeps one file open per output partition up to this limit, then falls back to sorting its rows.
OPEN_FILES_PER_TASK = 8

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``OSError`` if the target exists or the rename fails."""
    file_system, hadoop_path = resolve_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back with the same column order.

    A compression codec set on the session takes precedence over ``codec``.
    """
    spark = df.sparkSession
    codec = spark.conf.get("spark.sql.parquet.compression.codec", codec)
    if partition_by:
        _enable_concurrent_writers(spark)
    df.write.partitionBy(*partition_by).parquet(path, compression=codec)
    if partition_by and not any("=" in name for name in list_folder(spark, path)):
        # An empty partitioned write produces no data files. Add an empty one so readers can infer the schema.
        df.limit(0).write.mode("append").parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent writers, unless already configured, to avoid sorting and spilling in partitioned writes.

    The setting is never restored, as that would break a write that another thread has planned without a sort.
    """
    if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
        spark.conf.set(_MAX_WRITERS_CONF, OPEN_FILES_PER_TASK)
