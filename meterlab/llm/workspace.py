"""Temporary tables for multi-pass operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlab.storage.files import resolve_path
from meterlab.storage.scratch import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager that stores temporary tables in the shared scratch directory and deletes them on exit.

    A stored table survives executor loss and truncates the lineage. Since each pass ends by storing a table,
    shuffle cleanup is enabled within the context so Spark deletes a pass's shuffle files as soon as it finishes.
    Use ``materialize`` instead for results that must outlive the context.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Workspace:
        self._root = new_scratch_path(self.spark)
        self._cleanup_before = self.spark.conf.get(_SHUFFLE_CLEANUP)
        self.spark.conf.set(_SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        self.spark.conf.set(_SHUFFLE_CLEANUP, self._cleanup_before)
        self._remove(self._root)

    def store(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` to Parquet with the given writer ``options`` and read it back, so it is computed only once."""
        path = f"{self._root}/{len(self._tables)}"
        df.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((stored_df, path))
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store`` without waiting for the context to exit."""
        for stored_df, path in self._tables:
            if any(stored_df is table for table in tables):
                self._remove(path)

    def _remove(self, path: str) -> None:
        file_system, directory = resolve_path(self.spark, path)
        file_system.delete(directory, True)
