"""Versioned tables in an output directory, on any file system that Spark can write to.

Each write creates the next version directory: ``<name>/v00001``, ``<name>/v00002`` and so on.
Readers use the latest version that has Spark's ``_SUCCESS`` marker. A rerun therefore replaces a
table atomically, a failed run leaves the previous version in place, and partial writes are never
read. Nothing is deleted: old versions are left to the storage system's retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlab.frames import create_small_df
from meterlab.session import run_concurrently_by_key
from meterlab.storage.files import exists, list_folder, touch, write_parquet
from meterlab.storage.scratch import new_scratch_path

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v(\d+)")


class TableStore:
    """Manages versioned tables under ``root``, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path for the next version and commit it if the context exits without an error."""
        path = self._version_path(name, max(self._versions(name), default=0) + 1)
        yield path
        touch(self.spark, f"{path}/{_SUCCESS_MARKER}")

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return self._current(name) is not None

    def path(self, name: str) -> str:
        """Return the path of the latest committed version of ``name``."""
        path = self._current(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.root} holds no complete version of {name!r}"
            )
        return path

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a Parquet table and read it back."""
        with self.new_version(name) as path:
            return write_parquet(df, path, partition_by, codec="zstd")

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write new versions of several tables concurrently and return the stored DataFrames in order."""
        return list(
            run_concurrently_by_key(
                self.spark, tables, lambda name: self.write(name, tables[name])
            ).values()
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version of a table. Pass ``schema`` to skip schema inference."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def append(
        self, name: str, part_name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Add a named part to an append-only table. Committed parts are skipped, so retries are idempotent."""
        if not self.has(f"{name}/{part_name}"):
            with self.new_version(f"{name}/{part_name}") as path:
                df.write.partitionBy(*partition_by).parquet(path)

    def parts(self, name: str) -> list[str]:
        """Return the paths of an append-only table's committed parts, sorted by part name."""
        part_names = list_folder(self.spark, f"{self.root}/{name}")
        return [
            path
            for part_name in part_names
            if (path := self._current(f"{name}/{part_name}"))
        ]

    def read_parts(self, name: str, schema: StructType | str) -> DataFrame:
        """Read all committed parts of an append-only table into one DataFrame."""
        paths = self.parts(name)
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:05d}"

    def _versions(self, name: str) -> list[int]:
        entries = list_folder(self.spark, f"{self.root}/{name}")
        return [
            int(match[1])
            for entry in entries
            if (match := _VERSION_PATTERN.fullmatch(entry))
        ]

    def _current(self, name: str) -> str | None:
        for version in sorted(self._versions(name), reverse=True):
            path = self._version_path(name, version)
            if exists(self.spark, f"{path}/{_SUCCESS_MARKER}"):
                return path
        return None
