"""Intermediate tables and checkpoints in the directory shared by all executors."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from meterlab.storage.files import resolve_path, write_parquet

STEPS_PER_CHECKPOINT = 20

_intermediate_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_block"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset.

    It then gets a temporary folder, which is removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="meterlab-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/meterlab/{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path, registered for cleanup by the enclosing ``discarding_intermediates`` context, if any."""
    path = new_scratch_path(spark)
    _intermediate_paths.get([]).append((spark, path))
    return path


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    The result survives executor loss, truncates the lineage, and has accurate size statistics, which
    let downstream joins decide whether to broadcast it.
    """
    return write_parquet(
        df, new_intermediate_path(df.sparkSession), partition_by, codec
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving partition and row order."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


class PeriodicCheckpointer:
    """Caches each step of an iterative RDD computation while keeping storage use bounded.

    Periodic checkpoints truncate the lineage. Each is deleted once a newer one is written or the context exits.
    """

    def __init__(self, spark: SparkSession):
        _ensure_checkpoint_dir(spark)
        self._spark = spark
        self._steps = 0
        self._cached = []
        self._checkpointed = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def advance(self, step: RDD) -> RDD:
        """Persist ``step`` and return it for the next iteration. Must be called before any action computes it."""
        self._steps += 1
        # Python records are already bytes. A serialized storage level would decompress and copy them in every job.
        self._cached.append(step.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if self._steps % STEPS_PER_CHECKPOINT == 0:
            step.checkpoint()
            self._checkpointed.append(step)
        # Rewrap the RDD: a derived RDD references its parent even after a checkpoint, keeping every broadcast alive.
        return RDD(step._jrdd, step.context, step._jrdd_deserializer)

    def release_earlier(self) -> None:
        """Release all but the latest cached RDD and checkpoint. Call after an action has computed the latest step."""
        self._release(keep=1)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_path := self._checkpointed.pop(0).getCheckpointFile():
                file_system, hadoop_path = resolve_path(self._spark, checkpoint_path)
                file_system.delete(hadoop_path, True)


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files when the context exits."""
    with discarding_intermediates():
        yield materialize(df)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete only the intermediate directories created within this context.

    Can also decorate jobs whose result is stored or small, and so does not depend on those directories.
    """
    created_paths = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for spark, path in created_paths:
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)
