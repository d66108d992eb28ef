"""A merge-on-read Parquet table whose write cost scales with micro-batch size rather than table size.

The table itself holds the state. A state store would have to retain every key indefinitely, since rows
can arrive arbitrarily late. Instead, each batch is reduced and appended as a sorted *run*, and runs are
merged on read. Tiered compaction limits the number of runs: every eighth batch is compacted with the seven
before it, every 64th also with the seven preceding eight-batch runs, and so on. A row is thus rewritten once
per eightfold growth of the stream, and the live runs can be derived from the batch id without a directory listing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from meterlab.frames import create_small_df
from meterlab.operators.grouping import reduce_by_key
from meterlab.storage.files import list_folder
from meterlab.storage.store import TableStore
from meterlab.streaming.inbox import format_batch_name, parse_batch_id

COMPACTION_FAN_IN = 8


class MergedTable:
    """Reduces rows of ``schema`` to one per key with ``combine``, which must be associative and commutative.

    Runs are sorted by the ``order`` column so that filters on it benefit from data skipping. If there are
    nearly as many keys as input rows, pass the key columns as ``spread_by`` to limit the keys per task.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        order: str,
        combine: Callable[[DataFrame], DataFrame],
        spread_by: Sequence[str] = (),
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._order = order
        self._combine = combine
        self._spread_by = spread_by

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch atomically. Batch ids start at 0, and retrying a committed batch is a no-op."""
        if not self._store.has(self._run(batch_id)):
            runs_to_compact = [
                run
                for run in _live_runs(batch_id)
                if run not in _live_runs(batch_id + 1)
            ]
            merged_df = self._combined(
                self._read(runs_to_compact).unionByName(batch_df)
            )
            self._store.append(
                self._name,
                format_batch_name(batch_id),
                merged_df.sortWithinPartitions(self._order),
            )

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        return self._combined(self.rows_before(self._batch_count()))

    def rows_before(self, batch_id: int) -> DataFrame:
        """Read the runs covering all batches before ``batch_id``. A key appears once per run that contains it."""
        return self._read(_live_runs(batch_id))

    def superseded(self) -> list[str]:
        """Return the paths of runs superseded by compaction, which a retention job may delete."""
        batch_count = self._batch_count()
        superseded_runs = (
            run
            for run in self._stored_runs()
            if run < batch_count and run not in _live_runs(batch_count)
        )
        return [f"{self._store.root}/{self._run(run)}" for run in superseded_runs]

    def _combined(self, df: DataFrame) -> DataFrame:
        return (
            reduce_by_key(df, self._spread_by, self._combine)
            if self._spread_by
            else self._combine(df)
        )

    def _run(self, batch_id: int) -> str:
        return f"{self._name}/{format_batch_name(batch_id)}"

    def _stored_runs(self) -> list[int]:
        return [
            parse_batch_id(name)
            for name in list_folder(
                self._store.spark, f"{self._store.root}/{self._name}"
            )
        ]

    def _batch_count(self) -> int:
        return next(
            (
                run + 1
                for run in reversed(self._stored_runs())
                if self._store.has(self._run(run))
            ),
            0,
        )

    def _read(self, runs: list[int]) -> DataFrame:
        spark = self._store.spark
        paths = [self._store.path(self._run(run)) for run in runs]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], self._schema)
        )


def _live_runs(batch_count: int) -> list[int]:
    """Return the runs covering the first ``batch_count`` batches, each identified by its last batch id."""
    runs, batches_per_run = [], 1
    while batch_count:
        while batch_count % (batches_per_run * COMPACTION_FAN_IN) == 0:
            batches_per_run *= COMPACTION_FAN_IN
        runs.append(batch_count - 1)
        batch_count -= batches_per_run
    return runs
