"""Stream files from an inbox directory, and replay stored tables through one for backfills."""

import uuid
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlab.functions.clock import epoch_seconds
from meterlab.sources.inputs import Inputs, without_nan
from meterlab.sources.schemas import INPUT_SCHEMAS
from meterlab.storage.files import exists, rename
from meterlab.storage.store import TableStore

REPLAY_BATCHES = 3

# Limits the micro-batch size when processing a backlog.
MAX_FILES_PER_BATCH = 1_000

# The column that defines row arrival order for each stored table.
ARRIVAL_ORDER = {
    "meter_readings": "row_id",
    "scoring_rows": "row_id",
    "weather_history": "ts",
    "scoring_requests": "sent_at",
}

Writer = Callable[[DataFrame], DataStreamWriter]


def read_inbox(
    spark: SparkSession, table: str, path: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the schema of ``table``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files
    )
    return without_nan(reader.schema(INPUT_SCHEMAS[table]).parquet(path))


def with_checkpoint(stream_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Return a writer that checkpoints next to its output, so restarts neither lose nor duplicate data."""
    return stream_df.writeStream.option("checkpointLocation", f"{store.root}/progress")


def format_batch_name(batch_id: int) -> str:
    """Return the storage name for a micro-batch, zero-padded so that names sort in batch order."""
    return f"batch-{batch_id:010d}"


def parse_batch_id(name: str) -> int:
    return int(name.removeprefix("batch-"))


def process_available(
    inputs: Inputs,
    table: str,
    writer: Writer,
    store: TableStore,
    inbox: str | None,
    max_files: int = MAX_FILES_PER_BATCH,
) -> None:
    """Process files added to ``inbox`` since the last run, then stop. If ``inbox`` is None, replay the input table."""
    if inbox is None:
        replay(inputs, table, writer, store)
    else:
        stream_df = read_inbox(inputs.spark, table, inbox, max_files)
        writer(stream_df).trigger(availableNow=True).start().awaitTermination()


def replay(
    inputs: Inputs,
    table: str,
    writer: Writer,
    store: TableStore,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a stream from an entire stored table, split into batches in arrival order.

    The query starts for each batch and stops once it has caught up, like a scheduled job, so every
    batch after the first resumes from the checkpoint. An interrupted replay is safe to rerun.
    """
    source_df = inputs.read(table)
    inbox = f"{store.root}/inbox"
    order_column = ARRIVAL_ORDER[table]
    arrival_key = (
        F.col(order_column)
        if order_column == "row_id"
        else epoch_seconds(F.col(order_column))
    )
    if not store.has("replay_cuts"):
        quantiles = F.lit([index / num_batches for index in range(num_batches)])
        store.write(
            "replay_cuts",
            source_df.agg(
                F.percentile_approx(arrival_key, quantiles, 100).alias("cuts")
            ),
        )
    boundaries = store.read("replay_cuts", "cuts array<bigint>").first().cuts or [None]
    for index, (low, high) in enumerate(pairwise([None, *boundaries[1:], None])):
        delivery_path = f"{inbox}/delivery-{index:05d}"
        if not exists(inputs.spark, delivery_path):
            # File sources ignore names starting with an underscore, so the stream never sees a partial write.
            staging_path = f"{inbox}/_{uuid.uuid4().hex}"
            in_batch = F.coalesce(arrival_key >= low, F.lit(True)) & F.coalesce(
                arrival_key < high, F.lit(True)
            )
            source_df.filter(in_batch).write.parquet(staging_path)
            rename(inputs.spark, staging_path, delivery_path)
        process_available(inputs, table, writer, store, inbox)
