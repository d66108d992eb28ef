"""Streaming range validation for weather observations."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlab.domain import WEATHER_BOUNDS
from meterlab.frames import aggregate_by_label
from meterlab.operators.quality import out_of_bounds
from meterlab.session import run_concurrently
from meterlab.sources.inputs import Inputs, Source
from meterlab.sources.schemas import INPUT_SCHEMAS
from meterlab.storage.store import TableStore
from meterlab.streaming.inbox import (
    MAX_FILES_PER_BATCH,
    format_batch_name,
    process_available,
    with_checkpoint,
)
from meterlab.streaming.merged_table import MergedTable

__all__ = ["stream_weather_range_monitor"]


def range_monitor_writer(weather: DataFrame, store: TableStore) -> DataStreamWriter:
    """Return a writer that routes rows to ``accepted`` or ``quarantine`` and updates the data quality counts."""
    counts_table = quality_counts_table(store)
    invalid_measures = F.array_compact(
        F.array(
            *(
                F.when(out_of_bounds(name, WEATHER_BOUNDS), name)
                for name in WEATHER_BOUNDS
            )
        )
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        is_valid = F.array_size(invalid_measures) == 0
        batch_counts = aggregate_by_label(
            batch_df,
            "measure",
            {name: _quality_aggregates(name) for name in WEATHER_BOUNDS},
            by=["site_id"],
        )
        run_concurrently(
            store.spark,
            lambda: store.append("accepted", batch_name, batch_df.filter(is_valid)),
            lambda: store.append(
                "quarantine",
                batch_name,
                batch_df.filter(~is_valid).withColumn(
                    "broken_measures", invalid_measures
                ),
            ),
            lambda: counts_table.merge(batch_counts, batch_id),
        )

    return with_checkpoint(weather, store).foreachBatch(validate_batch)


def read_accepted(store: TableStore) -> DataFrame:
    """Return the observations that passed all range checks."""
    return store.read_parts("accepted", INPUT_SCHEMAS["weather_history"])


def read_quarantine(store: TableStore) -> DataFrame:
    """Return the quarantined observations, with their out-of-range measures in ``broken_measures``."""
    return store.read_parts(
        "quarantine",
        f"{INPUT_SCHEMAS['weather_history']}, broken_measures array<string>",
    )


def read_quality_counts(store: TableStore) -> DataFrame:
    """Return the row, null and violation counts and the latest violation timestamp per site and measure."""
    return quality_counts_table(store).read()


def stream_weather_range_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Validate incoming weather data, quarantine out-of-range rows and track data quality counts per site."""
    store = TableStore(spark, output_dir)
    writer = partial(range_monitor_writer, store=store)
    process_available(
        Inputs.of(spark, source), "weather_history", writer, store, inbox, batch_files
    )
    return read_quality_counts(store)


def _quality_aggregates(measure: str) -> dict[str, Column]:
    is_violation = out_of_bounds(measure, WEATHER_BOUNDS)
    return {
        "row_count": F.count("*"),
        "missing_count": F.count_if(F.isnull(measure)),
        "violations": F.count_if(is_violation),
        "last_violation_ts": F.max(F.when(is_violation, F.col("ts"))),
    }


def quality_counts_table(store: TableStore) -> MergedTable:
    """Return the table of running data quality counts."""

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("site_id", "measure").agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "missing_count", "violations")
            ),
            F.max("last_violation_ts").alias("last_violation_ts"),
        )

    schema = (
        "site_id bigint, measure string, row_count bigint, missing_count bigint, violations bigint,"
        " last_violation_ts timestamp_ntz"
    )
    return MergedTable(store, "quality_counts", schema, "site_id", merge_counts)
