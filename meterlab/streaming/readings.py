"""Streaming jobs that incrementally update tables from meter readings and their corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlab.functions.clock import day_of
from meterlab.functions.meters import is_known_meter
from meterlab.operators.readings import convert_site_statistics, is_positive_reading
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.store import TableStore
from meterlab.streaming.inbox import (
    MAX_FILES_PER_BATCH,
    process_available,
    with_checkpoint,
)
from meterlab.streaming.merged_table import MergedTable

__all__ = ["stream_daily_site_load", "stream_latest_readings"]


def daily_load_writer(
    readings: DataFrame, sites: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Return a writer that aggregates each micro-batch of readings and merges it into the daily totals."""
    table = daily_load_table(store)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.groupBy(
            "site_id", "meter", day_of(F.col("ts")).alias("day")
        ).agg(
            F.count("*").alias("reading_count"),
            F.sum("meter_reading").alias("total_reading"),
            F.max("meter_reading").alias("max_reading"),
        )
        table.merge(
            convert_site_statistics(totals, sites, "total_reading", "max_reading"),
            batch_id,
        )

    return with_checkpoint(
        readings.filter(is_positive_reading() & is_known_meter()), store
    ).foreachBatch(merge_batch)


def read_daily_load(store: TableStore) -> DataFrame:
    """Return the running count, mean and maximum of positive readings per site, meter type and day."""
    mean = (F.col("total_reading") / F.col("reading_count")).alias("mean_reading")
    return (
        daily_load_table(store)
        .read()
        .select("site_id", "meter", "day", "reading_count", mean, "max_reading")
    )


def stream_daily_site_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally aggregate daily consumption per site and meter type, with no cutoff for late data."""
    inputs = Inputs.of(spark, source)
    store = TableStore(spark, output_dir)
    writer = partial(daily_load_writer, sites=inputs.read("sites"), store=store)
    process_available(inputs, "meter_readings", writer, store, inbox, batch_files)
    return read_daily_load(store)


def latest_readings_writer(readings: DataFrame, store: TableStore) -> DataStreamWriter:
    """Return a writer that upserts readings, keeping the highest ``row_id`` per key regardless of arrival order."""
    deliveries = readings.withColumn("deliveries", F.lit(1).cast("long"))
    return with_checkpoint(deliveries, store).foreachBatch(
        latest_readings_table(store).merge
    )


def read_latest_readings(store: TableStore) -> DataFrame:
    """Return the latest reading and its ``deliveries`` count per building, meter and timestamp."""
    return latest_readings_table(store).read()


def stream_latest_readings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming readings and corrections, keeping the latest record per meter and timestamp."""
    store = TableStore(spark, output_dir)
    writer = partial(latest_readings_writer, store=store)
    process_available(
        Inputs.of(spark, source), "meter_readings", writer, store, inbox, batch_files
    )
    return read_latest_readings(store)


def daily_load_table(store: TableStore) -> MergedTable:
    """Return the daily totals table. It stores sums rather than means so later batches can be merged in."""

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("site_id", "meter", "day").agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("total_reading").alias("total_reading"),
            F.max("max_reading").alias("max_reading"),
        )

    schema = "site_id bigint, meter int, reading_count bigint, total_reading double, max_reading double, day date"
    return MergedTable(store, "daily_load", schema, "day", merge_totals)


def latest_readings_table(store: TableStore) -> MergedTable:
    """Return the table of latest readings, keyed by building, meter and timestamp."""
    key_columns = ("building_id", "meter", "ts")

    def merge_readings(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.max("row_id").alias("row_id"),
            F.max_by("site_id", "row_id").alias("site_id"),
            F.max_by("meter_reading", "row_id").alias("meter_reading"),
            F.sum("deliveries").alias("deliveries"),
        )

    schema = (
        "building_id bigint, meter int, ts timestamp_ntz, row_id bigint, site_id bigint, meter_reading double,"
        " deliveries bigint"
    )
    return MergedTable(
        store, "latest_readings", schema, "ts", merge_readings, spread_by=key_columns
    )
