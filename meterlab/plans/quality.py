"""Data quality reports on the validity, uniqueness and completeness of the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import (
    BUILDING_MEASURES,
    METER_BOUNDS,
    METER_TYPES,
    WEATHER_BOUNDS,
    WEATHER_MEASURES,
)
from meterlab.frames import union_all, union_with_label
from meterlab.functions.clock import day_of, is_hour_in_period
from meterlab.functions.meters import is_known_meter, meter_type
from meterlab.functions.numeric import floor_percent
from meterlab.operators.distributions import count_values_by_column, histograms
from meterlab.operators.profiling import count_missing, describe_columns
from meterlab.operators.quality import (
    check_columns,
    check_ranges,
    count_repeated_keys,
    require_passed,
)
from meterlab.operators.ranking import head_and_tail
from meterlab.operators.timeseries import (
    densify_slots,
    hourly_signs,
    find_idle_runs,
    count_present_hours,
)
from meterlab.session import run_concurrently_by_key
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.scratch import materialize

__all__ = [
    "input_range_report",
    "duplicate_key_report",
    "null_profile",
    "column_summary",
    "attribute_histograms",
    "missing_hours",
    "series_completeness",
    "coverage_map",
    "outage_streaks",
    "readings_head_and_tail",
]

METER_SERIES_KEYS = ("building_id", "meter")

NATURAL_KEYS = {
    "meter_readings": (*METER_SERIES_KEYS, "ts"),
    "scoring_rows": (*METER_SERIES_KEYS, "ts"),
    "weather_history": ("site_id", "ts"),
    "weather_forecast": ("site_id", "ts"),
    "buildings": ("building_id",),
}

MEASURED_COLUMNS = {
    "meter_readings": ("meter_reading",),
    "weather_history": WEATHER_MEASURES,
    "buildings": BUILDING_MEASURES,
}


def input_range_report(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Count unknown IDs and physically impossible values in the meter and weather tables.

    With ``strict``, the stored schemas are first checked for required columns and types, and the first
    failed rule raises a ``DataQualityError``.
    """
    inputs = Inputs.of(spark, source)
    meter_rules = ("building_id", inputs.read("buildings"), METER_BOUNDS)
    weather_rules = ("site_id", inputs.read("sites"), WEATHER_BOUNDS)
    rules = {
        "meter_readings": meter_rules,
        "scoring_rows": meter_rules,
        "weather_history": weather_rules,
        "weather_forecast": weather_rules,
    }
    if strict:
        schema_checks = {
            table: check_columns(
                spark.read.parquet(inputs.path(table)), [id_column, "ts", *bounds]
            )
            for table, (id_column, _, bounds) in rules.items()
        }
        require_passed(union_with_label("table_name", schema_checks))
    report = union_with_label(
        "table_name",
        {table: check_ranges(inputs.read(table), *rules[table]) for table in rules},
    )
    return require_passed(report) if strict else report


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows by natural key in each input table."""
    inputs = Inputs.of(spark, source)
    counts = {
        table: count_repeated_keys(inputs.read(table), keys)
        for table, keys in NATURAL_KEYS.items()
    }
    return union_with_label("table_name", counts)


def null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values per column in the readings, weather and buildings tables."""
    inputs = Inputs.of(spark, source)
    tables = ("meter_readings", "weather_history", "weather_forecast", "buildings")
    return union_with_label(
        "table_name", {table: count_missing(inputs.read(table)) for table in tables}
    )


def column_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for each measure column."""
    inputs = Inputs.of(spark, source)
    summaries = run_concurrently_by_key(
        spark,
        MEASURED_COLUMNS,
        lambda t: describe_columns(inputs.read(t), MEASURED_COLUMNS[t]),
    )
    return union_with_label("table_name", summaries)


def attribute_histograms(
    spark: SparkSession, source: Source, weather_bins: int = 40, building_bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram for each weather measure and building attribute."""
    inputs = Inputs.of(spark, source)
    tables = ("weather_history", "buildings")
    counts = union_all(
        count_values_by_column(inputs.read(table), MEASURED_COLUMNS[table])
        for table in tables
    )
    num_bins = F.when(
        F.col("column_name").isin(*WEATHER_MEASURES), weather_bins
    ).otherwise(building_bins)
    return histograms(materialize(counts), ["column_name"], num_bins)


def missing_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count expected, present and missing hourly meter and weather records over the history period."""
    inputs = Inputs.of(spark, source)
    expected = F.count("*") * inputs.history.hours
    present = F.coalesce(F.sum("present_hours"), F.lit(0))
    totals = {
        table: count_present_hours(inputs.read(table), keys, inputs.history).agg(
            F.count("*").alias("series_count"),
            expected.alias("expected_hours"),
            present.alias("present_hours"),
            (expected - present).alias("missing_hours"),
        )
        for table, keys in (
            ("meter_readings", METER_SERIES_KEYS),
            ("weather_history", ["site_id"]),
        )
    }
    return union_with_label("table_name", totals)


def series_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Count meters and buildings with missing hours in the history period, per meter type and overall."""
    inputs = Inputs.of(spark, source)
    series = count_present_hours(
        inputs.read("meter_readings", where=is_known_meter()),
        METER_SERIES_KEYS,
        inputs.history,
    )
    per_building = (
        series.withColumn("scope", F.explode(F.array(meter_type(), F.lit("all"))))
        .groupBy("scope", "building_id")
        .agg(
            F.count("*").alias("series"),
            F.count_if(F.col("present_hours") < inputs.history.hours).alias("gappy"),
        )
    )
    incomplete_buildings = F.count_if(F.col("gappy") > 0)
    return per_building.groupBy("scope").agg(
        F.sum("series").alias("series_count"),
        F.sum("gappy").alias("incomplete_series"),
        floor_percent(F.sum("gappy"), F.sum("series")).alias("incomplete_series_pct"),
        F.count("*").alias("building_count"),
        incomplete_buildings.alias("incomplete_buildings"),
        floor_percent(incomplete_buildings, F.count("*")).alias(
            "incomplete_buildings_pct"
        ),
    )


def coverage_map(spark: SparkSession, source: Source) -> DataFrame:
    """Report which hours have positive, zero, negative or missing readings, per meter type, building and day.

    Every building appears under every meter type, so that coverage maps align across types.
    """
    inputs = Inputs.of(spark, source)
    period = inputs.history
    first_day = F.lit(period.start.date())
    num_days = (period.end.date() - period.start.date()).days + 1
    # Each building has one slot per meter code and day. Unmapped rows only ensure the building is in the output.
    is_mapped = F.col("is_mapped")
    slot = F.col("slot")
    slot_index = F.col("meter") * num_days + F.datediff(day_of(F.col("ts")), first_day)
    indexed_readings = (
        inputs.read("meter_readings")
        .withColumn(
            "is_mapped", is_known_meter() & is_hour_in_period(period, F.col("ts"))
        )
        .withColumn("slot", F.when(is_mapped, slot_index).otherwise(0))
        .withColumn("meter_reading", F.when(is_mapped, F.col("meter_reading")))
    )
    signs = hourly_signs(indexed_readings, ["building_id", "slot"], "meter_reading")
    return densify_slots(signs, ["building_id"], len(METER_TYPES) * num_days).select(
        (slot / num_days).cast("int").alias("meter"),
        "building_id",
        F.date_add(first_day, slot % num_days).alias("day"),
        F.coalesce("states", F.lit("." * 24)).alias("states"),
    )


def outage_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of zero readings and runs of missing hours for each meter, which indicate likely outages."""
    readings = Inputs.of(spark, source).read(
        "meter_readings", where=F.isnotnull("meter_reading")
    )
    return find_idle_runs(readings, METER_SERIES_KEYS, "meter_reading")


def readings_head_and_tail(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return the first and last readings in ingestion order, as a sanity check on a load."""
    return head_and_tail(
        Inputs.of(spark, source).read("meter_readings"), "row_id", count
    )
