"""Build the training table from raw meter readings, weather and building data.

The same steps can run in two ways. ``training_table_build`` runs them as a single plan that minimizes
shuffling of the readings. ``run_stages`` persists every stage and can resume after an interruption.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import OUTLIER_MULTIPLIER, WEATHER_FILL_METHODS
from meterlab.frames import create_small_df, union_all, union_with_label
from meterlab.functions.clock import time_parts
from meterlab.functions.meters import to_common_units, is_known_meter, meter_type
from meterlab.functions.numeric import percent
from meterlab.operators import readings as rules
from meterlab.operators.features import (
    CALENDAR_PARTS,
    find_hot_hours,
    recorded_year,
    repair_buildings,
    with_calendar,
    with_weather,
    with_weather_features,
)
from meterlab.operators.joins import HotKeys, join_dimension
from meterlab.operators.weather import to_local_time, repair_weather
from meterlab.session import run_concurrently_by_key, run_concurrently
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.scratch import discarding_intermediates, materialize
from meterlab.storage.store import TableStore

__all__ = [
    "normalize_readings",
    "clean_readings",
    "weather_repair",
    "building_repair",
    "training_table_build",
    "staged_preparation_resume",
]

READING_COLUMNS = ("row_id", "site_id", "building_id", "meter", "ts", "meter_reading")
NAMED_READING_COLUMNS = (
    "row_id",
    "site_id",
    "building_id",
    "meter",
    "meter_type",
    "ts",
    "meter_reading",
)
WEATHER_FEATURES = (
    "air_temperature",
    "dew_temperature",
    "rel_humidity",
    "sea_level_pressure",
    "wind_speed",
    "wind_direction_x",
    "wind_direction_y",
)
BUILDING_FEATURES = ("primary_use", "square_feet", "year_built", "missing_year")
CALENDAR_FEATURES = (
    "country",
    "dayofyear",
    "month",
    "hour",
    "dayofweek",
    "is_weekend",
    "is_holiday",
)
TRAINING_FEATURES = (*WEATHER_FEATURES, *BUILDING_FEATURES, *CALENDAR_FEATURES)


def normalize_readings(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    multiplier: float = OUTLIER_MULTIPLIER,
) -> DataFrame:
    """Convert readings to common units, drop faulty readings, and add meter type names and time parts.

    A reading is dropped if it is missing or more than ``multiplier`` interquartile ranges above the third
    quartile. The upper fence and outlier counts are written to ``outlier_report``.
    """
    store = TableStore(spark, output_dir)
    return store.write(
        "normalized_readings",
        _normalize_readings(Inputs.of(spark, source), store, multiplier),
    )


def clean_readings(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Filter normalized readings to positive values from buildings that were already in use."""
    inputs = Inputs.of(spark, source)
    store = TableStore(spark, output_dir)
    return store.write(
        "clean_readings",
        _clean_readings(_normalize_readings(inputs, store), inputs.read("buildings")),
    )


@discarding_intermediates()
def weather_repair(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    methods: Mapping[str, str] = WEATHER_FILL_METHODS,
) -> DataFrame:
    """Convert UTC weather observations to a gap-filled hourly series per site, in local time.

    The series covers the inputs' ``history`` period, and ``methods`` maps each measure to its fill method.
    Sites with a pressure donor then use the donor site's pressure values.
    """
    inputs = Inputs.of(spark, source)
    repaired = repair_weather(
        inputs.read("weather_history"), inputs.read("sites"), inputs.history, methods
    )
    return TableStore(spark, output_dir).write("repaired_weather", repaired)


@discarding_intermediates()
def building_repair(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Flag missing construction years and impute them from the site and primary use medians."""
    repaired = repair_buildings(Inputs.of(spark, source).read("buildings"))
    return TableStore(spark, output_dir).write("repaired_buildings", repaired)


def build_training_table(inputs: Inputs) -> DataFrame:
    """Return a lazy DataFrame of cleaned readings for the four meter types, with all features.

    The outlier fence, buildings and weather are prepared concurrently. The readings are then joined to
    sites, weather and buildings once each: the site join supplies both unit and country, and the building
    join supplies both the building's attributes and whether it was under construction.
    """
    readings = inputs.read("meter_readings")
    sites = inputs.read("sites")
    fence, buildings, weather, hot_keys = run_concurrently(
        inputs.spark,
        lambda: rules.find_outlier_fence(rules.convert_reading_units(readings, sites)),
        lambda: materialize(repair_buildings(inputs.read("buildings"))),
        lambda: repair_weather(inputs.read("weather_history"), sites, inputs.history),
        lambda: find_hot_hours(readings),
    )
    valid_readings = inputs.read(
        "meter_readings", where=rules.is_positive_reading() & is_known_meter()
    )
    converted = join_dimension(
        valid_readings, sites.select("site_id", "reports_kbtu", "country"), "site_id"
    ).withColumn("meter_reading", to_common_units(F.col("meter_reading")))
    joined = _join_weather_and_buildings(
        rules.filter_within_fence(converted, fence),
        with_weather_features(weather),
        buildings,
        hot_keys,
    )
    filtered = joined.filter(~rules.is_new_building(recorded_year()))
    return _select_training_columns(
        with_calendar(filtered, inputs.read("holiday_calendar"))
    )


@discarding_intermediates()
def training_table_build(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the training table and write it partitioned by meter type."""
    table = build_training_table(Inputs.of(spark, source))
    return TableStore(spark, output_dir).write(
        "training", table, partition_by=["meter"]
    )


@discarding_intermediates()
def run_stages(
    spark: SparkSession, source: Source, output_dir: str, until: str = "featurized"
) -> list[str]:
    """Run the stages through ``until`` that are missing from ``output_dir``, and return the executed stage names.

    A stage is complete only once all its tables are written, so an interrupted stage restarts from scratch.
    Once a stage runs, its downstream stages are rerun too, since their input has changed.
    """
    if until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; the stages are {list(STAGES)}")
    inputs = Inputs.of(spark, source)
    store = TableStore(spark, output_dir)
    executed_stages, previous = [], None
    for stage, write_tables in STAGES.items():
        if executed_stages or not store.has(stage):
            with store.new_version(stage) as version_dir:
                write_tables(inputs, previous, TableStore(spark, version_dir))
            executed_stages.append(stage)
        if stage == until:
            break
        previous = get_stage_store(store, stage)
    return executed_stages


def get_stage_store(store: TableStore, stage: str) -> TableStore:
    """Return the table store for a completed stage."""
    return TableStore(store.spark, store.path(stage))


def staged_preparation_resume(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pause_after: str = "cleaned",
) -> DataFrame:
    """Run the three persisted stages, pausing and resuming once, and return a row count and sum per table."""
    store = TableStore(spark, output_dir)
    run_stages(spark, source, store.root, until=pause_after)
    run_stages(spark, source, store.root)
    return union_with_label(
        "stage",
        run_concurrently_by_key(
            spark, STAGES, lambda s: _compute_control_totals(get_stage_store(store, s))
        ),
    )


def _normalize_readings(
    inputs: Inputs, store: TableStore, multiplier: float = OUTLIER_MULTIPLIER
) -> DataFrame:
    converted = rules.convert_reading_units(
        inputs.read("meter_readings"), inputs.read("sites")
    )
    fence = rules.find_outlier_fence(converted, multiplier)
    report = create_small_df(
        inputs.spark,
        [fence],
        "upper_fence double, value_count bigint, above_count bigint",
    )
    store.write(
        "outlier_report",
        report.withColumn(
            "above_pct", percent(F.col("above_count"), F.col("value_count"))
        ),
    )
    time_columns = time_parts(
        F.col("ts"), "dayofyear", "month", "day", "dayofweek", "hour"
    )
    enriched = rules.filter_within_fence(converted, fence).withColumns(
        {"meter_type": meter_type(), **time_columns}
    )
    return enriched.select(*NAMED_READING_COLUMNS, *time_columns)


def _clean_readings(normalized: DataFrame, buildings: DataFrame) -> DataFrame:
    positive_readings = normalized.filter(rules.is_positive_reading())
    return join_dimension(
        positive_readings,
        rules.get_new_building_ids(buildings),
        "building_id",
        "left_anti",
    ).select(*READING_COLUMNS)


def _join_weather_and_buildings(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join weather, then buildings, so that building attributes are not carried through the weather join."""
    return join_dimension(
        with_weather(readings, weather, hot_keys),
        buildings.drop("site_id"),
        "building_id",
    )


def _select_training_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("meter_type", meter_type()).select(
        *NAMED_READING_COLUMNS, *TRAINING_FEATURES
    )


def _write_normalized(inputs: Inputs, previous: None, stage: TableStore) -> None:
    run_concurrently(
        inputs.spark,
        lambda: stage.write("meter", _normalize_readings(inputs, stage)),
        lambda: stage.write(
            "weather",
            to_local_time(inputs.read("weather_history"), inputs.read("sites")),
        ),
        lambda: stage.write("building", inputs.read("buildings")),
    )


def _write_cleaned(inputs: Inputs, previous: TableStore, stage: TableStore) -> None:
    buildings = previous.read("building")
    weather = previous.read("weather")
    sites = inputs.read("sites")
    run_concurrently(
        inputs.spark,
        lambda: stage.write(
            "meter", _clean_readings(previous.read("meter"), buildings)
        ),
        lambda: stage.write(
            "weather", repair_weather(weather, sites, inputs.history, is_local=True)
        ),
        lambda: stage.write("building", repair_buildings(buildings)),
    )


def _write_featurized(inputs: Inputs, previous: TableStore, stage: TableStore) -> None:
    with_country = join_dimension(
        previous.read("meter"),
        inputs.read("sites").select("site_id", "country"),
        "site_id",
    )
    readings, weather, buildings = stage.write_all(
        {
            "meter": with_calendar(with_country, inputs.read("holiday_calendar")),
            "weather": with_weather_features(previous.read("weather")),
            "building": previous.read("building"),
        }
    )
    # Recomputing the time parts is cheaper than carrying them through the weather join.
    joined = _join_weather_and_buildings(
        readings.filter(is_known_meter()).drop(*CALENDAR_PARTS),
        weather,
        buildings,
        find_hot_hours(readings),
    )
    with_time_parts = joined.withColumns(time_parts(F.col("ts"), *CALENDAR_PARTS))
    stage.write(
        "training", _select_training_columns(with_time_parts), partition_by=["meter"]
    )


STAGES = {
    "normalized": _write_normalized,
    "cleaned": _write_cleaned,
    "featurized": _write_featurized,
}

# The column to sum for each stage table. The sum and the row count are the table's control totals.
_CONTROL_COLUMNS = {
    "meter": "meter_reading",
    "weather": "air_temperature",
    "building": "year_built",
    "training": "meter_reading",
}


def _compute_control_totals(stage: TableStore) -> DataFrame:
    return union_all(
        stage.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(F.col(column).cast("double")).alias("value_sum"),
        )
        for table, column in _CONTROL_COLUMNS.items()
        if stage.has(table)
    )
