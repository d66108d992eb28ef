"""Feature engineering and encoding steps, each exposed as a standalone job.

Encoders are fitted on historical readings and applied to the scoring rows. Their labels and
attributes are building-level, so readings are pre-aggregated per building before any
join, and only those aggregates are shuffled.
"""

from datetime import MAXYEAR

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import BUILDING_MEASURES, MODELLED_MEASURES
from meterlab.functions.meters import (
    to_common_units,
    is_known_meter,
    meter_type,
    to_log_scale,
)
from meterlab.operators import encoding
from meterlab.operators.features import (
    CALENDAR_PARTS,
    country_group,
    find_hot_hours,
    with_calendar,
    with_weather,
)
from meterlab.operators.holidays import public_holidays
from meterlab.operators.joins import join_dimension
from meterlab.operators.ranking import with_row_position
from meterlab.operators.readings import get_kbtu_sites, is_positive_reading
from meterlab.operators.weather import to_local_time
from meterlab.sources.inputs import Inputs, Source, get_time_range
from meterlab.storage.scratch import materialize
from meterlab.storage.store import TableStore

__all__ = [
    "merge_readings_building_weather",
    "calendar_features",
    "public_holiday_flags",
    "use_label_frequencies",
    "rare_label_encoding",
    "mean_target_encoding",
    "one_hot_use",
    "standard_scaling",
]


def merge_readings_building_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Join each reading with its building attributes and observed weather, without imputation."""
    inputs = Inputs.of(spark, source)
    readings = inputs.read("meter_readings")
    attributes = ("primary_use", "square_feet", "year_built")
    mean_exprs = (F.avg(name).alias(name) for name in MODELLED_MEASURES)
    utc_weather = (
        inputs.read("weather_history").groupBy("site_id", "ts").agg(*mean_exprs)
    )
    weather = materialize(to_local_time(utc_weather, inputs.read("sites")))
    buildings = inputs.read("buildings").select("site_id", "building_id", *attributes)
    joined = join_dimension(
        with_weather(readings, weather, find_hot_hours(readings)),
        buildings,
        ["site_id", "building_id"],
    )
    return joined.select(*readings.columns, *attributes, *MODELLED_MEASURES)


def calendar_features(spark: SparkSession, source: Source) -> DataFrame:
    """Add date and time parts, weekend and holiday flags, the country and the meter type to each reading."""
    inputs = Inputs.of(spark, source)
    enriched = with_calendar(
        _load_readings_with_country(inputs), inputs.read("holiday_calendar")
    )
    return enriched.select(
        "row_id",
        meter_type().alias("meter_type"),
        "country",
        *CALENDAR_PARTS,
        "is_holiday"
    )


def public_holiday_flags(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Flag readings on public holidays using the rules of four countries instead of an input calendar table.

    The generated calendar covers the years from the first reading to the last reading or the forecast end,
    whichever is later. It is written as ``holiday_calendar`` so that it can be reused as that input table.
    """
    inputs = Inputs.of(spark, source)
    years = [
        ts.year
        for ts in (*get_time_range(inputs.read("meter_readings")), inputs.forecast.end)
    ]
    # Include an extra year: a New Year's Day on a Saturday is observed in the previous year.
    holidays = public_holidays(spark, min(years), min(max(years) + 1, MAXYEAR))
    calendar = TableStore(spark, output_dir).write("holiday_calendar", holidays)
    return with_calendar(_load_readings_with_country(inputs), calendar).select(
        "row_id", "is_holiday"
    )


def use_label_frequencies(
    spark: SparkSession,
    source: Source,
    min_share: float = encoding.RARE_SHARE_THRESHOLD,
) -> DataFrame:
    """Rank ``primary_use`` labels by their share of each meter type's readings, and flag rare labels."""
    use_counts = _count_readings_by_use(
        Inputs.of(spark, source), where=is_known_meter()
    )
    shares = encoding.compute_label_shares(use_counts, ["meter"], "primary_use")
    return with_row_position(shares, ["meter"], [F.desc("rows"), "primary_use"]).select(
        "meter",
        "primary_use",
        F.col("rows").alias("reading_count"),
        "share",
        (F.col("share") < min_share).alias("is_rare"),
        (F.col("position") + 1).cast("int").alias("frequency_rank"),
    )


def rare_label_encoding(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    min_share: float = encoding.RARE_SHARE_THRESHOLD,
) -> DataFrame:
    """Find each meter type's frequent ``primary_use`` labels in the history, and encode all others as ``Rare``."""
    inputs = Inputs.of(spark, source)
    fitted_labels = encoding.fit_frequent_labels(
        _count_readings_by_use(inputs), ["meter"], "primary_use", min_share
    )
    frequent_labels = TableStore(spark, output_dir).write(
        "frequent_uses", fitted_labels
    )
    building_uses = inputs.read("buildings").select("building_id", "primary_use")
    scoring_rows = join_dimension(
        inputs.read("scoring_rows"), building_uses, "building_id"
    )
    encoded = encoding.group_rare_labels(scoring_rows, frequent_labels, "primary_use")
    return encoded.select("row_id", "meter", F.col("primary_use").alias("encoded_use"))


def mean_target_encoding(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Target-encode primary use and country with their historical mean ln(1 + reading) per meter type."""
    inputs = Inputs.of(spark, source)
    label_columns = {"primary_use": "use_code", "country": "country_code"}
    countries = inputs.read("sites").select("site_id", country_group().alias("country"))
    buildings = join_dimension(
        inputs.read("buildings"), countries, "site_id", spread_by="building_id"
    )
    building_labels = materialize(buildings.select("building_id", *label_columns))
    totals = _log_reading_totals(inputs).join(building_labels, "building_id")
    target_means = TableStore(spark, output_dir).write(
        "mean_codes",
        encoding.fit_target_encoding(totals, ["meter"], list(label_columns)),
    )
    scoring_rows = join_dimension(
        inputs.read("scoring_rows"), building_labels, "building_id"
    )
    encoded = encoding.apply_target_encoding(
        scoring_rows, target_means, ["meter"], list(label_columns)
    )
    return encoded.select("row_id", "meter", *label_columns).withColumnsRenamed(
        label_columns
    )


def one_hot_use(spark: SparkSession, source: Source) -> DataFrame:
    """One-hot encode each building's primary use, for models that need non-ordinal inputs."""
    buildings = Inputs.of(spark, source).read("buildings")
    vocabulary = encoding.fit_vocabulary(buildings, "primary_use")
    encoded = encoding.one_hot_encode(
        buildings, vocabulary, "primary_use", spread_by="building_id"
    )
    return encoded.select("building_id", "label_index", "indicators")


def standard_scaling(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Standardize the hour and building attributes by their historical mean and standard deviation per meter type."""
    inputs = Inputs.of(spark, source)
    features = ["hour", *BUILDING_MEASURES]
    buildings = inputs.read("buildings").select("building_id", *BUILDING_MEASURES)
    counts = materialize(
        inputs.read("meter_readings")
        .groupBy("meter", "building_id", F.hour("ts").alias("hour"))
        .count()
        .join(buildings, "building_id", "left")
        .unpivot(["meter", "count"], features, "feature", "value")
        .filter(F.isnotnull("value"))
        .groupBy("meter", "feature", "value")
        .agg(F.sum("count").alias("weight"))
    )
    scaler = TableStore(spark, output_dir).write(
        "scaler", encoding.fit_scaler_on_counts(counts, ["meter"])
    )
    scoring_rows = join_dimension(
        inputs.read("scoring_rows"), buildings, "building_id"
    ).withColumn("hour", F.hour("ts"))
    return encoding.apply_scaler(scoring_rows, scaler, ["meter"], features).select(
        "row_id", "meter", *features
    )


def _load_readings_with_country(inputs: Inputs) -> DataFrame:
    return join_dimension(
        inputs.read("meter_readings"),
        inputs.read("sites").select("site_id", "country"),
        "site_id",
    )


def _count_readings_by_use(inputs: Inputs, where: Column | None = None) -> DataFrame:
    """Count readings per meter code and primary use, excluding unknown buildings."""
    reading_counts = (
        inputs.read("meter_readings", where).groupBy("meter", "building_id").count()
    )
    joined = reading_counts.join(inputs.read("buildings"), "building_id")
    return materialize(
        joined.groupBy("meter", "primary_use").agg(F.sum("count").alias("rows"))
    )


def _log_reading_totals(inputs: Inputs) -> DataFrame:
    """Return the count and log-scale sum of each meter's positive readings, in common units.

    Units cannot be converted after summing logarithms, so both sums are kept until the site's unit is joined.
    """
    reading = F.col("meter_reading")
    log_sums = (
        inputs.read("meter_readings", where=is_positive_reading())
        .withColumn("reports_kbtu", F.lit(True))
        .groupBy("site_id", "building_id", "meter")
        .agg(
            F.count("*").alias("rows"),
            F.sum(to_log_scale(reading)).alias("as_recorded"),
            F.sum(to_log_scale(to_common_units(reading))).alias("if_kbtu"),
        )
    )
    return join_dimension(
        log_sums,
        get_kbtu_sites(inputs.read("sites")),
        "site_id",
        spread_by="building_id",
    ).withColumn(
        "target_sum",
        F.when(F.col("reports_kbtu"), F.col("if_kbtu")).otherwise(F.col("as_recorded")),
    )
