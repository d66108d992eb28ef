"""Weather history profiling jobs and individual cleaning steps."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlab.domain import MODELLED_MEASURES, WEATHER_FILL_METHODS, WEATHER_MEASURES
from meterlab.frames import aggregate_by_label
from meterlab.functions.clock import add_hours, timestamp_literal, is_hour_in_period
from meterlab.functions.numeric import percent
from meterlab.functions.weather import derive_weather_features
from meterlab.operators.gaps import fill_gaps
from meterlab.operators.joins import join_dimension
from meterlab.operators.ranking import with_row_position
from meterlab.operators.timeseries import hourly_grid, resample_means
from meterlab.operators.weather import (
    DONOR_COLUMN,
    PRESSURE_COLUMN,
    local_hourly_means,
    with_donor_pressure,
)
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.scratch import materialize

__all__ = [
    "weather_hourly_grid",
    "weather_carry_fill",
    "weather_linear_fill",
    "weather_cubic_fill",
    "pressure_donor_copy",
    "donor_site_ranking",
    "weather_features",
    "weather_missing_by_site",
    "daily_site_weather",
    "hourly_temperature_by_site",
    "hourly_weather_profile",
    "site_weather_extract",
]

_PEAK_TOLERANCE = 1e-9
_SITES_PER_BLOCK = 128


def build_history_grid(
    inputs: Inputs, measures: Sequence[str], site_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the weather history with one row per known site and local hour."""
    hourly_df = local_hourly_means(
        inputs.read("weather_history"), inputs.read("sites"), measures, site_columns
    )
    return hourly_grid(hourly_df, ["site_id", *site_columns], inputs.history)


def fill_history_gaps(
    inputs: Inputs, measures: Sequence[str], method: str
) -> DataFrame:
    """Return the hourly weather history with gaps in all ``measures`` filled using ``method``."""
    grid_df = build_history_grid(inputs, measures).drop("observations")
    return fill_gaps(grid_df, ["site_id"], dict.fromkeys(measures, method))


def weather_hourly_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per known site and local hour of the history period, making gaps explicit."""
    return build_history_grid(Inputs.of(spark, source), WEATHER_MEASURES)


def weather_carry_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill gaps in all measures, falling back to a backward fill."""
    return fill_history_gaps(Inputs.of(spark, source), WEATHER_MEASURES, "carry")


def weather_linear_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Fill gaps in the modelled measures using linear interpolation."""
    return fill_history_gaps(Inputs.of(spark, source), MODELLED_MEASURES, "linear")


def weather_cubic_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Fill gaps in temperatures and pressure using cubic spline interpolation."""
    cubic_measures = [
        name for name, method in WEATHER_FILL_METHODS.items() if method == "cubic"
    ]
    return fill_history_gaps(Inputs.of(spark, source), cubic_measures, "cubic")


def pressure_donor_copy(spark: SparkSession, source: Source) -> DataFrame:
    """Impute pressure from the donor site for sites with a missing or faulty barometer."""
    grid_df = build_history_grid(
        Inputs.of(spark, source), [PRESSURE_COLUMN], [DONOR_COLUMN]
    )
    return with_donor_pressure(grid_df.drop("observations"))


def donor_site_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank candidate donor sites for each site without pressure data.

    Candidates are sites in the same area that have pressure data, ranked by lowest mean absolute
    temperature difference. Recipients and candidates are each hashed into blocks. A single task fully
    aggregates each pair of blocks (a tile), so a large area is still distributed across the cluster.
    """
    inputs = Inputs.of(spark, source)
    weather_df = inputs.read("weather_history")
    is_candidate = F.col("has_pressure")
    pressure_flags_df = weather_df.groupBy("site_id").agg(
        (F.count(PRESSURE_COLUMN) > 0).alias("has_pressure")
    )
    sites_df = materialize(
        inputs.read("sites")
        .select("site_id", "area_id")
        .join(pressure_flags_df, "site_id")
    )
    block_counts_df = sites_df.groupBy("area_id").agg(
        F.ceil(F.count_if(~is_candidate) / _SITES_PER_BLOCK).alias("rows"),
        F.ceil(F.count_if(is_candidate) / _SITES_PER_BLOCK).alias("columns"),
    )
    eligible_sites_df = join_dimension(
        sites_df,
        materialize(block_counts_df.filter("rows * columns > 0")),
        "area_id",
        "inner",
        spread_by="site_id",
    )

    def explode_block_ids(count_column: str, is_own_axis: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("site_id"), F.col(count_column)))
        return F.explode(
            F.when(is_own_axis, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_column) - 1)
            )
        )

    def collect_temperatures(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.struct("site_id", "temperature")))

    temperatures_df = (
        weather_df.groupBy("site_id", "ts")
        .agg(F.avg("air_temperature").alias("temperature"))
        .dropna()
    )
    tile_keys = ["area_id", "row", "column"]
    abs_diff = F.abs(F.col("temperature") - F.col("candidate_temperature"))
    pairs_df = (
        join_dimension(
            temperatures_df,
            materialize(eligible_sites_df),
            "site_id",
            "inner",
            spread_by="ts",
        )
        .withColumn("row", explode_block_ids("rows", ~is_candidate))
        .withColumn("column", explode_block_ids("columns", is_candidate))
        .repartition(*tile_keys)
        .groupBy(*tile_keys, "ts")
        .agg(
            collect_temperatures(~is_candidate).alias("recipients"),
            collect_temperatures(is_candidate).alias("candidates"),
        )
        .select(*tile_keys, "candidates", F.inline("recipients"))
        .select(
            "*", F.inline("candidates").alias("candidate_id", "candidate_temperature")
        )
        .groupBy(*tile_keys, "site_id", "candidate_id")
        .agg(
            F.count("*").alias("shared_times"),
            F.avg(abs_diff).alias("mean_abs_difference"),
        )
        .drop(*tile_keys)
    )
    ranked_df = with_row_position(
        pairs_df, ["site_id"], [F.round("mean_abs_difference", 6), "candidate_id"]
    )
    return ranked_df.select(
        *pairs_df.columns, (F.col("position") + 1).cast("int").alias("donor_rank")
    )


def weather_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive relative humidity and the two wind components for every observation."""
    feature_columns = (
        expr.alias(name) for name, expr in derive_weather_features().items()
    )
    return (
        Inputs.of(spark, source)
        .read("weather_history")
        .select("site_id", "ts", *feature_columns)
    )


def weather_missing_by_site(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing local hours in the history period per site and measure, including absent rows."""
    inputs = Inputs.of(spark, source)
    hourly_df = local_hourly_means(
        inputs.read("weather_history"), inputs.read("sites"), WEATHER_MEASURES
    )
    expected_hours = F.lit(inputs.history.hours)
    in_period = is_hour_in_period(inputs.history, F.col("ts"))
    aggs = {
        name: {
            "missing_hours": expected_hours - F.count_if(in_period & F.isnotnull(name))
        }
        for name in WEATHER_MEASURES
    }
    report_df = aggregate_by_label(hourly_df, "measure", aggs, by=["site_id"])
    return report_df.withColumn(
        "missing_pct", percent(F.col("missing_hours"), expected_hours)
    )


def daily_site_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each site's raw weather to means per UTC day, including days with no observations."""
    weather_df = Inputs.of(spark, source).read("weather_history")
    return resample_means(
        weather_df, ["site_id"], WEATHER_MEASURES, {"row_count": F.count("*")}
    )


def hourly_temperature_by_site(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's mean temperature by hour of day, in both UTC and local time.

    Temperature peaks in the early afternoon, so a peak at another local hour indicates a wrong clock or UTC offset.
    """
    inputs = Inputs.of(spark, source)
    profile_df = (
        inputs.read("weather_history", where=F.isnotnull("air_temperature"))
        .groupBy("site_id", F.hour("ts").alias("utc_hour"))
        .agg(F.avg("air_temperature").alias("mean_temperature"))
    )
    diff_from_peak = F.max("mean_temperature").over(
        Window.partitionBy("site_id")
    ) - F.col("mean_temperature")
    local_hour = F.pmod(F.col("utc_hour") + F.col("utc_offset_hours"), F.lit(24))
    clock_hours = F.explode(
        F.create_map(F.lit("utc"), "utc_hour", F.lit("local"), local_hour)
    ).alias("clock", "hour")
    return (
        profile_df.withColumn("is_peak", diff_from_peak <= _PEAK_TOLERANCE)
        .join(inputs.read("sites"), "site_id")
        .select("site_id", clock_hours, "mean_temperature", "is_peak")
    )


def hourly_weather_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's diurnal profile: the arithmetic mean of each raw measure by UTC hour of day."""
    grouped = (
        Inputs.of(spark, source)
        .read("weather_history")
        .groupBy("site_id", F.hour("ts").alias("hour"))
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(name) for name in WEATHER_MEASURES)
    )


def site_weather_extract(
    spark: SparkSession,
    source: Source,
    site_id: int | None = None,
    start: datetime = datetime(2016, 1, 1),
    end: datetime = datetime(2016, 1, 31, 23),
) -> DataFrame:
    """Extract one site's observations from ``start`` to ``end`` inclusive, in local time.

    Defaults to the site with the most buildings. The range is converted to UTC first, so that both
    the site and time filters are pushed down to the Parquet scan.
    """
    inputs = Inputs.of(spark, source)
    sites_df = inputs.read("sites")
    weather_df = inputs.read("weather_history")
    if site_id is None:
        building_counts_df = inputs.read("buildings").groupBy("site_id").count()
        site = (
            sites_df.join(building_counts_df, "site_id", "left")
            .orderBy(F.desc_nulls_last("count"), "site_id")
            .first()
        )
    else:
        site = sites_df.filter(F.col("site_id") == site_id).first()
    if site is None:
        return weather_df.drop("site_id").limit(0)
    start_utc, end_utc = (
        timestamp_literal(bound - timedelta(hours=site.utc_offset_hours))
        for bound in (start, end)
    )
    site_weather_df = weather_df.filter(
        (F.col("site_id") == site.site_id) & F.col("ts").between(start_utc, end_utc)
    )
    return site_weather_df.select(
        add_hours(F.col("ts"), F.lit(site.utc_offset_hours)).alias("ts"),
        *WEATHER_MEASURES
    )
