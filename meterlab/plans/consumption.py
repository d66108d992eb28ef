"""Hourly, daily and monthly energy consumption, and its relationship to weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import ELECTRICITY
from meterlab.functions.clock import day_of
from meterlab.functions.meters import is_known_meter
from meterlab.functions.weather import relative_humidity
from meterlab.operators.readings import convert_site_statistics, is_positive_reading
from meterlab.operators.timeseries import resample_means, weekly_profile
from meterlab.plans.weather import fill_history_gaps
from meterlab.sources.inputs import Inputs, Source

__all__ = [
    "daily_site_consumption_weather",
    "daily_series_means",
    "load_profiles",
    "monthly_electricity_by_site",
    "approx_reporting_buildings",
]

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_site_consumption_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily mean consumption per site and meter type, joined with daily temperature and humidity.

    Readings and weather are both aggregated by day before the join, so raw readings are never shuffled.
    """
    inputs = Inputs.of(spark, source)
    day = day_of(F.col("ts")).alias("day")
    consumption = (
        inputs.read("meter_readings", where=is_positive_reading() & is_known_meter())
        .groupBy("site_id", "meter", day)
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("meter_reading").alias("mean_reading"),
        )
    )
    humidity = relative_humidity(F.col("air_temperature"), F.col("dew_temperature"))
    weather = (
        fill_history_gaps(inputs, ["air_temperature", "dew_temperature"], "linear")
        .groupBy("site_id", day)
        .agg(
            F.avg("air_temperature").alias("mean_temperature"),
            F.avg(humidity).alias("mean_humidity"),
        )
    )
    converted = convert_site_statistics(
        consumption, inputs.read("sites"), "mean_reading"
    )
    joined = converted.join(weather, ["site_id", "day"], "left")
    return joined.select(*consumption.columns, "mean_temperature", "mean_humidity")


def daily_series_means(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each meter to daily mean readings, including days with no readings."""
    readings = Inputs.of(spark, source).read("meter_readings")
    count_exprs = {"reading_count": F.count("meter_reading")}
    daily = resample_means(
        readings, ["building_id", "meter"], ["meter_reading"], count_exprs
    )
    return daily.withColumnRenamed("meter_reading", "mean_reading")


def load_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each meter's mean load by weekday and hour. Weekday -1 holds the profile across all days."""
    readings = Inputs.of(spark, source).read(
        "meter_readings", where=F.isnotnull("meter_reading")
    )
    profile = weekly_profile(readings, ["building_id", "meter"], "meter_reading")
    return profile.withColumnsRenamed(
        {"count": "reading_count", "mean": "mean_reading"}
    )


def monthly_electricity_by_site(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly mean electricity consumption per site.

    Readings are averaged per timestamp first, so hours with more reporting meters get no extra weight.
    """
    inputs = Inputs.of(spark, source)
    monthly = (
        inputs.read(
            "meter_readings",
            where=(F.col("meter") == ELECTRICITY) & F.isnotnull("meter_reading"),
        )
        .groupBy("site_id", "meter", "ts")
        .agg(F.avg("meter_reading").alias("level"))
        .groupBy("site_id", "meter", F.last_day(day_of(F.col("ts"))).alias("month_end"))
        .agg(F.count("*").alias("time_count"), F.avg("level").alias("mean_reading"))
    )
    return convert_site_statistics(monthly, inputs.read("sites"), "mean_reading").drop(
        "meter"
    )


def approx_reporting_buildings(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct buildings reporting consumption per day and meter type.

    A drop indicates an outage. Fixed-size HyperLogLog sketches are shuffled instead of building IDs.
    """
    readings = Inputs.of(spark, source).read(
        "meter_readings", where=is_positive_reading() & is_known_meter()
    )
    return readings.groupBy("meter", day_of(F.col("ts")).alias("day")).agg(
        F.count("*").alias("reading_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("building_id", _SKETCH_BITS)).alias(
            "building_estimate"
        ),
    )
