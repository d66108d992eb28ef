"""Profiling jobs for building attributes and for the meters and readings of each building."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import BUILDING_MEASURES, CONSTRUCTION_CUTOFF_YEAR, METER_TYPES
from meterlab.frames import explode_named_rows
from meterlab.functions.meters import is_known_meter, meter_type
from meterlab.functions.numeric import percent, lookup_value
from meterlab.operators.distributions import histograms, count_values
from meterlab.operators.encoding import crosstab
from meterlab.operators.ranking import with_row_position
from meterlab.operators.readings import get_new_building_ids, is_positive_reading
from meterlab.operators.screening import correlate_selected_pairs
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.scratch import materialize

__all__ = [
    "buildings_per_meter_type",
    "meter_types_per_building",
    "readings_per_building",
    "new_building_readings",
    "building_stock_profile",
    "site_use_crosstab",
    "building_correlations",
    "year_built_histogram_by_site",
]


def buildings_per_meter_type(spark: SparkSession, source: Source) -> DataFrame:
    """List the buildings that have each meter type, numbered by their first ``row_id`` for pagination."""
    readings = Inputs.of(spark, source).read("meter_readings", where=is_known_meter())
    series = readings.groupBy("meter", "building_id").agg(
        F.min("row_id").alias("first_row_id")
    )
    ranked = with_row_position(series, ["meter"], ["first_row_id"]).withColumnRenamed(
        "group_size", "building_count"
    )
    return ranked.select(
        "meter",
        "building_id",
        meter_type().alias("meter_type"),
        "position",
        "building_count",
    )


def meter_types_per_building(spark: SparkSession, source: Source) -> DataFrame:
    """Count buildings by their number of distinct meter types (one to four)."""
    readings = Inputs.of(spark, source).read("meter_readings", where=is_known_meter())
    type_bit = lookup_value(
        F.col("meter"), {code: 1 << index for index, code in enumerate(METER_TYPES)}
    )
    type_counts = readings.groupBy("building_id").agg(
        F.bit_count(F.bit_or(type_bit)).alias("meter_types")
    )
    return type_counts.groupBy("meter_types").agg(F.count("*").alias("building_count"))


def readings_per_building(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total and non-null readings per building."""
    readings = Inputs.of(spark, source).read("meter_readings")
    count_exprs = (
        F.count("*").alias("reading_count"),
        F.count("meter_reading").alias("value_count"),
    )
    return readings.groupBy("building_id").agg(*count_exprs)


def new_building_readings(
    spark: SparkSession, source: Source, cutoff_year: int = CONSTRUCTION_CUTOFF_YEAR
) -> DataFrame:
    """Count the positive readings dropped by excluding new buildings, per building and in a ``Total`` row."""
    inputs = Inputs.of(spark, source)
    excluded_counts = materialize(
        inputs.read("meter_readings", where=is_positive_reading())
        .groupBy("building_id")
        .agg(F.count("*").alias("reading_count"))
        .join(
            get_new_building_ids(inputs.read("buildings"), cutoff_year),
            "building_id",
            "left_semi",
        )
        .select(F.col("building_id").cast("string").alias("building"), "reading_count")
    )
    return excluded_counts.union(
        excluded_counts.agg(
            F.lit("Total"), F.coalesce(F.sum("reading_count"), F.lit(0))
        )
    )


def building_stock_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile buildings by site and by primary use: counts, mean size, year built and floors, and missing years."""
    dimensions = {
        "site": {"group_value": F.col("site_id").cast("string")},
        "use": {"group_value": F.col("primary_use")},
    }
    exploded = (
        Inputs.of(spark, source)
        .read("buildings")
        .select(explode_named_rows("dimension", dimensions), *BUILDING_MEASURES)
    )
    missing_years = F.count_if(F.isnull("year_built"))
    return exploded.groupBy("dimension", "group_value").agg(
        F.count("*").alias("building_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in BUILDING_MEASURES),
        missing_years.alias("missing_years"),
        percent(missing_years, F.count("*")).alias("missing_years_pct"),
    )


def site_use_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Count buildings by site and primary use, filling missing combinations with zero."""
    counts = crosstab(
        Inputs.of(spark, source).read("buildings"), "site_id", "primary_use"
    )
    return counts.withColumnRenamed("count", "building_count")


def building_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of size, year built and floor count to identify redundant attributes."""
    return correlate_selected_pairs(
        Inputs.of(spark, source).read("buildings"),
        list(combinations(sorted(BUILDING_MEASURES), 2)),
    )


def year_built_histogram_by_site(
    spark: SparkSession, source: Source, bins: int = 10
) -> DataFrame:
    """Compute a histogram of construction years per site, to assess imputation with the site median."""
    counts = count_values(
        Inputs.of(spark, source).read("buildings"), "year_built", ["site_id"]
    )
    return histograms(counts, ["site_id"], F.lit(bins)).withColumnRenamed(
        "value_count", "building_count"
    )
