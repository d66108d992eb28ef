"""Rules for meter readings: unit conversion, outlier detection, row filters and the holdout split."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.domain import CONSTRUCTION_CUTOFF_YEAR, ELECTRICITY, OUTLIER_MULTIPLIER
from meterlab.functions.meters import to_common_units
from meterlab.operators.distributions import (
    count_values_by_column,
    exact_quantiles,
    bracket_quantiles,
    quartile_fences,
)
from meterlab.operators.joins import join_dimension
from meterlab.storage.scratch import temporary


class SplitRule(NamedTuple):
    """A seed and the percentages of rows for training and validation. The remainder is the test set."""

    seed: int
    train: int
    validation: int


# Electricity has by far the most readings, so a smaller share is enough for validation and test.
ELECTRICITY_SPLIT = SplitRule(seed=30, train=70, validation=12)
OTHER_METERS_SPLIT = SplitRule(seed=20, train=60, validation=20)


class OutlierFence(NamedTuple):
    """The upper outlier threshold (None if there are no readings), with counts of all values and those above it."""

    upper: float | None
    value_count: int
    above_count: int


def get_kbtu_sites(sites: DataFrame) -> DataFrame:
    """Return the few sites that report in kBTU, the only ones needed in the unit conversion lookup."""
    return sites.filter("reports_kbtu").select("site_id", "reports_kbtu")


def convert_reading_units(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Convert ``meter_reading`` to common units. Readings from unknown sites are unchanged."""
    flagged_df = join_dimension(readings, get_kbtu_sites(sites), "site_id")
    return flagged_df.withColumn(
        "meter_reading", to_common_units(F.col("meter_reading"))
    ).select(readings.columns)


def convert_site_statistics(
    statistics: DataFrame, sites: DataFrame, *columns: str
) -> DataFrame:
    """Convert sums, means, minimums or maximums per site and meter to common units.

    The conversion factor is constant within each group, so the raw readings do not need to be joined.
    """
    flagged_df = statistics.join(get_kbtu_sites(sites), "site_id", "left")
    return flagged_df.withColumns(
        {name: to_common_units(F.col(name)) for name in columns}
    ).select(statistics.columns)


def find_outlier_fence(
    readings: DataFrame, multiplier: float = OUTLIER_MULTIPLIER
) -> OutlierFence:
    """Compute the upper IQR fence from the exact quartiles of all readings.

    The first scan bounds the quartiles. The second counts distinct values only within those bounds and above
    the lowest possible fence. Other values are binned, which reduces the shuffle without changing the quartiles.
    """
    bounds = bracket_quantiles(readings, "meter_reading", [0.25, 0.75])
    if not bounds:
        return OutlierFence(None, 0, 0)
    (q1_low, q1_high), (q3_low, q3_high) = bounds
    value, (_, lowest_fence) = F.col("meter_reading"), quartile_fences(
        q1_high, q3_low, multiplier
    )
    binned_value = (
        F.when(value < q1_low, q1_low)
        .when((value > q1_high) & (value < q3_low), q1_high)
        .when((value > q3_high) & (value <= lowest_fence), q3_high)
        .otherwise(value)
    )
    with temporary(
        count_values_by_column(
            readings.select(binned_value.alias("lumped")), ["lumped"]
        )
    ) as counts:
        quartiles = exact_quantiles(counts, [0.25, 0.75])["lumped"]
        _, upper = quartile_fences(*quartiles.values, multiplier)
        outlier_count = (
            counts.filter(F.col("value") > upper).agg(F.sum("weight")).first()[0]
        )
    return OutlierFence(upper, quartiles.count, outlier_count or 0)


def filter_within_fence(readings: DataFrame, fence: OutlierFence) -> DataFrame:
    """Keep non-null readings at or below the upper outlier fence."""
    return readings.filter(F.col("meter_reading") <= F.lit(fence.upper))


def is_positive_reading() -> Column:
    """Return whether a reading is positive. Zero almost always indicates an outage, not an idle building."""
    return F.col("meter_reading") > 0


def is_new_building(
    year_built: Column, cutoff_year: int = CONSTRUCTION_CUTOFF_YEAR
) -> Column:
    """Return whether a building was built in or after ``cutoff_year``, or false if the year is null."""
    return F.coalesce(year_built >= cutoff_year, F.lit(False))


def get_new_building_ids(
    buildings: DataFrame, cutoff_year: int = CONSTRUCTION_CUTOFF_YEAR
) -> DataFrame:
    """Return the IDs of new buildings, whose readings reflect construction work instead of normal use."""
    return buildings.filter(is_new_building(F.col("year_built"), cutoff_year)).select(
        "building_id"
    )


def assign_split() -> Column:
    """Assign each reading to the ``train``, ``validation`` or ``test`` split.

    Rows are bucketed by a seeded hash of ``row_id``. Unlike ``randomSplit``, the result is stable
    across repartitioning, executor loss, and the addition or removal of other rows.
    """
    seed, train_pct, validation_pct = (
        F.when(F.col("meter") == ELECTRICITY, electricity_value).otherwise(other_value)
        for electricity_value, other_value in zip(ELECTRICITY_SPLIT, OTHER_METERS_SPLIT)
    )
    digest = F.md5(
        F.concat_ws(":", seed.cast("string"), F.col("row_id").cast("string"))
    )
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return (
        F.when(bucket < train_pct, "train")
        .when(bucket < train_pct + validation_pct, "validation")
        .otherwise("test")
    )
