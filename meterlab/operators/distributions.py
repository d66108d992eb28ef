"""Exact quantiles, moments and histograms.

These operate on *value counts*: a table with one row per group and distinct ``value``, and its
``weight``. Pre-aggregating scans a large table once, combines duplicates before the shuffle, and leaves
far fewer rows for multi-pass statistics. Spark's built-in exact ``percentile`` and ``median`` are
avoided because they buffer an entire group in the memory of one task.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.operators.joins import join_dimension
from meterlab.storage.scratch import materialize

# Doubles span 2,100 octaves (powers of two) on each side of zero, which bounds the first pass of a quantile search.
BUCKETS_PER_OCTAVE = 64
BUCKETS_PER_REFINEMENT = 16_384

# Prevents floating-point error from assigning a value on a bin edge to the previous bin.
_EDGE_TOLERANCE = 1e-9


def count_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count each non-null ``value`` of a column per group, returning the count as ``weight``."""
    non_null_df = df.where(F.col(column).isNotNull())
    return non_null_df.groupBy(*by, F.col(column).cast("double").alias("value")).agg(
        F.count("*").alias("weight")
    )


def count_values_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for several columns in one scan, grouped by ``column_name``."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    return count_values(
        numeric_df.unpivot([], list(columns), "column_name", "value"),
        "value",
        ["column_name"],
    )


class Quantiles(NamedTuple):
    """The number of values in a group and its requested quantiles."""

    count: int
    values: list[float]


class _RankSearch(NamedTuple):
    """Search state for the value at 0-based ``rank`` among a group's values in [``low``, ``high``]."""

    group: str
    low: float
    high: float
    rank: int


def exact_quantiles(
    counts_df: DataFrame, probabilities: Sequence[float], by: str = "column_name"
) -> dict[str, Quantiles]:
    """Compute exact, linearly interpolated quantiles for a few groups of any size. Materialize ``counts_df`` first.

    The first pass sums weights in logarithmic buckets. Each later pass splits only the buckets that contain
    a target rank, until those contain a single value. This usually takes two passes and never more than
    five. The data is never sorted, and only bucket totals are collected.
    """
    buckets = _aggregate_buckets(counts_df, F.col(by), _logarithmic_bucket())
    totals = {
        group: int(group_buckets[:, 2].sum())
        for group, group_buckets in buckets.items()
    }
    positions = {
        group: [probability * (total - 1) for probability in probabilities]
        for group, total in totals.items()
    }
    searches = {
        (group, rank): _narrow_search(group, rank, buckets[group])
        for group in positions
        for position in positions[group]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        key: search for key, search in searches.items() if search.low < search.high
    }:
        searches.update(
            zip(unresolved, _refine_searches(counts_df, by, list(unresolved.values())))
        )

    def interpolate(group: str, position: float) -> float:
        lower, upper = (
            searches[group, rank].low
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        group: Quantiles(
            totals[group], [interpolate(group, p) for p in positions[group]]
        )
        for group in positions
    }


def bracket_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[tuple[float, float]]:
    """Return narrow (lower, upper) bounds for each quantile in one scan, or an empty list if there are no values."""
    values_df = df.select(
        F.col(column).cast("double").alias("value"), F.lit(1).alias("weight")
    ).dropna()
    buckets = _aggregate_buckets(values_df, F.lit(0), _logarithmic_bucket()).get(0)
    positions = (
        []
        if buckets is None
        else [probability * (buckets[:, 2].sum() - 1) for probability in probabilities]
    )
    return [
        (
            _narrow_search(column, int(p), buckets).low,
            _narrow_search(column, math.ceil(p), buckets).high,
        )
        for p in positions
    ]


def _logarithmic_bucket() -> Column:
    return F.rint(
        F.signum("value") * (F.log2(F.abs("value")) + 1075) * BUCKETS_PER_OCTAVE
    )


def _refine_searches(
    counts_df: DataFrame, by: str, searches: list[_RankSearch]
) -> list[_RankSearch]:
    """Narrow all searches in one pass. Each range is a bucket, so ranges are either equal or disjoint."""
    value = F.col("value")
    ranges = sorted({search[:3] for search in searches})
    range_position = F.coalesce(
        *(
            F.when(
                (F.col(by) == group) & value.between(low, high),
                F.struct(
                    F.lit(index).alias("range"),
                    ((value - low) / (high - low)).alias("place"),
                ),
            )
            for index, (group, low, high) in enumerate(ranges)
        )
    )
    in_range_df = counts_df.withColumn("at", range_position).where(
        F.col("at").isNotNull()
    )
    buckets = _aggregate_buckets(
        in_range_df,
        F.col("at.range"),
        F.rint(F.col("at.place") * BUCKETS_PER_REFINEMENT),
    )
    return [
        _narrow_search(search.group, search.rank, buckets[ranges.index(search[:3])])
        for search in searches
    ]


def _aggregate_buckets(
    counts_df: DataFrame, key: Column, bucket: Column
) -> dict[object, np.ndarray]:
    """Collect the (min value, max value, total weight) of each key's buckets, in ascending order."""
    totals_df = counts_df.groupBy(key.alias("key"), bucket.alias("bucket")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight").alias("weight"),
    )
    totals_pdf = totals_df.toArrow().to_pandas().sort_values("low")
    return {
        key: group_pdf[["low", "high", "weight"]].to_numpy(float)
        for key, group_pdf in totals_pdf.groupby("key")
    }


def _narrow_search(group: str, rank: int, buckets: np.ndarray) -> _RankSearch:
    cumulative_weights = np.cumsum(buckets[:, 2])
    index = np.searchsorted(cumulative_weights, rank, side="right")
    low, high, weight = buckets[index].tolist()
    return _RankSearch(group, low, high, rank - int(cumulative_weights[index] - weight))


def quartile_fences(q1: float, q3: float, multiplier: float) -> tuple[float, float]:
    """Return Tukey's outlier fences, ``multiplier`` interquartile ranges beyond the quartiles."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def group_medians(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per group. Suited to many groups of low-cardinality values, such as years.

    Each task sorts only a group's distinct values, regardless of the underlying row count.
    """
    running_window = Window.partitionBy(*by).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    surplus = 2 * F.sum("weight").over(running_window) - F.sum("weight").over(
        group_window
    )
    lower = F.min(F.when(F.col("surplus") >= 0, F.col("value")))
    upper = F.min(F.when(F.col("surplus") > 0, F.col("value")))
    return (
        counts_df.withColumn("surplus", surplus)
        .groupBy(*by)
        .agg(((lower + upper) / 2).alias("median"))
    )


def weighted_moments(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``value_count``, ``minimum``, ``maximum``, ``mean`` and the sum of squared deviations per group.

    ``squares`` is computed around the mean in a second pass, so large offsets do not reduce precision. For a
    constant group, the mean is exactly that constant and ``squares`` is 0.
    """
    value, weight = F.col("value"), F.col("weight")
    mean = F.least(
        F.greatest(F.sum(value * weight) / F.sum(weight), F.min(value)), F.max(value)
    )
    with_mean_df = join_dimension(
        counts_df,
        materialize(counts_df.groupBy(*by).agg(mean.alias("mean"))),
        by,
        spread_by="value",
    )
    deviation = value - F.col("mean")
    return with_mean_df.groupBy(*by).agg(
        F.sum(weight).alias("value_count"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        F.max("mean").alias("mean"),
        F.sum(weight * deviation * deviation).alias("squares"),
    )


def sample_stddev() -> Column:
    """Return the sample standard deviation for a ``weighted_moments`` row, or null if it has only one value."""
    return F.sqrt(F.try_divide(F.col("squares"), F.col("value_count") - 1))


def histograms(counts_df: DataFrame, by: Sequence[str], num_bins: Column) -> DataFrame:
    """Compute an equal-width histogram from each group's minimum to its maximum, including empty bins.

    ``num_bins`` may depend on the group. The last bin is closed on both sides, and a group with a single
    distinct value gets a range of width 1 centred on it.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds = (
        (F.min(value) - padding).alias("low"),
        (F.max(value) + padding).alias("high"),
    )
    ranges_df = materialize(counts_df.groupBy(*by).agg(*bounds))
    bin_index = F.floor(
        F.try_divide(num_bins * (value - low), high - low) + _EDGE_TOLERANCE
    )
    bin_counts_df = (
        join_dimension(counts_df, ranges_df, by, spread_by="value")
        .groupBy(*by, F.least(bin_index, num_bins - 1).cast("int").alias("bin"))
        .agg(F.sum("weight").alias("value_count"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), num_bins - 1))
    )
    return all_bins_df.join(bin_counts_df, [*by, "bin"], "left").select(
        *by,
        "bin",
        (low + F.col("bin") * (high - low) / num_bins).alias("bin_start"),
        (low + (F.col("bin") + 1) * (high - low) / num_bins).alias("bin_end"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
    )
