"""Distribution statistics and detection of implausibly high meter readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import ELECTRICITY, OUTLIER_MULTIPLIER
from meterlab.frames import explode_named_rows, create_small_df
from meterlab.functions.meters import to_log_scale
from meterlab.functions.numeric import percent, lookup_value
from meterlab.operators.distributions import (
    count_values_by_column,
    exact_quantiles,
    histograms,
    quartile_fences,
    sample_stddev,
    count_values,
    weighted_moments,
)
from meterlab.operators.readings import convert_reading_units, is_positive_reading
from meterlab.session import run_concurrently
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.scratch import materialize, temporary

__all__ = [
    "outlier_fences",
    "approx_outlier_fences",
    "approx_reading_quartiles",
    "extreme_meters",
    "reading_histograms",
]

MILD_MULTIPLIER = 1.5
ORDINARY_READING_LIMIT = 1000
HISTOGRAM_BINS = {"under_1000": 40, "electricity": 200, "electricity_log": 50}

# Prevents floating-point error from flagging a reading that equals a fence as an outlier.
_FENCE_TOLERANCE = 1e-9


def outlier_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Compare three outlier rules by their exact fences and by how many readings each would remove.

    The rules are 1.5 and 50 interquartile ranges beyond the quartiles, and 1.5 standard deviations
    around the mean. The readings are scanned once.
    """
    readings = _load_converted_readings(
        Inputs.of(spark, source), F.isnotnull("meter_reading")
    )
    fences = dict.fromkeys(("iqr_1_5", "iqr_50", "std_1_5"), (None, None))
    with temporary(count_values_by_column(readings, ["meter_reading"])) as counts:
        stats = weighted_moments(counts, ["column_name"]).select(
            "mean", sample_stddev()
        )
        quartiles, moments = run_concurrently(
            spark, lambda: exact_quantiles(counts, [0.25, 0.75]), stats.first
        )
        if quartiles:
            fences["iqr_1_5"] = quartile_fences(
                *quartiles["meter_reading"].values, MILD_MULTIPLIER
            )
            fences["iqr_50"] = quartile_fences(
                *quartiles["meter_reading"].values, OUTLIER_MULTIPLIER
            )
            mean, std = moments
            if std is not None:
                fences["std_1_5"] = (
                    mean - MILD_MULTIPLIER * std,
                    mean + MILD_MULTIPLIER * std,
                )
        fence_deltas = (F.col("value") - F.lit(upper) for _, upper in fences.values())
        count_exprs = (
            F.sum(F.when(delta > _FENCE_TOLERANCE, F.col("weight")))
            for delta in fence_deltas
        )
        total, *outlier_counts = (
            count or 0 for count in counts.agg(F.sum("weight"), *count_exprs).first()
        )
    rows = [(rule, *fences[rule], count) for rule, count in zip(fences, outlier_counts)]
    report = create_small_df(
        spark,
        rows,
        "rule string, lower_fence double, upper_fence double, above_count bigint",
    )
    return report.withColumn("above_pct", percent(F.col("above_count"), F.lit(total)))


def approx_outlier_fences(
    spark: SparkSession,
    source: Source,
    multiplier: float = OUTLIER_MULTIPLIER,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate the upper fence from a quantile sketch, and return the exact count of readings above it.

    Only bounded-size sketches are shuffled, whereas the exact fence needs a count per distinct value. The
    rank error of the quartiles is at most 1 / ``accuracy``.
    """
    readings = _load_converted_readings(
        Inputs.of(spark, source), F.isnotnull("meter_reading")
    )
    quartiles = readings.agg(
        F.percentile_approx("meter_reading", [0.25, 0.75], accuracy)
    ).first()[0]
    estimates = (
        (*quartiles, quartile_fences(*quartiles, multiplier)[1])
        if quartiles
        else [None] * 3
    )
    q1, q3, upper = (F.lit(estimate).cast("double") for estimate in estimates)
    return readings.agg(
        F.count("*").alias("value_count"),
        q1.alias("q1"),
        q3.alias("q3"),
        upper.alias("upper_fence"),
        F.count_if(F.col("meter_reading") > upper).alias("above_count"),
    )


def approx_reading_quartiles(
    spark: SparkSession, source: Source, accuracy: int = 500
) -> DataFrame:
    """Summarize readings per site and meter code with the exact minimum and maximum and approximate quartiles."""
    quartiles = F.percentile_approx("meter_reading", [0.25, 0.5, 0.75], accuracy)
    readings = Inputs.of(spark, source).read(
        "meter_readings", where=F.isnotnull("meter_reading")
    )
    return readings.groupBy("site_id", "meter").agg(
        F.count("*").alias("value_count"),
        F.min("meter_reading").alias("minimum"),
        *(
            quartiles[index].alias(name)
            for index, name in enumerate(("q1", "median", "q3"))
        ),
        F.max("meter_reading").alias("maximum"),
    )


def extreme_meters(
    spark: SparkSession, source: Source, limit: float = 1e6
) -> DataFrame:
    """List the meters with readings above ``limit`` in common units, with the first and last occurrence."""
    is_extreme = F.col("meter_reading") > limit
    # Unit conversion never increases a positive reading, so the filter can be pushed down to the raw values.
    extreme_readings = _load_converted_readings(
        Inputs.of(spark, source), is_extreme if limit >= 0 else None
    ).filter(is_extreme)
    return extreme_readings.groupBy("building_id", "meter").agg(
        F.count("*").alias("extreme_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("meter_reading").alias("max_reading"),
    )


def reading_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of positive readings: those under 1000, electricity, and log-transformed electricity.

    The last two show why models train on ln(1 + reading): it makes a long-tailed distribution roughly normal.
    """
    readings = _load_converted_readings(Inputs.of(spark, source), is_positive_reading())
    flagged = readings.withColumn("is_electricity", F.col("meter") == ELECTRICITY)
    counts = materialize(count_values(flagged, "meter_reading", ["is_electricity"]))
    value = F.col("value")
    electricity = F.when(F.col("is_electricity"), value)
    histogram_exprs = {
        "under_1000": {"value": F.when(value < ORDINARY_READING_LIMIT, value)},
        "electricity": {"value": electricity},
        "electricity_log": {"value": to_log_scale(electricity)},
    }
    exploded = counts.select(
        explode_named_rows("histogram", histogram_exprs), "weight"
    ).filter(value.isNotNull())
    return histograms(
        exploded, ["histogram"], lookup_value(F.col("histogram"), HISTOGRAM_BINS)
    )


def _load_converted_readings(inputs: Inputs, where: Column | None) -> DataFrame:
    return convert_reading_units(
        inputs.read("meter_readings", where), inputs.read("sites")
    )
