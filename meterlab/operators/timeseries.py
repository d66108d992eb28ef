"""Resampling of irregular time series to hourly and daily intervals.

Each operator first aggregates its input to one row per series and hour or day, which combines duplicates
before the shuffle. The size of each subsequent window partition is therefore bounded by the number of
hours, regardless of how many input rows the series has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.domain import Period
from meterlab.frames import aggregate_by_label
from meterlab.functions.clock import (
    EPOCH,
    day_of,
    hours_after,
    hours_since,
    is_hour_in_period,
    is_whole_hour,
)

_MIN_HOUR_SENTINEL = -(2**62)
_HOURS_PER_MASK = 64
_RESAMPLE_INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAYS",
    "month": "INTERVAL 1 MONTH",
}


def densify_slots(df: DataFrame, keys: Sequence[str], slot_count: int) -> DataFrame:
    """Densify each series to exactly the slots 0 to ``slot_count`` - 1. Expects at most one row per ``slot``.

    Added rows are null in all value columns. Each row generates the missing slots after it, and the first
    row also generates those before it, so the added rows need no join and are never shuffled.
    """
    slot = F.col("slot")
    series_window = Window.partitionBy(*keys).orderBy(slot)
    first_slot = F.when(
        F.lag(slot).over(series_window).isNull() | (slot < 0), 0
    ).otherwise(slot)
    last_slot = F.least(F.lead(slot).over(series_window), F.lit(slot_count)) - 1
    slot_ranges = df.withColumns({"_first": first_slot, "_last": last_slot}).filter(
        F.col("_first") <= F.col("_last")
    )
    value_columns = [name for name in df.columns if name not in (*keys, "slot")]
    return slot_ranges.withColumn(
        "_each", F.explode(F.sequence("_first", "_last"))
    ).select(
        *keys,
        F.col("_each").alias("slot"),
        *(F.when(F.col("_each") == slot, F.col(c)).alias(c) for c in value_columns),
    )


def hourly_means(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], time_column: str = "ts"
) -> DataFrame:
    """Return the mean of each measure and the ``observations`` count per series and whole hour.

    Rows that are not on the hour are grouped under a null timestamp, so that their series is not dropped.
    """
    whole_hour = F.when(is_whole_hour(F.col(time_column)), F.col(time_column)).alias(
        time_column
    )
    mean_exprs = (F.avg(name).alias(name) for name in measures)
    return df.groupBy(*keys, whole_hour).agg(
        F.count("*").alias("observations"), *mean_exprs
    )


def hourly_grid(
    hourly: DataFrame, keys: Sequence[str], period: Period, time_column: str = "ts"
) -> DataFrame:
    """Densify the output of ``hourly_means`` to exactly one row per series and hour of ``period``."""
    slot = F.coalesce(
        hours_since(period.start, F.col(time_column)), F.lit(_MIN_HOUR_SENTINEL)
    )
    grid = densify_slots(
        hourly.withColumn("slot", slot).drop(time_column), keys, period.hours
    )
    return grid.withColumns(
        {
            time_column: hours_after(period.start, F.col("slot")),
            "observations": F.coalesce("observations", F.lit(0)),
        }
    ).select(hourly.columns)


def resample_means(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count_exprs: Mapping[str, Column],
    unit: str = "day",
    time_column: str = "ts",
) -> DataFrame:
    """Resample each series to means per ``day``, ``week`` or ``month``, from its first interval to its last.

    The column named by ``unit`` holds each interval's start date. ``count_exprs`` are additional aggregates.
    Empty intervals have zero counts and null means.
    """
    day = day_of(F.col(time_column))
    start = F.col("_start")
    observed = df.groupBy(
        *keys, (day if unit == "day" else F.trunc(day, unit)).alias("_start")
    ).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        *(F.avg(name).alias(name) for name in measures),
    )
    next_start = F.lead(start).over(Window.partitionBy(*keys).orderBy(start))
    date_ranges = observed.withColumn(
        "_end", F.coalesce(F.date_sub(next_start, 1), start)
    )
    is_observed = F.col(unit) == start
    return date_ranges.withColumn(
        unit, F.explode(F.sequence(start, "_end", F.expr(_RESAMPLE_INTERVALS[unit])))
    ).select(
        *keys,
        unit,
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in count_exprs
        ),
        *(F.when(is_observed, F.col(name)).alias(name) for name in measures),
    )


def count_present_hours(
    df: DataFrame, keys: Sequence[str], period: Period, time_column: str = "ts"
) -> DataFrame:
    """Count the distinct hours of ``period`` that have a row in each series, as ``present_hours``.

    Hours are packed into bitmasks, so each shuffled row covers up to 64 hours.
    """
    hour = F.col("_hour")
    masks = (
        df.withColumn(
            "_hour",
            F.when(
                is_hour_in_period(period, F.col(time_column)),
                hours_since(period.start, F.col(time_column)),
            ),
        )
        .groupBy(*keys, F.floor(hour / _HOURS_PER_MASK))
        .agg(F.bit_or(_bit_mask(hour % _HOURS_PER_MASK)).alias("_mask"))
    )
    return masks.groupBy(*keys).agg(
        F.coalesce(F.sum(F.bit_count("_mask")), F.lit(0)).alias("present_hours")
    )


def hourly_signs(
    df: DataFrame, keys: Sequence[str], measure: str, time_column: str = "ts"
) -> DataFrame:
    """Encode each single-day group as ``states``, a 24-character string with one character per hour.

    Each character is the sign of the hour's maximum (``+``, ``0`` or ``-``), or ``.`` if it has no value.
    """
    value = F.col(measure)
    hour_bit = _bit_mask(F.hour(time_column))
    conditions = {"+": value > 0, "0": value == 0, "-": value < 0}
    masks = df.groupBy(*keys).agg(
        *(
            F.bit_or(F.when(conditions[sign], hour_bit)).alias(sign)
            for sign in conditions
        )
    )

    def decode_sign(hour: Column) -> Column:
        return F.coalesce(
            *(F.when(F.getbit(sign, hour) == 1, sign) for sign in conditions),
            F.lit("."),
        )

    return masks.select(
        *keys,
        F.array_join(F.transform(F.lit(list(range(24))), decode_sign), "").alias(
            "states"
        ),
    )


def find_idle_runs(
    df: DataFrame, keys: Sequence[str], measure: str, time_column: str = "ts"
) -> DataFrame:
    """Find the maximal runs of consecutive ``zero`` hours and ``absent`` hours in each series.

    Only values at whole hours are used, and an hour is zero if its maximum is zero. Each run has
    a ``kind``, a ``first_ts``, a ``last_ts`` and a length in ``hours``.
    """
    first_hour = F.col("first")
    last_hour = F.col("last")
    is_zero = F.col("state") == "zero"
    series_window = Window.partitionBy(*keys).orderBy(first_hour)
    segments = _find_run_segments(df, keys, measure, time_column).withColumns(
        {
            "_opens": is_zero
            & ~F.lag(F.when(is_zero, last_hour))
            .over(series_window)
            .eqNullSafe(first_hour - 1),
            "_closes": is_zero
            & ~F.lead(F.when(is_zero, first_hour))
            .over(series_window)
            .eqNullSafe(last_hour + 1),
            "_next": F.lead(first_hour).over(series_window),
        }
    )
    with_run_start = segments.withColumn(
        "_opened", F.max(F.when(F.col("_opens"), first_hour)).over(series_window)
    )

    def build_run(kind: str, start: Column, end: Column) -> Column:
        return F.struct(
            hours_after(EPOCH, start).alias("first_ts"),
            hours_after(EPOCH, end).alias("last_ts"),
            F.lit(kind).alias("kind"),
            (end - start + 1).alias("hours"),
        )

    zero_run = F.when(F.col("_closes"), build_run("zero", F.col("_opened"), last_hour))
    absent_run = F.when(
        F.col("_next") > last_hour + 1,
        build_run("absent", last_hour + 1, F.col("_next") - 1),
    )
    return with_run_start.select(*keys, F.inline(F.array(zero_run, absent_run))).filter(
        F.col("kind").isNotNull()
    )


def weekly_profile(
    df: DataFrame, keys: Sequence[str], measure: str, time_column: str = "ts"
) -> DataFrame:
    """Return the ``count`` and ``mean`` of a measure per series, ``dayofweek`` and ``hour``.

    Rows with ``dayofweek`` -1 cover all days and are rolled up from the per-weekday aggregates.
    """
    ts = F.col(time_column)
    weekday_totals = (
        df.filter(F.col(measure).isNotNull())
        .groupBy(
            *keys, F.weekday(day_of(ts)).alias("_weekday"), F.hour(ts).alias("hour")
        )
        .agg(F.count("*").alias("_count"), F.sum(measure).alias("_sum"))
    )
    return (
        weekday_totals.withColumn(
            "dayofweek", F.explode(F.array("_weekday", F.lit(-1)))
        )
        .groupBy(*keys, "dayofweek", "hour")
        .agg(
            F.sum("_count").alias("count"),
            (F.sum("_sum") / F.sum("_count")).alias("mean"),
        )
    )


def _find_run_segments(
    df: DataFrame, keys: Sequence[str], measure: str, time_column: str
) -> DataFrame:
    """Return the ``first`` and ``last`` hour of each ``zero`` or ``other`` run, split at 64-hour block boundaries.

    Hours are packed into bitmasks, so only masks and segments are shuffled instead of one row per hour.
    """
    value = F.col(measure)
    hour = hours_since(EPOCH, F.col(time_column))

    def build_hour_mask(condition: Column) -> Column:
        return F.bit_or(F.when(condition, F.col("_bit")).otherwise(0))

    zero_mask = build_hour_mask(value == 0).bitwiseAND(
        F.bitwise_not(build_hour_mask(value > 0))
    )
    state_aggs = {
        "zero": {"_mask": zero_mask},
        "other": {"_mask": F.bit_or("_bit").bitwiseXOR(zero_mask)},
    }
    hour_bits = df.filter(
        value.isNotNull() & is_whole_hour(F.col(time_column))
    ).withColumns(
        {
            "_block": F.floor(hour / _HOURS_PER_MASK),
            "_bit": _bit_mask(F.pmod(hour, F.lit(_HOURS_PER_MASK))),
        }
    )

    def find_boundaries(neighbour_mask: Column) -> Column:
        boundary_mask = F.col("_mask").bitwiseAND(F.bitwise_not(neighbour_mask))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(_HOURS_PER_MASK - 1)),
            lambda pos: F.getbit(boundary_mask, pos) == 1,
        )
        return F.transform(
            positions, lambda pos: F.col("_block") * _HOURS_PER_MASK + pos
        )

    bounds = F.arrays_zip(
        find_boundaries(F.shiftleft("_mask", 1)),
        find_boundaries(F.shiftrightunsigned("_mask", 1)),
    )
    masks = aggregate_by_label(
        hour_bits, "state", state_aggs, by=[*keys, "_block"]
    ).filter(F.col("_mask") != 0)
    return masks.select(*keys, "state", F.inline(bounds).alias("first", "last"))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
