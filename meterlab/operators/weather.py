"""Conversion of raw weather observations to one gap-filled row per site and local hour."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.domain import MODELLED_MEASURES, WEATHER_FILL_METHODS, Period
from meterlab.functions.clock import add_hours, is_whole_hour
from meterlab.operators.gaps import copy_from_donor, fill_gaps
from meterlab.operators.joins import join_dimension
from meterlab.operators.timeseries import hourly_grid, hourly_means
from meterlab.storage.scratch import materialize

PRESSURE_COLUMN = "sea_level_pressure"
DONOR_COLUMN = "pressure_donor_id"
UTC_OFFSET_COLUMN = "utc_offset_hours"


def to_local_time(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Convert ``ts`` from UTC to site-local time to match meter readings. Unknown sites are dropped."""
    with_offset = join_dimension(
        weather,
        sites.select("site_id", UTC_OFFSET_COLUMN),
        "site_id",
        "inner",
        spread_by="ts",
    )
    return _apply_utc_offset(with_offset).drop(UTC_OFFSET_COLUMN)


def local_hourly_means(
    weather: DataFrame,
    sites: DataFrame,
    measures: Sequence[str],
    site_columns: Sequence[str] = (),
    is_local: bool = False,
) -> DataFrame:
    """Return the ``hourly_means`` of each known site in local time. ``weather`` is in UTC unless ``is_local``.

    Observations are aggregated before the join with ``sites``. The join then processes one row per site and
    hour regardless of input volume, and downstream windows and fills by site can reuse its partitioning.
    """
    hourly = hourly_means(weather, ["site_id"], measures).repartition("site_id")
    with_offset = hourly.join(
        sites.select("site_id", UTC_OFFSET_COLUMN, *site_columns), "site_id"
    )
    return (with_offset if is_local else _apply_utc_offset(with_offset)).drop(
        UTC_OFFSET_COLUMN
    )


def with_donor_pressure(hourly: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """For each site with a ``pressure_donor_id``, copy the donor site's pressure at the same local hour."""
    return copy_from_donor(
        materialize(hourly),
        PRESSURE_COLUMN,
        "site_id",
        DONOR_COLUMN,
        [*group_keys, "ts"],
    ).drop(DONOR_COLUMN)


def repair_weather(
    weather: DataFrame,
    sites: DataFrame,
    period: Period,
    fill_methods: Mapping[str, str] = WEATHER_FILL_METHODS,
    is_local: bool = False,
) -> DataFrame:
    """Return a gap-filled hourly series in local time per known site, for the measures in ``fill_methods``."""
    grid = hourly_grid(
        local_hourly_means(
            weather, sites, list(fill_methods), [DONOR_COLUMN], is_local
        ),
        ["site_id", DONOR_COLUMN],
        period,
    )
    filled = fill_gaps(grid.drop("observations"), ["site_id"], fill_methods)
    repaired = (
        with_donor_pressure(filled) if PRESSURE_COLUMN in fill_methods else filled
    )
    return repaired.select("site_id", "ts", *fill_methods)


def repair_weather_at(
    weather: DataFrame,
    requested_hours: DataFrame,
    sites: DataFrame,
    group_keys: Sequence[str],
) -> DataFrame:
    """Fill weather gaps at the requested sites and local hours, independently per ``group_keys`` group.

    ``requested_hours`` also identifies each site's donor, whose weather is needed at the same hours. Fills
    depend only on observed hours, so missing hours are generated only when requested. A mistyped
    year therefore adds one row instead of a grid that spans decades.
    """
    keys = [*group_keys, "site_id"]
    site_hours = requested_hours.select(*keys, "ts", DONOR_COLUMN)
    donor_hours = requested_hours.select(
        *group_keys, F.col(DONOR_COLUMN).alias("site_id"), "ts"
    )
    hourly = (
        to_local_time(weather.select(*keys, "ts", *MODELLED_MEASURES), sites)
        .unionByName(site_hours, allowMissingColumns=True)
        .unionByName(donor_hours, allowMissingColumns=True)
        .filter(F.isnotnull("site_id") & is_whole_hour(F.col("ts")))
        .groupBy(*keys, "ts")
        .agg(
            F.max(DONOR_COLUMN).alias(DONOR_COLUMN),
            *(F.avg(name).alias(name) for name in MODELLED_MEASURES)
        )
    )
    return with_donor_pressure(
        fill_gaps(hourly, keys, WEATHER_FILL_METHODS), group_keys
    ).drop("from_donor")


def _apply_utc_offset(weather: DataFrame) -> DataFrame:
    return weather.withColumn("ts", add_hours(F.col("ts"), F.col(UTC_OFFSET_COLUMN)))
