"""Building, calendar and weather features, shared by training and all scoring modes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.domain import COUNTRY_GROUPS
from meterlab.functions.clock import day_of, time_parts
from meterlab.functions.numeric import lookup_value
from meterlab.functions.weather import derive_weather_features
from meterlab.operators.gaps import fill_with_group_medians
from meterlab.operators.joins import HotKeys, find_hot_keys, skew_join, join_dimension

CALENDAR_PARTS = ("dayofyear", "month", "dayofweek", "hour", "is_weekend")

# Buildings on a site tend to be of similar age, so impute by site first. Sites with no known years
# fall back to primary use, and those imputed values provide a site median for the final pass.
YEAR_FILL_PASSES = ("site_id", "primary_use", "site_id")


def repair_buildings(
    buildings: DataFrame, passes: Sequence[str] = YEAR_FILL_PASSES
) -> DataFrame:
    """Select the modelled building attributes, impute ``year_built`` and flag its nulls in ``missing_year``."""
    flagged_df = buildings.select(
        "building_id",
        "site_id",
        "primary_use",
        "square_feet",
        "year_built",
        F.col("year_built").isNull().cast("int").alias("missing_year"),
    )
    imputed_df = fill_with_group_medians(
        flagged_df, "year_built", passes, spread_by="building_id"
    )
    return imputed_df.withColumn("year_built", F.col("year_built").try_cast("int"))


def recorded_year() -> Column:
    """Return the original ``year_built`` of a repaired building, or null if it was imputed."""
    return F.when(F.col("missing_year") == 0, F.col("year_built"))


def country_group() -> Column:
    """Map ``country`` to the group label used by the models. Unmapped countries are unchanged."""
    return F.coalesce(lookup_value(F.col("country"), COUNTRY_GROUPS), "country")


def with_calendar(
    df: DataFrame, holidays: DataFrame, spread_by: str = "row_id"
) -> DataFrame:
    """Add the time parts of ``ts`` and the weekend and holiday flags. Requires a ``country`` column.

    Countries in the same group have different holidays, so they are grouped after the holiday join.
    """
    holiday_dates = holidays.select(
        "country", F.col("holiday_date").alias("_day"), F.lit(1).alias("is_holiday")
    ).distinct()
    flagged_df = join_dimension(
        df.withColumn("_day", day_of(F.col("ts"))),
        holiday_dates,
        ["country", "_day"],
        spread_by=spread_by,
    )
    return flagged_df.drop("_day").withColumns(
        {
            **time_parts(F.col("ts"), *CALENDAR_PARTS),
            "is_holiday": F.coalesce("is_holiday", F.lit(0)),
            "country": country_group(),
        }
    )


def with_weather_features(weather: DataFrame) -> DataFrame:
    """Add humidity and replace the wind direction with its components.

    Apply this before ``with_weather`` to compute the features once per site and hour, not per meter.
    """
    return weather.withColumns(derive_weather_features()).drop("wind_direction")


def find_hot_hours(df: DataFrame) -> HotKeys:
    """Find (site, hour) keys with over 0.1% of the rows, or hours with over 1% if there is no ``site_id`` column."""
    return (
        find_hot_keys(df, ["site_id", "ts"], 1_000)
        if "site_id" in df.columns
        else find_hot_keys(df, ["ts"], 100)
    )


def with_weather(df: DataFrame, weather: DataFrame, hot_hours: HotKeys) -> DataFrame:
    """Left-join ``weather`` on site and exact timestamp. ``weather`` must have one row per join key.

    Weather is nearly as large as the readings, so it is neither force-broadcast nor fully replicated.
    The timestamp in the join key spreads a hot site across partitions. Hot timestamps, such as those
    of a repeatedly delivered reading, are salted. Get ``hot_hours`` from ``find_hot_hours``, ideally
    on a raw table.
    """
    return skew_join(df, weather, ["site_id", "ts"], hot_hours)
