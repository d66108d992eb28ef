"""Rule-based holiday calendar for years not covered by a maintained ``holiday_calendar`` table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.frames import create_small_df
from meterlab.functions.clock import SATURDAY

# Offsets in days from a weekend holiday to its observed date, as (Saturday, Sunday).
NEAREST_WEEKDAY = (-1, 1)
NEXT_MONDAY = (2, 1)
TWO_DAYS_LATER = (2, 2)


class HolidayRule(NamedTuple):
    """A holiday defined by a fixed date, the first ``weekday`` on or after it, or an offset from Easter Sunday.

    If the date falls on the weekday ``stays_on``, it is not moved forward to ``weekday``.
    """

    name: str
    month: int | None = None
    day: int | None = None
    weekday: str | None = None
    after_easter: int | None = None
    in_lieu: tuple[int, int] | None = None
    first_year: int = 1
    stays_on: str | None = None


# Recurring public holidays for the US (federal), Ontario, England and Ireland.
HOLIDAY_RULES = {
    "US": (
        HolidayRule("New Year's Day", 1, 1, in_lieu=NEAREST_WEEKDAY),
        HolidayRule("Martin Luther King Jr. Day", 1, 15, "Mon"),
        HolidayRule("Washington's Birthday", 2, 15, "Mon"),
        HolidayRule("Memorial Day", 5, 25, "Mon"),
        HolidayRule("Juneteenth", 6, 19, in_lieu=NEAREST_WEEKDAY, first_year=2021),
        HolidayRule("Independence Day", 7, 4, in_lieu=NEAREST_WEEKDAY),
        HolidayRule("Labor Day", 9, 1, "Mon"),
        HolidayRule("Columbus Day", 10, 8, "Mon"),
        HolidayRule("Veterans Day", 11, 11, in_lieu=NEAREST_WEEKDAY),
        HolidayRule("Thanksgiving", 11, 22, "Thu"),
        HolidayRule("Christmas Day", 12, 25, in_lieu=NEAREST_WEEKDAY),
    ),
    "CA": (
        HolidayRule("New Year's Day", 1, 1, in_lieu=NEXT_MONDAY),
        HolidayRule("Family Day", 2, 15, "Mon", first_year=2008),
        HolidayRule("Good Friday", after_easter=-2),
        HolidayRule("Victoria Day", 5, 18, "Mon"),
        HolidayRule("Canada Day", 7, 1, in_lieu=NEXT_MONDAY),
        HolidayRule("Civic Holiday", 8, 1, "Mon"),
        HolidayRule("Labour Day", 9, 1, "Mon"),
        HolidayRule("Thanksgiving", 10, 8, "Mon"),
        HolidayRule("Christmas Day", 12, 25, in_lieu=TWO_DAYS_LATER),
        HolidayRule("Boxing Day", 12, 26, in_lieu=TWO_DAYS_LATER),
    ),
    "UK": (
        HolidayRule("New Year's Day", 1, 1, in_lieu=NEXT_MONDAY),
        HolidayRule("Good Friday", after_easter=-2),
        HolidayRule("Easter Monday", after_easter=1),
        HolidayRule("Early May Bank Holiday", 5, 1, "Mon"),
        HolidayRule("Spring Bank Holiday", 5, 25, "Mon"),
        HolidayRule("Summer Bank Holiday", 8, 25, "Mon"),
        HolidayRule("Christmas Day", 12, 25, in_lieu=TWO_DAYS_LATER),
        HolidayRule("Boxing Day", 12, 26, in_lieu=TWO_DAYS_LATER),
    ),
    "IE": (
        HolidayRule("New Year's Day", 1, 1, in_lieu=NEXT_MONDAY),
        HolidayRule("St Brigid's Day", 2, 1, "Mon", first_year=2023, stays_on="Fri"),
        HolidayRule("St Patrick's Day", 3, 17, in_lieu=NEXT_MONDAY),
        HolidayRule("Easter Monday", after_easter=1),
        HolidayRule("May Holiday", 5, 1, "Mon"),
        HolidayRule("June Holiday", 6, 1, "Mon"),
        HolidayRule("August Holiday", 8, 1, "Mon"),
        HolidayRule("October Holiday", 10, 25, "Mon"),
        HolidayRule("Christmas Day", 12, 25, in_lieu=TWO_DAYS_LATER),
        HolidayRule("St Stephen's Day", 12, 26, in_lieu=TWO_DAYS_LATER),
    ),
}

_RULE_SCHEMA = (
    "country string, name string, month int, day int, weekday string, after_easter int, in_lieu array<int>,"
    " first_year int, stays_on string"
)


def public_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Generate holidays and their observed dates for a range of years, with the ``holiday_calendar`` schema."""
    records = [
        (country, *rule) for country, rules in HOLIDAY_RULES.items() for rule in rules
    ]
    year = F.col("year")
    base_date = F.make_date("year", "month", "day")
    easter_based_date = F.date_add(easter_sunday(year), "after_easter")
    next_weekday = F.call_function("next_day", F.date_sub(base_date, 1), "weekday")
    weekday_based_date = F.when(
        ~F.dayname(base_date).eqNullSafe(F.col("stays_on")), next_weekday
    )
    holidays_df = (
        create_small_df(spark, records, _RULE_SCHEMA)
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .filter(year >= F.col("first_year"))
        .withColumn(
            "date", F.coalesce(easter_based_date, weekday_based_date, base_date)
        )
    )
    observed_date = F.date_add("date", F.get("in_lieu", F.weekday("date") - SATURDAY))
    holiday_dates = F.explode(F.array_compact(F.array("date", observed_date)))
    return holidays_df.select(
        "country",
        holiday_dates.alias("holiday_date"),
        F.col("name").alias("holiday_name"),
    )


def easter_sunday(year: Column) -> Column:
    """Compute the date of Easter Sunday using Lichtenberg's form of Gauss's Easter algorithm."""
    century = F.floor(year / 100)
    metonic_year = year % 19
    lunar_shift = 15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    full_moon_offset = (19 * metonic_year + lunar_shift) % 30
    days_after_equinox = full_moon_offset - F.floor(
        (full_moon_offset + F.floor(metonic_year / 11)) / 29
    )
    return F.next_day(
        F.date_add(
            F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
        ),
        "Sun",
    )
