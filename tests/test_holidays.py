from datetime import date

import pytest
from dateutil.easter import easter
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from meterlab.operators.holidays import easter_sunday, public_holidays
from tests.helpers import query, collect_tuples


def collect_holiday_dates(
    spark, country: str, first_year: int, last_year: int
) -> set[date]:
    calendar = public_holidays(spark, first_year, last_year)
    return {
        row.holiday_date
        for row in calendar.where(F.col("country") == country).collect()
    }


def test_easter_sunday_matches_dateutil(spark):
    easter_dates = spark.range(1600, 3000).select(
        easter_sunday(F.col("id").cast("int"))
    )
    assert collect_tuples(easter_dates) == [
        (easter(year),) for year in range(1600, 3000)
    ]


def test_us_weekday_holidays_match_federal_calendar(spark):
    federal_holidays = set(
        USFederalHolidayCalendar().holidays("2012-01-01", "2030-12-31").date
    )
    assert {
        day
        for day in collect_holiday_dates(spark, "US", 2012, 2030)
        if day.weekday() < 5
    } == federal_holidays


def test_sunday_holiday_includes_actual_and_observed_dates(spark):
    assert {date(2017, 1, 1), date(2017, 1, 2)} <= collect_holiday_dates(
        spark, "US", 2017, 2017
    )


@pytest.mark.parametrize(
    ("year", "days"),
    [(2015, [25, 26, 28]), (2016, [25, 26, 27]), (2021, [25, 26, 27, 28])],
)
def test_christmas_and_boxing_day_have_distinct_observed_dates(spark, year, days):
    assert (
        sorted(
            day.day
            for day in collect_holiday_dates(spark, "UK", year, year)
            if day.month == 12
        )
        == days
    )
