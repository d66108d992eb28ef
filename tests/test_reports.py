"""Tests that compare reports on synthetic sites and buildings with hand-calculated values."""

from datetime import date

import pytest
from pytest import approx

from meterlab.domain import Period
from meterlab.plans import buildings, consumption, features, outliers, quality, weather
from meterlab.sources.inputs import Inputs
from tests.fixtures import BUILDINGS, SITES
from tests.helpers import NAN, hour, collect_tuples, write_inputs

DAY = date(2016, 1, 1)
BUILDING_ROWS = [
    (1, 1, "Shop", 100, 1990.0, 2.0),
    (2, 1, "Shop", 200, NAN, None),
    (3, 1, "shop", 600, 2000.0, None),
]
BUILDING_ROWS += [(4, 2, "Shop", 300, None, None)]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables, with the first `hours` of 2016 as the history period."""

    def run_report(job, hours: int = 24, **tables) -> list[tuple]:
        input_dir = write_inputs(
            tmp_path, **{"sites": SITES, "buildings": BUILDINGS, **tables}
        )
        return collect_tuples(
            job(spark, Inputs(spark, input_dir, Period(hour(0), hour(hours - 1))))
        )

    return run_report


def make_readings(*rows: tuple) -> list[tuple]:
    """Build meter reading rows from (site, building, meter, local hour, value) tuples."""
    return [(row_id, *row[:3], hour(row[3]), row[4]) for row_id, row in enumerate(rows)]


def make_weather_row(
    site: int,
    utc_hour: float,
    air_temp: float,
    dew_temp: float | None = None,
    pressure: float | None = None,
) -> tuple:
    return site, hour(utc_hour), air_temp, None, dew_temp, None, pressure, None, None


def test_daily_consumption_converts_units_and_joins_filled_weather_on_local_date(
    report,
):
    rows = make_readings(
        (1, 10, 0, 1, 100.0),
        (1, 10, 0, 1, 300.0),
        (1, 10, 0, 2, 0.0),
        (1, 10, 7, 2, 5.0),
        (9, 90, 0, 3, 8.0),
    )
    saturated_weather = [
        make_weather_row(1, 5, 0.0, 0.0),
        make_weather_row(1, 8, 6.0, 6.0),
    ]
    assert report(
        consumption.daily_site_consumption_weather,
        meter_readings=rows,
        weather_history=saturated_weather,
    ) == [
        (1, 0, DAY, 2, approx(58.62), approx((0 + 2 + 4 + 21 * 6) / 24), approx(100.0)),
        (9, 0, DAY, 1, 8.0, None, None),
    ]


def test_merge_joins_on_site_and_building_and_averages_duplicate_weather(report):
    rows = make_readings((1, 10, 0, 0, NAN), (2, 10, 0, 0.5, 1.0))
    history = [
        make_weather_row(1, 5, 1.0, NAN),
        make_weather_row(1, 5, 4.0, -1.0),
        make_weather_row(2, 0, 9.0),
    ]
    assert report(
        features.merge_readings_building_weather,
        meter_readings=rows,
        weather_history=history,
    ) == [
        (0, 1, 10, 0, hour(0), None, "Shop", 1000, 1990.0, 2.5, -1.0, None, None, None),
        (1, 2, 10, 0, hour(0.5), 1.0, *[None] * 8),
    ]


def test_donor_sites_are_ranked_within_area_across_blocks(report, monkeypatch):
    monkeypatch.setattr(weather, "_SITES_PER_BLOCK", 1)
    sites = [(site, int(site == 6), "US", 0, False, None) for site in range(1, 7)]
    history = [
        make_weather_row(1, 0, 9.0),
        make_weather_row(1, 0, 11.0),
        make_weather_row(1, 1, 20.0),
        make_weather_row(2, 1, 0.0),
    ]
    history += [
        make_weather_row(site, t, temp, None, 1e3)
        for site, t, temp in ((3, 0, 13.0), (3, 1, 19.0), (4, 0, 8.0), (5, 1, 21.0))
    ]
    history += [make_weather_row(6, 0, 10.0, None, 1e3)]
    assert report(weather.donor_site_ranking, sites=sites, weather_history=history) == [
        (1, 3, 2, 2.0, 2),
        (1, 4, 1, 2.0, 3),
        (1, 5, 1, 1.0, 1),
        (2, 3, 1, 19.0, 1),
        (2, 5, 1, 21.0, 2),
    ]


def test_series_completeness_counts_only_whole_hours_and_rounds_percentages_down(
    report,
):
    complete_series = [(1, 10, 0, 0, None), (1, 10, 0, 1, 0.0)]
    rows = make_readings(
        *complete_series,
        (1, 10, 1, 0, 1.0),
        (1, 10, 1, 0, 1.0),
        (2, 20, 0, 0, 1.0),
        (2, 20, 0, 1.5, 1.0),
    )
    assert report(quality.series_completeness, hours=2, meter_readings=rows) == [
        ("all", 3, 2, 66, 2, 2, 100),
        ("chilledwater", 1, 1, 100, 1, 1, 100),
        ("electricity", 2, 1, 50, 2, 1, 50),
    ]


def test_monthly_electricity_is_a_mean_of_means(report):
    rows = make_readings(
        (2, 20, 0, 0, 0.0),
        (2, 21, 0, 0, 4.0),
        (2, 20, 0, 1, 8.0),
        (2, 20, 1, 1, 9.0),
        (1, 10, 0, 800, 10.0),
    )
    assert report(consumption.monthly_electricity_by_site, meter_readings=rows) == [
        (1, date(2016, 2, 29), 1, approx(2.931)),
        (2, date(2016, 1, 31), 2, 5.0),
    ]


def test_local_temperature_profile_is_utc_profile_shifted_by_site_offset(report):
    history = [
        make_weather_row(1, 2, 1.0),
        make_weather_row(1, 26.5, 3.0),
        make_weather_row(1, 19, 7.0),
        make_weather_row(1, 20, NAN),
        make_weather_row(9, 0, 1.0),
    ]
    assert report(weather.hourly_temperature_by_site, weather_history=history) == [
        (1, "local", 14, 7.0, True),
        (1, "local", 21, 2.0, False),
        (1, "utc", 2, 2.0, False),
        (1, "utc", 19, 7.0, True),
    ]


def test_weather_profile_uses_arithmetic_mean_for_all_measures(report):
    history = [
        (9, hour(2), 1.0, 8.0, NAN, -1.0, 1000.0, 350.0, None),
        (9, hour(26.5), 4.0, None, 3.0, 2.0, 1010.0, 10.0, None),
    ]
    assert report(
        weather.hourly_weather_profile,
        weather_history=[*history, make_weather_row(1, 3, 5.0)],
    ) == [
        (1, 3, 1, 5.0, *[None] * 6),
        (9, 2, 2, 2.5, 8.0, 3.0, 0.5, 1005.0, 180.0, None),
    ]


def test_missing_weather_counts_absent_local_hours(report):
    history = [
        make_weather_row(1, 5, 1.0, 1.0),
        make_weather_row(1, 5, 1.0),
        make_weather_row(1, 6, 1.0, NAN),
        make_weather_row(1, 2, 1.0, 1.0),
    ]
    assert report(weather.weather_missing_by_site, hours=3, weather_history=history)[
        :3
    ] == [
        (1, "air_temperature", 1, 33.33),
        (1, "cloud_coverage", 3, 100.0),
        (1, "dew_temperature", 2, 66.67),
    ]


def test_weather_extract_local_time_range_is_inclusive(report):
    history = [make_weather_row(1, t, float(t)) for t in (4, 5, 748, 748.5)] + [
        make_weather_row(2, 9, 0.0)
    ]
    extract = report(weather.site_weather_extract, weather_history=history)
    assert [row[:2] for row in extract] == [(hour(0), 5.0), (hour(743), 748.0)]


def test_crosstab_is_zero_filled_and_case_sensitive(report):
    assert report(buildings.site_use_crosstab, buildings=BUILDING_ROWS) == [
        (1, "Shop", 2),
        (1, "shop", 1),
        (2, "Shop", 1),
        (2, "shop", 0),
    ]


def test_building_stock_profile_ignores_missing_values(report):
    assert report(buildings.building_stock_profile, buildings=BUILDING_ROWS) == [
        ("site", "1", 3, 300.0, 1995.0, 2.0, 1, 33.33),
        ("site", "2", 1, 300.0, None, None, 1, 100.0),
        ("use", "Shop", 3, 200.0, 1990.0, 2.0, 2, 66.67),
        ("use", "shop", 1, 600.0, 2000.0, None, 0, 0.0),
    ]


def test_meter_types_per_building_counts_distinct_known_types(report):
    series = [(10, 0), (10, 0), (10, 3), (20, 1), (20, 4), (99, 2), (98, -1)]
    rows = make_readings(*((1, building, meter, 0, None) for building, meter in series))
    assert report(buildings.meter_types_per_building, meter_readings=rows) == [
        (1, 2),
        (2, 1),
    ]


def test_extreme_meters_applies_threshold_after_unit_conversion(report):
    rows = make_readings(
        (1, 10, 0, 0, 3e6),
        (1, 10, 0, 5, 1e7),
        (9, 10, 0, 2, 2e6),
        (2, 20, 0, 0, 1e6),
        (2, 20, 0, 1, NAN),
    )
    assert report(outliers.extreme_meters, meter_readings=rows) == [
        (10, 0, 2, hour(2), hour(5), approx(2_931_000))
    ]
