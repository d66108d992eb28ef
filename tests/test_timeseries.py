import random
from datetime import date
from itertools import chain, groupby

import pytest
from pyspark.sql import functions as F

from meterlab.domain import Period
from meterlab.operators import timeseries
from tests.helpers import hour, collect_tuples


@pytest.fixture
def series(table):
    return lambda *rows: table(
        "key int, ts timestamp_ntz, x double", [(key, hour(h), x) for key, h, x in rows]
    )


def test_hourly_grid_averages_duplicates_and_ignores_off_grid_timestamps(series):
    df = series(
        (1, 1, 2.0), (1, 1, 4.0), (1, 1, None), (1, 2.5, 9.0), (1, 4, 9.0), (2, -1, 9.0)
    )
    hourly_df = timeseries.hourly_means(df, ["key"], ["x"])
    assert collect_tuples(
        timeseries.hourly_grid(hourly_df, ["key"], Period(hour(0), hour(3)))
    ) == [
        (1, hour(0), 0, None),
        (1, hour(1), 3, 3.0),
        (1, hour(2), 0, None),
        (1, hour(3), 0, None),
        *((2, hour(h), 0, None) for h in range(4)),
    ]


def test_hourly_grid_begins_at_period_start(series):
    hourly_df = timeseries.hourly_means(series((1, 2, 5.0)), ["key"], ["x"])
    grid_df = timeseries.hourly_grid(hourly_df, ["key"], Period(hour(0), hour(2)))
    assert collect_tuples(grid_df, "ts", "x") == [
        (hour(0), None),
        (hour(1), None),
        (hour(2), 5.0),
    ]


@pytest.mark.parametrize("times", [[0.5], [7, 9], [-9, -7], [-7, 0.5, 7]])
def test_hourly_grid_includes_series_with_only_off_grid_timestamps(series, times):
    hourly_df = timeseries.hourly_means(
        series(*((1, h, 5.0) for h in times)), ["key"], ["x"]
    )
    grid_df = timeseries.hourly_grid(hourly_df, ["key"], Period(hour(0), hour(1)))
    assert collect_tuples(grid_df) == [(1, hour(0), 0, None), (1, hour(1), 0, None)]


def test_daily_means_keep_empty_days(series):
    df = series((1, 0, 1.0), (1, 23.5, 3.0), (1, 50, None), (2, 30, 7.0))
    assert collect_tuples(
        timeseries.resample_means(df, ["key"], ["x"], {"n": F.count("x")})
    ) == [
        (1, date(2016, 1, 1), 2, 2.0),
        (1, date(2016, 1, 2), 0, None),
        (1, date(2016, 1, 3), 0, None),
        (2, date(2016, 1, 2), 1, 7.0),
    ]


@pytest.mark.parametrize(
    ("unit", "last_day", "starts"),
    [
        ("week", 10, [date(2015, 12, 28), date(2016, 1, 4), date(2016, 1, 11)]),
        ("month", 100, [date(2016, month, 1) for month in (1, 2, 3, 4)]),
    ],
)
def test_resampling_labels_weeks_and_months_by_start_date(
    series, unit, last_day, starts
):
    means_df = timeseries.resample_means(
        series((1, 30, 1.0), (1, 24 * last_day, 3.0)), ["key"], ["x"], {}, unit
    )
    assert collect_tuples(means_df, unit, "x") == list(
        zip(starts, [1.0, *[None] * (len(starts) - 2), 3.0])
    )


def test_count_present_hours_counts_distinct_hours(series):
    df = series(
        *((1, h, None) for h in [*range(200), *range(60, 70)]),
        (2, 63, 1.0),
        (2, 0.5, 1.0),
        (3, 500, 1.0)
    )
    assert collect_tuples(
        timeseries.count_present_hours(df, ["key"], Period(hour(0), hour(149)))
    ) == [(1, 150), (2, 1), (3, 0)]


def test_hourly_signs_use_max_value_per_hour(series):
    df = series(
        (1, 0, 0.0),
        (1, 0, 2.0),
        (1, 1, -1.0),
        (1, 1, 0.0),
        (1, 2, -1.0),
        (1, 3, None),
        (1, 23, 1.0),
    )
    signs_df = timeseries.hourly_signs(df, ["key"], "x")
    assert collect_tuples(signs_df, "states") == [("+0-" + "." * 20 + "+",)]


def test_gap_ends_run_of_zeros(series):
    values = {
        0: 0.0,
        1: 0.0,
        2: 0.0,
        3: None,
        5: 0.0,
        6: 4.0,
        7: -1.0,
        7.5: 0.0,
        9: 0.0,
    }
    df = series(*((1, h, x) for h, x in values.items()), (1, 6, 0.0), (2, 10, 0.0))
    assert collect_tuples(timeseries.find_idle_runs(df, ["key"], "x")) == [
        (1, hour(0), hour(2), "zero", 3),
        (1, hour(3), hour(4), "absent", 2),
        (1, hour(5), hour(5), "zero", 1),
        (1, hour(8), hour(8), "absent", 1),
        (1, hour(9), hour(9), "zero", 1),
        (2, hour(10), hour(10), "zero", 1),
    ]


def test_long_idle_runs_match_brute_force_scan(series):
    rng = random.Random(5)
    segments = [
        [rng.choice([0.0, None, 3.0])] * rng.choice([1, 2, 63, 64, 200])
        for _ in range(60)
    ]
    values = dict(enumerate([1.0, *chain(*segments), 0.0]))
    kinds = {0.0: "zero", None: "absent"}
    expected_runs = [
        (kind, list(hours))
        for kind, hours in groupby(values, lambda h: kinds.get(values[h]))
        if kind
    ]
    runs_df = timeseries.find_idle_runs(
        series(*((1, h, x) for h, x in values.items())), ["key"], "x"
    )
    assert collect_tuples(runs_df) == [
        (1, hour(hours[0]), hour(hours[-1]), kind, len(hours))
        for kind, hours in expected_runs
    ]


def test_overall_daily_profile_weights_weekdays_by_reading_count(series):
    df = series((1, 8, 1.0), (1, 8 + 168, 1.0), (1, 8 + 24, 4.0))
    profile_df = timeseries.weekly_profile(df, ["key"], "x")
    assert collect_tuples(profile_df) == [
        (1, -1, 8, 3, 2.0),
        (1, 4, 8, 2, 1.0),
        (1, 5, 8, 1, 4.0),
    ]
