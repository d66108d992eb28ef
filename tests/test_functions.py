from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

from meterlab.domain import Period
from meterlab.functions import clock, meters, numeric, text, weather
from tests.helpers import NAN, hour


@pytest.fixture
def evaluate(table):
    """Return a function that evaluates a column expression on rows, treating scalars as single-column rows."""

    def evaluate(expression, schema, rows):
        records = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [row[0] for row in table(schema, records).select(expression).collect()]

    return evaluate


def test_period_hours_include_both_bounds_and_leap_day():
    assert Period(datetime(2016, 1, 1), datetime(2016, 12, 31, 23)).hours == 8784


@pytest.mark.parametrize("bounds", [(hour(1), hour(0)), (hour(0.5), hour(2))])
def test_period_rejects_reversed_or_fractional_hour_bounds(bounds):
    with pytest.raises(ValueError):
        Period(*bounds)


def test_add_hours_ignores_daylight_saving(evaluate):
    rows = [
        (datetime(2017, 1, 1), -5),
        (datetime(2017, 1, 2, 23), -5),
        (datetime(2017, 3, 12, 7, 30), -5),
    ]
    assert evaluate(
        clock.add_hours(F.col("ts"), F.col("hours")),
        "ts timestamp_ntz, hours int",
        rows,
    ) == [
        datetime(2016, 12, 31, 19),
        datetime(2017, 1, 2, 18),
        datetime(2017, 3, 12, 2, 30),
    ]


def test_is_whole_hour_uses_microsecond_precision(evaluate):
    times = [
        datetime(2017, 3, 12, 2),
        datetime(1960, 1, 1, 5),
        datetime(2016, 1, 1, 0, 0, 0, 1),
        hour(0.5),
        None,
    ]
    assert evaluate(clock.is_whole_hour(F.col("ts")), "ts timestamp_ntz", times) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_from_epoch_millis_applies_no_timezone_offset(evaluate):
    assert evaluate(
        clock.from_epoch_millis(F.col("ms")),
        "ms bigint",
        [1489285800001, -1, 2**63 - 1],
    ) == [
        datetime(2017, 3, 12, 2, 30, 0, 1000),
        datetime(1969, 12, 31, 23, 59, 59, 999000),
        None,
    ]


def test_weeks_start_on_monday(evaluate):
    parts = F.array(
        *clock.time_parts(
            F.col("ts"), "dayofyear", "dayofweek", "hour", "is_weekend"
        ).values()
    )
    times = [datetime(2017, 1, 1, 23), datetime(2017, 1, 2), datetime(2016, 12, 31, 5)]
    assert evaluate(parts, "ts timestamp_ntz", times) == [
        [1, 6, 23, 1],
        [2, 0, 0, 0],
        [366, 5, 5, 1],
    ]


def test_percentages_round_half_to_even_exactly(evaluate):
    rows = [
        (part, total)
        for total in (7, 800, 20_000)
        for part in range(0, min(total, 400) + 1)
    ]
    expected = [
        float((Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for part, total in rows
    ]
    percent = numeric.percent(F.col("part"), F.col("total"))
    assert evaluate(percent, "part bigint, total bigint", [*rows, (0, 0)]) == [
        *expected,
        None,
    ]


def test_floor_at_zero_preserves_nulls(evaluate):
    assert evaluate(
        numeric.floor_at_zero(F.col("x")), "x double", [-2.0, 3.0, None]
    ) == [0.0, 3.0, None]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(
        numeric.finite_or_null(F.col("x")), "x double", [1.0, NAN, float("-inf")]
    ) == [1.0, None, None]


def test_converts_units_only_for_electricity_and_chilled_water_at_kbtu_sites(evaluate):
    schema = "meter int, reports_kbtu boolean"
    rows = [(0, True), (1, True), (2, True), (0, False), (0, None)]
    assert evaluate(
        meters.to_common_units(F.lit(100.0)), schema, rows
    ) == pytest.approx([29.31, 8.33, 100, 100, 100])
    assert evaluate(meters.to_site_units(F.lit(100.0)), schema, rows) == pytest.approx(
        [341.18, 1200, 100, 100, 100]
    )


def test_convert_units_rejects_unsupported_conversion(spark):
    with pytest.raises(ValueError, match="kwh"):
        meters.convert_units(F.lit(1.0), "kwh", "ton")


def test_relative_humidity(evaluate):
    humidity = F.round(weather.relative_humidity(F.col("air"), F.col("dew")), 2)
    rows = [
        (20.0, 10.0),
        (25.0, 25.0),
        (-5.0, -10.0),
        (10.0, 12.0),
        (-237.3, 0.0),
        (-237.2, 0.0),
        (None, 1.0),
    ]
    assert evaluate(humidity, "air double, dew double", rows) == [
        52.52,
        100.0,
        67.84,
        114.22,
        None,
        None,
        None,
    ]


def test_wind_components_distinguish_calm_from_north_wind(evaluate):
    components = F.array(
        *(
            F.round(component, 2)
            for component in weather.wind_components(F.col("degrees"))
        )
    )
    assert evaluate(components, "degrees double", [0.0, 360.0, 80.0, 300.0, None]) == [
        [0, 0],
        [1, 0],
        [0.17, 0.98],
        [0.5, -0.87],
        [None, None],
    ]


def test_split_csv_line_handles_quoted_and_empty_fields(evaluate):
    cases = {
        "a,,c,": ["a", "", "c", ""],
        '"a,b"," say ""hi"" ",""': ["a,b", ' say "hi" ', ""],
        ' "padded" ,5" pipe': ["padded", '5" pipe'],
        '"""",': ['"', ""],
        '"' + 'long ""text"", ' * 20_000 + '"': ['long "text", ' * 20_000],
        'a,"open': None,
        'a,"open""': None,
    }
    assert evaluate(
        text.split_csv_line(F.col("line")), "line string", list(cases)
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            {"+7": 7, "-007": -7},
            ["1.0", "1e3", "2147483648", "1\n", "٣"],
        ),
        (
            DoubleType(),
            {"1.": 1.0, "-.5": -0.5, "1.53e+01": 15.3},
            ["1d", "inf", "nan", "0x1p3", "1e999", ".", "1,5"],
        ),
        (
            TimestampNTZType(),
            {"2016-03-13 02:00:00": datetime(2016, 3, 13, 2)},
            [
                "2016-02-30 00:00:00",
                "2016-03-01 24:00:00",
                "2016-3-1 00:00:00",
                "2016-03-01",
                "2016-03-01T00:00:00",
            ],
        ),
    ],
)
def test_text_is_parsed_strictly(evaluate, data_type, good, bad):
    parsed = evaluate(
        text.parse_text(F.col("field"), data_type), "field string", [*good, *bad]
    )
    assert parsed == [*good.values(), *[None] * len(bad)]
