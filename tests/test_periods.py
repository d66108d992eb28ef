"""Tests that jobs infer their date range from the data when no period is configured. All inputs are synthetic."""

from datetime import datetime

import pytest

from meterlab.__main__ import main
from meterlab.plans.features import public_holiday_flags
from tests.helpers import hour, collect_tuples, write_inputs

MARCH = datetime(2016, 3, 10)


@pytest.fixture(autouse=True)
def no_configured_periods(monkeypatch):
    monkeypatch.delenv("METERLAB_HISTORY")
    monkeypatch.delenv("METERLAB_FORECAST")


@pytest.mark.parametrize(
    "country, days",
    [
        ("US", {(2021, 12, 30): 0, (2021, 12, 31): 1}),
        (
            "IE",
            {
                (2022, 2, 7): 0,
                (2024, 2, 1): 0,
                (2024, 2, 5): 1,
                (2030, 2, 1): 1,
                (2030, 2, 4): 0,
            },
        ),
    ],
)
def test_holidays_are_flagged_up_to_the_last_reading(spark, tmp_path, country, days):
    readings = [
        (row_id, 1, 10, 0, datetime(*day), 1.0) for row_id, day in enumerate(days)
    ]
    input_dir = write_inputs(
        tmp_path, sites=[(1, 0, country, 0, False, None)], meter_readings=readings
    )
    assert collect_tuples(public_holiday_flags(spark, input_dir)) == list(
        enumerate(days.values())
    )
