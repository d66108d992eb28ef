import math
import re
from datetime import date, datetime

import numpy as np
import pytest

from meterlab.domain import MODELS
from meterlab.plans import scoring
from tests.fixtures import BUILDINGS, BUNDLES, SITES
from tests.helpers import (
    executed_plan,
    expected,
    hour,
    settings,
    collect_tuples,
    write_inputs,
)

NEW_YEAR = datetime(2017, 1, 1)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    scoring_keys = [
        (10, 0, 12),
        (10, 0, 13),
        (10, 1, 12),
        (20, 0, 37),
        (20, 2, 12),
        (99, 0, 12),
        (20, 0, 12.5),
    ]
    return write_inputs(
        tmp_path / "input",
        sites=SITES,
        buildings=BUILDINGS,
        model_bundles=BUNDLES,
        holiday_calendar=[
            ("US", date(2017, 1, 1), "New Year"),
            ("US", date(2017, 1, 1), "Founders' Day"),
        ],
        weather_forecast=[
            (site, hour(8, NEW_YEAR), 5.0, None, 1.0, None, 1000.0, 90.0, 2.0)
            for site in (1, 2)
        ],
        scoring_rows=[
            (i, building, meter, hour(t, NEW_YEAR))
            for i, (building, meter, t) in enumerate(scoring_keys)
        ],
    )


def test_bulk_scoring_matches_hand_calculated_predictions(spark, folder):
    predictions = collect_tuples(scoring.bulk_scoring(spark, folder), "row_id", *MODELS)
    kbtu_per_kwh, kbtu_per_ton = 3.4118, 12
    assert predictions[0] == pytest.approx(
        (0, math.expm1(1.5) * kbtu_per_kwh, math.expm1(1) * kbtu_per_kwh, 0)
    )
    assert predictions[1] == pytest.approx(
        (1, math.expm1(1.5) * kbtu_per_kwh, math.expm1(2) * kbtu_per_kwh, 0)
    )
    assert predictions[2] == pytest.approx(
        (2, math.expm1(1.5) * kbtu_per_ton, math.expm1(2) * kbtu_per_ton, 0)
    )
    assert predictions[3] == pytest.approx((3, math.expm1(1), math.expm1(2), 0))
    assert predictions[4:] == [(row_id, None, None, None) for row_id in (4, 5, 6)]


def test_area_scaling_weights_scored_rows_equally_within_meter_type(spark, folder):
    low, high = math.expm1(1), math.expm1(2)
    expected_rows = [
        (0, 0, 1000, low, low * 0.75),
        (1, 0, 1000, high, high * 0.75),
        (2, 1, 1000, high, high),
    ]
    np.testing.assert_allclose(
        collect_tuples(scoring.area_scaled_predictions(spark, folder)),
        [*expected_rows, (3, 0, 2000, high, high * 1.5)],
    )


@pytest.fixture
def history(tmp_path) -> str:
    """Write historical inputs with one correction to the noon reading and a later outage (zero reading)."""
    readings = [
        (12, math.expm1(4)),
        (12, math.expm1(3)),
        (13, math.expm1(2)),
        (14, 0.0),
    ]
    return write_inputs(
        tmp_path / "history",
        sites=SITES,
        buildings=BUILDINGS,
        model_bundles=BUNDLES,
        weather_history=[
            (site, hour(8), 5.0, None, 1.0, None, 1000.0, 90.0, 2.0) for site in (1, 2)
        ],
        meter_readings=[
            (row_id, 2, 20, 0, hour(t), value)
            for row_id, (t, value) in enumerate(readings)
        ],
    )


def test_released_model_error_uses_log_scale_and_clips_boosted_predictions_at_zero(
    spark, history
):
    squared_errors = dict.fromkeys(MODELS, 0.0)
    for row in scoring.released_model_error(spark, history).collect():
        squared_errors[row.model] += row.row_count * row.rmse**2
    assert squared_errors == pytest.approx(
        {"lasso": 9 + 4 + 1, "boost_a": 9 + 4 + 0, "boost_b": 16 + 9 + 4}
    )


def test_baseline_savings_deduplicates_to_latest_reading_and_excludes_outages(
    spark, history
):
    [(*key, actual, baseline, savings)] = collect_tuples(
        scoring.baseline_savings(spark, history)
    )
    assert key == [20, 0, date(2016, 1, 31), 2]
    low, mid, high = np.expm1([1, 2, 3])
    assert (actual, baseline, savings) == pytest.approx(
        (high + mid, low + mid, low - high)
    )
