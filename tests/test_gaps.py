import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlab.domain import Period
from meterlab.operators.features import repair_buildings
from meterlab.operators.gaps import copy_from_donor, fill_gaps
from meterlab.operators.spline import spline_fill
from meterlab.operators.weather import repair_weather
from meterlab.sources.schemas import INPUT_SCHEMAS
from tests import helpers
from tests.helpers import hour, collect_tuples


def reference_spline(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> np.ndarray:
    """Evaluate a not-a-knot cubic spline at `x_new` by solving directly for each segment's four coefficients."""
    num_segments = len(x) - 1

    def build_basis_row(segment: int, t: float, order: int) -> np.ndarray:
        row = np.zeros((num_segments, 4))
        row[segment] = [
            np.polynomial.Polynomial.basis(power).deriv(order)(t - x[segment])
            for power in range(4)
        ]
        return row.ravel()

    interpolation_eqs = [
        (build_basis_row(i, x[end], 0), y[end])
        for i in range(num_segments)
        for end in (i, i + 1)
    ]
    knot_orders = [
        (knot, order) for knot in range(1, num_segments) for order in (1, 2)
    ] + [(1, 3), (num_segments - 1, 3)]
    continuity_eqs = [
        (
            build_basis_row(knot - 1, x[knot], order)
            - build_basis_row(knot, x[knot], order),
            0,
        )
        for knot, order in knot_orders
    ]
    coefficients = np.linalg.solve(
        *map(np.array, zip(*interpolation_eqs, *continuity_eqs))
    )
    return np.array(
        [
            build_basis_row(np.searchsorted(x[1:-1], t), t, 0) @ coefficients
            for t in np.clip(x_new, x[0], x[-1])
        ]
    )


@settings(deadline=None, derandomize=True, max_examples=60)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 39), st.floats(-50, 50), max_size=12),
        min_size=1,
        max_size=3,
    )
)
def test_batched_spline_fill_matches_reference_for_each_series(batch):
    times = np.arange(40.0)
    values = np.array(
        [[observed.get(t, np.nan) for t in range(40)] for observed in batch]
    )
    filled_batch = spline_fill(
        np.arange(len(batch)).repeat(40), np.tile(times, len(batch)), values.ravel()
    )
    for observed, series, filled in zip(batch, values, filled_batch.reshape(-1, 40)):
        x = sorted(observed)
        if len(x) >= 4:
            expected = reference_spline(times[x], series[x], times)
        else:
            expected = np.interp(times, x, series[x]) if x else series
        assert (filled[x] == series[x]).all()
        np.testing.assert_allclose(filled, expected, atol=1e-7)


@pytest.mark.filterwarnings("ignore:invalid value")
def test_infinite_value_does_not_propagate_to_next_series():
    values = np.array([0, 1, np.inf, np.nan, 4, 5, 0, 1, 8, np.nan, 64, 125])
    assert spline_fill(np.arange(2).repeat(6), np.arange(12.0), values)[
        9
    ] == pytest.approx(27)


def run_fill_gaps(table, method: str, series: dict[int, list]) -> dict[int, list]:
    rows = [
        (key, hour(t), x)
        for key, values in series.items()
        for t, x in enumerate(values)
    ]
    filled = collect_tuples(
        fill_gaps(
            table("key int, ts timestamp_ntz, x double", rows[::-1]),
            ["key"],
            {"x": method},
        )
    )
    return {key: [x for row_key, _, x in filled if row_key == key] for key in series}


SERIES_WITH_GAPS = {
    1: [None, 1.0, None, None, 7.0, None],
    2: [None, None],
    3: [None, 5.0, None],
    4: [2.0],
    5: [None],
}
EXPECTED_EDGE_FILLS = {2: [None, None], 3: [5, 5, 5], 4: [2], 5: [None]}


def test_carry_forward_fills_before_backfilling(table):
    assert run_fill_gaps(table, "carry", SERIES_WITH_GAPS) == {
        1: [1, 1, 1, 1, 7, 7],
        **EXPECTED_EDGE_FILLS,
    }


@pytest.mark.parametrize("method", ["linear", "cubic"])
def test_series_with_few_points_use_linear_interpolation(table, method):
    assert run_fill_gaps(table, method, SERIES_WITH_GAPS) == {
        1: [1, 1, 3, 5, 7, 7],
        **EXPECTED_EDGE_FILLS,
    }


def test_cubic_fill_recovers_polynomial_without_extrapolating(table):
    complete = [float(t**3 - 9 * t**2 + 4) for t in range(12)]
    with_gaps = [x if t in (1, 2, 6, 7, 10) else None for t, x in enumerate(complete)]
    assert run_fill_gaps(table, "cubic", {1: with_gaps})[1] == pytest.approx(
        [complete[1], *complete[1:11], complete[10]]
    )


def test_cubic_fill_handles_series_spanning_arrow_batches(spark, table):
    complete = {key: [float(key * t**3) for t in range(11)] for key in range(1, 6)}
    with_gaps = {
        key: [x if t % 5 in (0, 2) else None for t, x in enumerate(values)]
        for key, values in complete.items()
    }
    with helpers.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert run_fill_gaps(table, "cubic", with_gaps) == {
            key: pytest.approx(values) for key, values in complete.items()
        }


def test_linear_fill_interpolates_by_timestamp_not_row_number(table):
    df = table(
        "key int, ts timestamp_ntz, x double",
        [(1, hour(0), 0.0), (1, hour(1), None), (1, hour(10), 10.0)],
    )
    assert collect_tuples(fill_gaps(df, ["key"], {"x": "linear"}), "x") == [
        (0,),
        (1,),
        (10,),
    ]


def test_fill_gaps_rejects_unknown_method(table):
    with pytest.raises(ValueError, match="quadratic"):
        run_fill_gaps(table, "quadratic", SERIES_WITH_GAPS)


def test_copy_from_donor_overwrites_values_and_is_not_transitive(table):
    rows = [
        (1, 2, 0, 10.0),
        (1, 2, 1, 11.0),
        (2, 3, 0, 20.0),
        (2, 3, 1, None),
        (3, None, 1, 31.0),
        (4, 9, 0, None),
    ]
    copied = copy_from_donor(
        table("site int, donor int, at int, x double", rows),
        "x",
        "site",
        "donor",
        ["at"],
    )
    assert collect_tuples(copied, "site", "at", "x", "from_donor") == [
        (1, 0, 20.0, True),
        (1, 1, 11.0, False),
        (2, 0, 20.0, False),
        (2, 1, 31.0, True),
        (3, 1, 31.0, False),
        (4, 0, None, False),
    ]


def test_repair_weather_converts_to_local_time_then_fills_then_copies_from_donor(table):
    sites = table(
        INPUT_SCHEMAS["sites"],
        [(1, 0, "US", -5, False, None), (2, 0, "UK", 0, False, 1)],
    )
    rows = [
        (1, hour(5), 1000.0, 2.0),
        (1, hour(7), 1010.0, 6.0),
        (2, hour(1), 900.0, None),
        (9, hour(0), 1.0, 1.0),
    ]
    weather = table(
        "site_id bigint, ts timestamp_ntz, sea_level_pressure double, cloud_coverage double",
        rows,
    )
    methods = {"sea_level_pressure": "linear", "cloud_coverage": "carry"}
    assert collect_tuples(
        repair_weather(weather, sites, Period(hour(0), hour(2)), methods)
    ) == [
        (1, hour(0), 1000, 2),
        (1, hour(1), 1005, 2),
        (1, hour(2), 1010, 6),
        (2, hour(0), 1000, None),
        (2, hour(1), 1005, None),
        (2, hour(2), 1010, None),
    ]


def test_median_imputation_uses_values_from_previous_pass(table):
    buildings = [
        (1, "Shop", 1950.0),
        (1, "Shop", 1951.0),
        (1, "Depot", None),
        (2, "Depot", None),
        (2, "Clinic", None),
        (3, "shop", None),
        (4, "Depot", 1961.5),
    ]
    rows = [
        (building_id, site, use, 100, year, None)
        for building_id, (site, use, year) in enumerate(buildings)
    ]
    repaired = repair_buildings(table(INPUT_SCHEMAS["buildings"], rows))
    assert collect_tuples(repaired, "building_id", "year_built", "missing_year") == [
        (0, 1950, 0),
        (1, 1951, 0),
        (2, 1950, 1),
        (3, 1956, 1),
        (4, 1956, 1),
        (5, None, 1),
        (6, 1961, 0),
    ]
