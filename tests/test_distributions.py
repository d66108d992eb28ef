import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlab.operators import distributions
from meterlab.operators.readings import find_outlier_fence, filter_within_fence
from tests.helpers import expected, collect_tuples

RNG = np.random.default_rng(7)
SAMPLES = {
    "single": np.array([3.0]),
    "pair": np.array([-1.0, 2.0]),
    "long_tail": RNG.lognormal(3, 4, 3001),
    "mostly_zero": np.concatenate([np.zeros(2000), RNG.normal(size=1000)]),
    "adjacent_doubles": 1000 + np.spacing(1000.0) * RNG.integers(0, 5000, 2000),
    "every_magnitude": RNG.choice([-1, 1], 1000) * 10.0 ** RNG.uniform(-300, 300, 1000),
}


@pytest.fixture
def counts(table):
    def build_value_counts(samples):
        rows = [(name, value) for name, values in samples.items() for value in values]
        return distributions.count_values(
            table("name string, x double", rows), "x", ["name"]
        )

    return build_value_counts


def test_exact_quantiles_match_numpy_on_edge_case_distributions(counts):
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    result = distributions.exact_quantiles(counts(SAMPLES), probabilities, by="name")
    for name, values in SAMPLES.items():
        assert result[name].count == len(values)
        np.testing.assert_array_max_ulp(
            np.array(result[name].values), np.quantile(values, probabilities), 4
        )


def test_exact_quantiles_handle_infinite_values(counts):
    result = distributions.exact_quantiles(
        counts({"x": [-math.inf, 1.0, 2.0, 3.0, math.inf]}), [0.25, 0.5], by="name"
    )
    assert result["x"].values == [1, 2]


def test_group_medians_are_weighted_by_value_counts(counts):
    samples = {
        "even": [1.0, 1.0, 2.0, 9.0],
        "odd": [1.0, 5.0, 5.0],
        "one": [4.0, None],
        "none": [None],
    }
    assert collect_tuples(distributions.group_medians(counts(samples), ["name"])) == [
        ("even", 1.5),
        ("odd", 5),
        ("one", 4),
    ]


def test_weighted_moments_are_numerically_stable_for_large_values(counts):
    samples = {"far": [1e9 + 1, 1e9 + 1, 1e9 + 4], "flat": [0.1] * 3}
    moments = distributions.weighted_moments(counts(samples), ["name"])
    assert collect_tuples(moments, "name", "mean", "squares") == [
        ("far", 1e9 + 2, 6),
        ("flat", 0.1, 0),
    ]


def test_histograms_include_upper_edge_and_widen_constant_range(counts):
    samples = {"constant": [7.0, 7.0], "spread": [0.0, 1.0, 4.0, 4.0]}
    assert collect_tuples(
        distributions.histograms(counts(samples), ["name"], F.lit(4))
    ) == [
        ("constant", 0, 6.5, 6.75, 0),
        ("constant", 1, 6.75, 7, 0),
        ("constant", 2, 7, 7.25, 2),
        ("constant", 3, 7.25, 7.5, 0),
        ("spread", 0, 0, 1, 1),
        ("spread", 1, 1, 2, 1),
        ("spread", 2, 2, 3, 0),
        ("spread", 3, 3, 4, 2),
    ]


def test_outlier_fence_is_inclusive(table):
    readings = table(
        "meter_reading double",
        [(x,) for x in (-99.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 6.0, 6.5, None)],
    )
    fence = find_outlier_fence(readings, multiplier=1.5)
    assert fence == (6.0, 9, 1)
    assert filter_within_fence(readings, fence).count() == 8


def assert_near_quantile(
    estimate: float, values: np.ndarray, probability: float, relative_error: float
) -> None:
    min_rank = max(math.floor((probability - relative_error) * len(values)), 1)
    max_rank = min(
        math.ceil((probability + relative_error) * len(values)) + 1, len(values)
    )
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
