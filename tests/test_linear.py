import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from meterlab.models.linear import RegressionProblem
from meterlab.operators.moments import Moments
from meterlab.operators.screening import (
    correlate_selected_pairs,
    correlate_pairs,
    screen_duplicates,
    screen_variances,
)
from tests import helpers
from tests.helpers import assert_is_lasso_optimum, collect_tuples


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["flat"] = 0.1
    pdf["flat_beside_a"] = np.where(pdf.a.isna(), rng.normal(size=600) * 1e9, 0.7)
    expected = pdf.corr()
    pdf["b"] += 1e7
    with helpers.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result = correlate_pairs(
            spark.createDataFrame(pdf).repartition(5), list(pdf)
        ).collect()
    assert len(result) == 15
    for a, b, row_count, correlation in result:
        assert row_count == len(pdf[[a, b]].dropna())
        is_undefined = "flat" in (a, b) or (a, b) == ("a", "flat_beside_a")
        assert correlation == (
            None if is_undefined else pytest.approx(expected.loc[a, b], abs=1e-8)
        )


def test_duplicate_columns_require_matching_nulls_and_types(table):
    df = table(
        "a double, b double, c int, d double",
        [(1.0, 1.0 + 1e-12, 1, 1.0), (None, None, None, 2.0)],
    )
    assert collect_tuples(screen_duplicates(df, list("abcd")))[:3] == [
        ("a", "b", 0, True),
        ("a", "c", 0, False),
        ("a", "d", 1, False),
    ]


def test_variance_requires_two_non_null_values(table):
    df = table(
        "flat double, lone double, quiet double",
        [(0.1, 1.0, 0.0), (0.1, None, 0.125), (0.1, None, None)],
    )
    assert collect_tuples(screen_variances(df, df.columns)) == [
        ("flat", 3, 0, True, True),
        ("lone", 1, None, False, False),
        ("quiet", 2, 0.0078125, False, True),
    ]


@settings(deadline=None, derandomize=True, max_examples=80)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1e-6, 1e-4, 1e-2, 1.0]),
    st.sampled_from([0.0, 1e-3, 1.0]),
)
def test_lasso_is_optimal_with_collinear_and_constant_features(
    seed, penalty, noise_scale
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(200, 6))
    x[:, 4] = x[:, 0] + noise_scale * x[:, 4]
    x[:, 5] = 3.0
    y = x @ rng.normal(size=6) + rng.normal(size=200)
    problem = RegressionProblem.from_moments(
        list("abcdef"), Moments.of(np.column_stack([x, y]).T)
    )
    model = problem.lasso(penalty)
    weights = np.array(list(model.weights.values()))
    assert_is_lasso_optimum(x, y, weights, penalty)
    assert weights[5] == 0
    assert problem.rmse(model) == pytest.approx(
        np.sqrt(np.mean((model.intercept + x @ weights - y) ** 2))
    )


def test_lasso_matches_mllib(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(2, [1, 3, 0.5], size=(500, 3)), columns=list("abc"))
    pdf["y"] = 4 + 2 * pdf.a - pdf.b + rng.normal(size=500)
    df = spark.createDataFrame(pdf)
    model = RegressionProblem.measure(df, list("abc"), "y").lasso(0.1)
    estimator = LinearRegression(
        labelCol="y",
        regParam=0.1,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-12,
    )
    mllib_model = estimator.fit(
        VectorAssembler(inputCols=list("abc"), outputCol="features").transform(df)
    )
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )
    assert model.weights["c"] == 0


def test_linear_model_rejects_missing_values(table):
    with pytest.raises(ValueError, match="missing"):
        RegressionProblem.measure(
            table("x double, y double", [(1.0, 1.0), (None, 2.0)]), ["x"], "y"
        )


def test_correlating_many_features_with_target_uses_whole_stage_codegen(spark):
    pdf = (
        pd.DataFrame(np.random.default_rng(5).normal(size=(50, 17)))
        .add_prefix("x")
        .mask(lambda x: x > 1.5)
    )
    *features, target = pdf.columns
    result = correlate_selected_pairs(
        spark.createDataFrame(pa.table(pdf)), [(name, target) for name in features]
    )
    correlations = dict(result.select("column_a", "correlation").collect())
    assert correlations == pytest.approx(pdf[features].corrwith(pdf[target]).to_dict())
    plan = helpers.executed_plan(result)
    assert plan.count(") HashAggregate") == plan.count("HashAggregate") > 0
