import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from meterlab.models import selection, trees
from meterlab.models.trees import tree_importances
from meterlab.plans.selection import SHORTLISTED_FEATURES, TARGET, _tree_scorer
from tests.helpers import expected

METHOD_JOBS = {
    "target_corr": "target_correlations",
    "lasso_coef": "lasso_feature_selection",
    "lasso_coef_recursive": "lasso_recursive_elimination",
    "tree_importance": "tree_feature_selection",
    "tree_importance_recursive": "tree_recursive_elimination",
}


@pytest.fixture(scope="module")
def scaled(sample_data) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = (
        expected(sample_data, "screening_matrix")
        .to_pandas()
        .dropna(subset=list(SHORTLISTED_FEATURES))
    )
    features = pdf[list(SHORTLISTED_FEATURES)]
    return (features - features.mean()) / features.std(ddof=0).replace(
        0, 1
    ), pdf.meter_reading.to_numpy()


def test_elimination_breaks_ties_by_name_and_refits_only_when_needed():
    importances = {"f": 5.0, "e": 4.0, "d": 1.0, "c": 1.0, "b": 0.0, "a": 0.0}
    scorer_calls = []

    def scorer(features):
        scorer_calls.append(features)
        return {name: importances[name] for name in features}

    results = selection.select_by_recursive_elimination(scorer, list(importances))
    assert {
        name: r.dropped_in_round for name, r in results.items() if not r.selected
    } == {"a": 1, "b": 2, "c": 3}
    assert scorer_calls == [tuple("fedcba"), tuple("fed")]


def test_tree_selects_nonlinear_feature_missed_by_correlation(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(3).uniform(-1, 1, (2000, 3)),
        columns=["line", "vee", "noise"],
    )
    pdf["flat"] = 1.0
    df = spark.createDataFrame(pdf.assign(y=-pdf.line + 2 * pdf.vee.abs()))
    tree_results = selection.select_by_importance(
        lambda features: tree_importances(df, features, "y", 5), list(pdf)
    )
    correlation_results = selection.select_by_correlation(df, list(pdf), "y")
    assert [name for name in pdf if tree_results[name].selected] == ["line", "vee"]
    assert [name for name in pdf if correlation_results[name].selected] == ["line"]
    assert (tree_results["flat"].score, correlation_results["flat"].score) == (0, None)


def test_tree_importances_match_mllib_without_checkpointing(spark, monkeypatch):
    pdf = pd.DataFrame(
        np.random.default_rng(4).uniform(-1, 1, (14_000, 16)),
        columns=SHORTLISTED_FEATURES,
    )
    pdf[TARGET] = (
        pdf.square_feet * pdf.hour.abs() + pdf.air_temperature**2 + pdf.sum(axis=1) / 10
    )
    df = spark.createDataFrame(pdf.assign(row_id=pdf.index))
    feature_subset = SHORTLISTED_FEATURES[2:]
    monkeypatch.setattr(trees, "MIN_ROWS_PER_TASK", 4_000)
    with trees.in_fitting_order(df, len(pdf)) as sorted_df:
        tree = DecisionTreeRegressor(
            featuresCol="_features", labelCol=TARGET, maxDepth=5, maxBins=64, seed=0
        )
        mllib_importances = tree.fit(
            trees.with_feature_vector(sorted_df, feature_subset)
        ).featureImportances.toArray()
    monkeypatch.setattr(
        trees, "checkpoint", lambda _: pytest.fail("the rows were copied")
    )
    with _tree_scorer(df.repartition(2), 5) as (scorer, row_count):
        assert row_count == len(pdf)
        assert scorer(feature_subset) == pytest.approx(
            dict(zip(feature_subset, mllib_importances)), abs=1e-9
        )
