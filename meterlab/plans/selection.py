"""Feature selection on the training split for electricity, the most common meter type.

Validation and test rows are excluded to avoid leakage that would bias later error estimates.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import ELECTRICITY
from meterlab.frames import settled, create_small_df
from meterlab.models import selection
from meterlab.models.encoder import Encoder, fit_label_codes
from meterlab.models.linear import RegressionProblem
from meterlab.models.trees import tree_scorer
from meterlab.operators.encoding import RARE_LABEL
from meterlab.operators.readings import assign_split
from meterlab.operators.screening import (
    correlate_pairs,
    screen_duplicates,
    screen_variances,
)
from meterlab.plans.preparation import TRAINING_FEATURES, build_training_table
from meterlab.session import run_concurrently
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.scratch import discarding_intermediates, materialize
from meterlab.storage.store import TableStore

__all__ = [
    "screening_matrix",
    "constant_features",
    "duplicate_features",
    "feature_correlations",
    "target_correlations",
    "lasso_feature_selection",
    "tree_feature_selection",
    "lasso_recursive_elimination",
    "tree_recursive_elimination",
    "feature_selection_vote",
]

CANDIDATE_FEATURES = ("site_id", "building_id", *TRAINING_FEATURES)

# Each of these is largely redundant with another candidate: site, air temperature, day of year or weekend flag.
REDUNDANT_FEATURES = ("building_id", "dew_temperature", "month", "dayofweek")
SHORTLISTED_FEATURES = tuple(
    name for name in CANDIDATE_FEATURES if name not in REDUNDANT_FEATURES
)

TARGET = "meter_reading"
HIGH_CORRELATION = 0.5
TREE_DEPTH = 6


def screening_matrix(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the electricity training rows with primary use and country target-encoded by mean reading.

    Rare primary uses are grouped first. The two encoders are written to ``frequent_uses`` and ``mean_codes``.
    """
    table = build_training_table(Inputs.of(spark, source))
    training = table.filter(
        (F.col("meter") == ELECTRICITY) & (assign_split() == "train")
    )
    features = materialize(
        training.select("row_id", "meter", TARGET, *CANDIDATE_FEATURES)
    )
    store = TableStore(spark, output_dir)
    encodings = store.write("mean_codes", fit_label_codes(features, TARGET))
    is_frequent_use = (F.col("feature") == "primary_use") & (
        F.col("label") != RARE_LABEL
    )
    store.write(
        "frequent_uses",
        encodings.filter(is_frequent_use).select(
            "meter", F.col("label").alias("primary_use")
        ),
    )
    return Encoder(encodings).encode(features).drop("meter")


@discarding_intermediates()
def constant_features(spark: SparkSession, source: Source) -> DataFrame:
    """Find constant and quasi-constant candidate features."""
    return settled(
        screen_variances(screening_matrix(spark, source), CANDIDATE_FEATURES)
    )


@discarding_intermediates()
def duplicate_features(spark: SparkSession, source: Source) -> DataFrame:
    """Find the pairs of candidate features that are equal on every row."""
    return screen_duplicates(screening_matrix(spark, source), CANDIDATE_FEATURES)


@discarding_intermediates()
def feature_correlations(
    spark: SparkSession, source: Source, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Compute pairwise correlations between candidate features and flag highly correlated pairs."""
    pairs = correlate_pairs(screening_matrix(spark, source), CANDIDATE_FEATURES)
    renamed = pairs.withColumnsRenamed(
        {"column_a": "feature_a", "column_b": "feature_b"}
    )
    return renamed.withColumn(
        "is_high", F.coalesce(F.abs("correlation") >= threshold, F.lit(False))
    )


@discarding_intermediates()
def target_correlations(
    spark: SparkSession, source: Source, threshold: float = selection.STRONG_CORRELATION
) -> DataFrame:
    """Rank the shortlisted features by correlation with the target and select the strongly correlated ones."""
    results = selection.select_by_correlation(
        screening_matrix(spark, source), SHORTLISTED_FEATURES, TARGET, threshold
    )
    ranked_features = sorted(
        results,
        key=lambda f: (results[f].score is None, -round(results[f].score or 0.0, 9), f),
    )
    rows = [
        (name, results[name].score, rank, results[name].selected)
        for rank, name in enumerate(ranked_features, 1)
    ]
    return create_small_df(
        spark,
        rows,
        "feature string, correlation double, correlation_rank int, selected boolean",
    )


@discarding_intermediates()
def lasso_feature_selection(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    penalty: float = selection.SELECTION_PENALTY,
) -> DataFrame:
    """Select the features retained by a strongly regularised lasso model of consumption."""
    store = TableStore(spark, output_dir)
    problem = _scaled_regression(screening_matrix(spark, source, store.root), store)
    table = _build_selection_table(
        spark, selection.select_by_lasso(problem, penalty), problem.row_count
    )
    return table.select(
        "feature", "fit_rows", F.col("score").alias("coefficient"), "selected"
    )


@discarding_intermediates()
def lasso_recursive_elimination(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    penalty: float = selection.SELECTION_PENALTY,
) -> DataFrame:
    """Halve the shortlist by recursive feature elimination with lasso, dropping the weakest feature each round."""
    store = TableStore(spark, output_dir)
    problem = _scaled_regression(screening_matrix(spark, source, store.root), store)
    results = selection.select_by_recursive_elimination(
        selection.lasso_scorer(problem, penalty), SHORTLISTED_FEATURES
    )
    return _build_selection_table(spark, results, problem.row_count).drop("score")


@discarding_intermediates()
def tree_feature_selection(
    spark: SparkSession, source: Source, max_depth: int = TREE_DEPTH
) -> DataFrame:
    """Select the features with above-average importance in a regression tree of consumption."""
    with _tree_scorer(screening_matrix(spark, source), max_depth) as (
        scorer,
        row_count,
    ):
        table = _build_selection_table(
            spark,
            selection.select_by_importance(scorer, SHORTLISTED_FEATURES),
            row_count,
        )
    return table.drop("dropped_in_round").withColumnRenamed("score", "importance")


@discarding_intermediates()
def tree_recursive_elimination(
    spark: SparkSession, source: Source, max_depth: int = TREE_DEPTH
) -> DataFrame:
    """Halve the shortlist by recursive feature elimination, dropping the tree's least important feature each round."""
    with _tree_scorer(screening_matrix(spark, source), max_depth) as (
        scorer,
        row_count,
    ):
        table = _build_selection_table(
            spark,
            selection.select_by_recursive_elimination(scorer, SHORTLISTED_FEATURES),
            row_count,
        )
    return table.withColumnRenamed("score", "importance")


@discarding_intermediates()
def feature_selection_vote(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    max_depth: int = TREE_DEPTH,
) -> DataFrame:
    """Run all five selection methods on the same feature matrix and count the votes for each feature.

    Each method's selections are written to ``selected_features``, alongside the encoders and the scaler.
    """
    store = TableStore(spark, output_dir)
    matrix = screening_matrix(spark, source, store.root)

    def run_tree_selection() -> tuple[dict, dict]:
        with _tree_scorer(matrix, max_depth) as (scorer, _):
            return selection.select_by_importance(
                scorer, SHORTLISTED_FEATURES
            ), selection.select_by_recursive_elimination(scorer, SHORTLISTED_FEATURES)

    (importance_results, tree_rfe_results), correlation_results, problem = (
        run_concurrently(
            spark,
            run_tree_selection,
            lambda: selection.select_by_correlation(
                matrix, SHORTLISTED_FEATURES, TARGET
            ),
            lambda: _scaled_regression(matrix, store),
        )
    )
    results = {
        "target_corr": correlation_results,
        "lasso_coef": selection.select_by_lasso(problem),
        "lasso_coef_recursive": selection.select_by_recursive_elimination(
            selection.lasso_scorer(problem), SHORTLISTED_FEATURES
        ),
        "tree_importance": importance_results,
        "tree_importance_recursive": tree_rfe_results,
    }
    rows = [
        (method, name)
        for method in results
        for name, result in results[method].items()
        if result.selected
    ]
    selected_features = store.write(
        "selected_features",
        create_small_df(spark, rows, "method string, feature string"),
    )
    return selection.count_votes(selected_features, list(results), SHORTLISTED_FEATURES)


def _drop_incomplete_rows(matrix: DataFrame) -> DataFrame:
    return matrix.select("row_id", TARGET, *SHORTLISTED_FEATURES).dropna()


def _scaled_regression(matrix: DataFrame, store: TableStore) -> RegressionProblem:
    """Standardise features so the penalty applies equally, and write the scaler derived from the same moments."""
    problem = RegressionProblem.measure(
        _drop_incomplete_rows(matrix), SHORTLISTED_FEATURES, TARGET
    )
    scaler = zip(
        SHORTLISTED_FEATURES, problem.means.tolist(), problem.deviations.tolist()
    )
    store.write(
        "scaler",
        create_small_df(store.spark, scaler, "feature string, mean double, std double"),
    )
    return problem.standardized()


@contextmanager
def _tree_scorer(
    matrix: DataFrame, max_depth: int
) -> Iterator[tuple[selection.Scorer, int]]:
    """Yield a cached scorer that fits each feature set only once, along with the training row count."""
    with tree_scorer(
        _drop_incomplete_rows(matrix), SHORTLISTED_FEATURES, TARGET, max_depth
    ) as (scorer, row_count):
        yield cache(scorer), row_count


def _build_selection_table(
    spark: SparkSession,
    verdicts: Mapping[str, selection.SelectionResult],
    row_count: int,
) -> DataFrame:
    rows = [
        (name, row_count, result.dropped_in_round, result.score, result.selected)
        for name, result in verdicts.items()
    ]
    schema = "feature string, fit_rows bigint, dropped_in_round int, score double, selected boolean"
    return create_small_df(spark, rows, schema)
