"""Feature selection. Each method returns a ``SelectionResult`` per feature, from statistics or fits run on Spark."""

from collections.abc import Callable, Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.frames import create_small_df
from meterlab.models.linear import RegressionProblem
from meterlab.operators.screening import correlate_selected_pairs

STRONG_CORRELATION = 0.4
SELECTION_PENALTY = 10.0
NEGLIGIBLE_COEFFICIENT = 1e-5

# Fits a model on the given features and returns their importances, where 0 means the feature is unused.
Scorer = Callable[[Sequence[str]], Mapping[str, float]]


class SelectionResult(NamedTuple):
    """A feature's score in the last fit that included it, and whether it was selected."""

    score: float | None
    selected: bool
    dropped_in_round: int | None = None


def select_by_correlation(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    threshold: float = STRONG_CORRELATION,
) -> dict[str, SelectionResult]:
    """Select features whose absolute correlation with the target is at least ``threshold``."""
    correlations_df = correlate_selected_pairs(
        df, [(name, target) for name in features]
    )
    scores = dict(correlations_df.select("column_a", "correlation").collect())
    return {
        name: SelectionResult(score, score is not None and abs(score) >= threshold)
        for name, score in scores.items()
    }


def select_by_lasso(
    problem: RegressionProblem, penalty: float = SELECTION_PENALTY
) -> dict[str, SelectionResult]:
    """Select features with a non-negligible coefficient in a strongly penalised lasso."""
    weights = problem.lasso(penalty).weights
    return {
        name: SelectionResult(weight, abs(weight) >= NEGLIGIBLE_COEFFICIENT)
        for name, weight in weights.items()
    }


def select_by_importance(
    scorer: Scorer, features: Sequence[str]
) -> dict[str, SelectionResult]:
    """Select features whose importance is at least the mean."""
    scores = scorer(tuple(features))
    return {
        name: SelectionResult(score, score >= fmean(scores.values()))
        for name, score in scores.items()
    }


def select_by_recursive_elimination(
    scorer: Scorer, features: Sequence[str]
) -> dict[str, SelectionResult]:
    """Drop the least important feature and refit until half remain. Ties drop the name that sorts first.

    Removing an unused feature does not change the model, so the refit is skipped in that case.
    """
    eliminated = {}
    scores = dict(scorer(tuple(features)))
    for round_no in range(1, len(features) - len(features) // 2 + 1):
        least_important = min(scores, key=lambda name: (scores[name], name))
        eliminated[least_important] = SelectionResult(
            scores.pop(least_important), False, round_no
        )
        if eliminated[least_important].score > 0 and scores:
            scores = dict(scorer(tuple(scores)))
    return eliminated | {
        name: SelectionResult(score, True) for name, score in scores.items()
    }


def lasso_scorer(
    problem: RegressionProblem, penalty: float = SELECTION_PENALTY
) -> Scorer:
    """Return a scorer based on absolute lasso coefficients. Refits do not rescan the data."""

    def score(features: Sequence[str]) -> dict[str, float]:
        magnitudes = {
            name: abs(weight)
            for name, weight in problem.lasso(penalty, features).weights.items()
        }
        return {
            name: magnitude if magnitude >= NEGLIGIBLE_COEFFICIENT else 0.0
            for name, magnitude in magnitudes.items()
        }

    return score


def count_votes(
    selections_df: DataFrame, methods: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Aggregate (``method``, ``feature``) pairs into one row per feature, with a flag per method and ``votes``."""
    features_df = create_small_df(
        selections_df.sparkSession, [(name,) for name in features], "feature string"
    )
    flags = (
        (F.count_if(F.col("method") == method) > 0).alias(method) for method in methods
    )
    votes = F.count("method").cast("int").alias("votes")
    return (
        features_df.join(selections_df, "feature", "left")
        .groupBy("feature")
        .agg(*flags, votes)
    )
