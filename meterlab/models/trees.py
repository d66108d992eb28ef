"""Distributed training of regression trees and gradient-boosted ensembles."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from itertools import islice
from queue import SimpleQueue

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.models.binned import Block, compute_bin_edges, build_binned_blocks
from meterlab.models.boosting import boosted_trees
from meterlab.models.ensemble import sort_nodes
from meterlab.models.growth import (
    Sample,
    SplitRule,
    grow_by_levels,
    sum_arrays,
    exact_sum_resolution,
)
from meterlab.session import cached, run_concurrently
from meterlab.storage.scratch import (
    PeriodicCheckpointer,
    checkpoint,
    discarding_intermediates,
    new_intermediate_path,
)

SEED = 0
IMPORTANCE_BINS = 64

# Below the minimum, a task costs more to schedule than to run; above the maximum, it puts pressure on
# executor memory. Within those bounds, training data is split into DEFAULT_TASKS partitions.
MIN_ROWS_PER_TASK = 64_000
MAX_ROWS_PER_TASK = 2_000_000
DEFAULT_TASKS = 64

_VECTOR_COLUMN = "_features"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared-error loss.

    Training stops early after ``patience`` consecutive rounds without a new lowest validation error, and keeps
    the trees up to the best round. If ``patience`` is None, it keeps exactly ``round_limit`` rounds.
    """

    learning_rate: float = 0.1
    round_limit: int = 1_000
    max_depth: int = 6
    min_leaf_rows: int = 20
    row_fraction: float = 1.0
    feature_fraction: float = 1.0
    min_gain: float = 0.0
    max_bins: int = 128
    patience: int | None = 10

    def slowed(self, factor: int) -> BoostingSettings:
        """Return a copy with the learning rate divided by ``factor`` and the round limit multiplied by it."""
        return replace(
            self,
            learning_rate=self.learning_rate / factor,
            round_limit=self.round_limit * factor,
        )

    def likely_rounds(self, train_row_count: int) -> int:
        """Estimate the best round heuristically: more rows per leaf allow more rounds before overfitting."""
        rows_per_leaf = train_row_count / 2**self.max_depth + min(
            self.min_leaf_rows, train_row_count
        )
        rounds = (
            0.04 * train_row_count**0.25 * math.sqrt(rows_per_leaf) / self.learning_rate
        )
        return min(self.round_limit, max(1, math.ceil(rounds)))


SETTINGS_SCHEMA = (
    "learning_rate double, round_limit int, max_depth int, min_leaf_rows int, row_fraction double,"
    " feature_fraction double, min_gain double, max_bins int, patience int"
)

# Two diverse ensembles, so that their errors partly cancel when blended: deep trees on all the data,
# and shallower trees on random subsamples. Each tree level takes a pass over the data, and for a
# given number of passes a few deep trees predict better than many shallow ones.
BOOSTING_PRESETS = {
    "boost_a": BoostingSettings(learning_rate=0.3, max_depth=13, min_leaf_rows=50),
    "boost_b": BoostingSettings(
        learning_rate=0.35,
        max_depth=7,
        min_leaf_rows=10,
        row_fraction=0.8,
        feature_fraction=0.8,
    ),
}


@dataclass(frozen=True)
class BoostedFit:
    """The trees retained by a fit and, if it used validation, the errors for every round trained."""

    settings: BoostingSettings
    kept_rounds: int
    nodes: pa.Table
    train_errors: Sequence[float] = ()
    validation_errors: Sequence[float] = ()

    def final_settings(self) -> BoostingSettings:
        """Return settings for refitting with the same number of rounds and no validation split."""
        return replace(self.settings, round_limit=self.kept_rounds, patience=None)


@contextmanager
def in_fitting_order(rows: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Yield ``rows`` evenly repartitioned and sorted by ``row_id`` within partitions, then checkpointed and cached.

    Bin edges are sampled by partition and position, so this makes training reproducible on any cluster, even
    after executor loss. Truncating the lineage keeps the upstream query plan out of every training task.
    """
    with cached(checkpoint(_repartition_by_row_id(rows, row_count))) as ordered_df:
        yield ordered_df


def _repartition_by_row_id(rows: DataFrame, row_count: int) -> DataFrame:
    num_partitions = max(
        1,
        min(DEFAULT_TASKS, row_count // MIN_ROWS_PER_TASK),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return rows.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector column used by this module's MLlib models."""
    return VectorAssembler(
        inputCols=list(features), outputCol=_VECTOR_COLUMN
    ).transform(rows)


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    with_train_errors: bool = False,
    likely_rounds: int | None = None,
    on_round: Callable[[int], None] = lambda kept_rounds: None,
) -> BoostedFit:
    """Fit ``target`` on the ``train`` split of ``rows``, which should be prepared with ``in_fitting_order``.

    Early stopping uses the ``validation`` split, and no trees are trained once it triggers. If that split is
    empty, the fit has ``likely_rounds`` trees, by default a heuristic estimate. After each round, ``on_round``
    is called with the number of rounds guaranteed to be kept.
    """
    rounds = settings.round_limit
    use_early_stopping = (
        settings.patience is not None
        and not rows.filter(F.col("split") == "validation").isEmpty()
    )
    if settings.patience is not None and not use_early_stopping:
        rounds = min(
            rounds,
            likely_rounds
            or settings.likely_rounds(rows.filter(F.col("split") == "train").count()),
        )
    trees = []
    train_errors = []
    validation_errors = []
    with closing(boosted_trees(rows, features, settings, SEED)) as tree_iter:
        for nodes, train_error, validation_error in islice(tree_iter, rounds):
            trees.append(nodes)
            train_errors.append(train_error)
            validation_errors.append(validation_error)
            best_round = (
                find_best_round(validation_errors, settings.patience)
                if use_early_stopping
                else len(validation_errors)
            )
            on_round(best_round)
            if (
                use_early_stopping
                and len(validation_errors) >= best_round + settings.patience
            ):
                break
    kept_rounds = (
        find_best_round(validation_errors, settings.patience)
        if use_early_stopping
        else rounds
    )
    errors = (
        (train_errors if with_train_errors else [], validation_errors)
        if use_early_stopping
        else ()
    )
    return BoostedFit(
        settings,
        kept_rounds,
        pa.concat_tables(trees[:kept_rounds]).combine_chunks(),
        *errors,
    )


def fit_with_chosen_rounds(
    rows: DataFrame,
    choosing_rows: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
) -> BoostedFit:
    """Fit on the ``train`` split of ``rows``, with the number of rounds tuned on ``choosing_rows``.

    A tree does not depend on later rounds, so both fits run concurrently: the final fit trains each tree as
    soon as the tuning fit confirms that its round will be kept.
    """
    rounds_queue, trees = SimpleQueue(), []

    def tune_rounds() -> BoostedFit:
        rounds_queue.put(1)
        try:
            return fit_boosted(
                choosing_rows, features, settings, on_round=rounds_queue.put
            )
        finally:
            rounds_queue.put(None)

    def fit_final_model() -> None:
        with closing(boosted_trees(rows, features, settings, SEED)) as tree_iter:
            for kept_rounds in iter(rounds_queue.get, None):
                trees.extend(
                    nodes for nodes, *_ in islice(tree_iter, kept_rounds - len(trees))
                )

    tuning_fit, _ = run_concurrently(rows.sparkSession, tune_rounds, fit_final_model)
    return BoostedFit(
        tuning_fit.final_settings(),
        tuning_fit.kept_rounds,
        pa.concat_tables(trees).combine_chunks(),
    )


def find_best_round(errors: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest error, stopping after ``patience`` rounds without improvement."""
    best_round = 1
    for round_no, error in enumerate(errors, 1):
        if round_no <= best_round + patience and error < errors[best_round - 1]:
            best_round = round_no
    return best_round


def fit_mllib_gbt(
    assembled_df: DataFrame, settings: BoostingSettings, rounds: int
) -> GBTRegressionModel:
    """Fit exactly ``rounds`` trees on all of ``assembled_df`` with MLlib, costing a job and a shuffle per tree level."""
    return GBTRegressor(
        featuresCol=_VECTOR_COLUMN,
        labelCol="target",
        lossType="squared",
        stepSize=settings.learning_rate,
        maxIter=rounds,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        minInfoGain=settings.min_gain,
        maxBins=settings.max_bins,
        # Checkpoint the residuals every round, as each task serialises all trees since the last checkpoint.
        checkpointInterval=1,
        seed=SEED,
    ).fit(assembled_df)


@discarding_intermediates()
def export_nodes(
    spark: SparkSession, model: GBTRegressionModel, features: Sequence[str], rounds: int
) -> pa.Table:
    """Export the nodes of a model's first ``rounds`` trees, with leaf values scaled by the tree weight.

    PySpark has no accessor for nodes, so they are read from the saved MLlib model's Parquet data.
    """
    path = new_intermediate_path(spark)
    node = F.col("nodeData")
    tree_id = F.col("treeID")
    model.write().session(spark).save(path)
    is_split = node["leftChild"] >= 0
    weight = F.when(tree_id == 0, 1.0).otherwise(model.getStepSize())
    nodes_df = (
        spark.read.parquet(f"{path}/data")
        .filter(tree_id < rounds)
        .select(
            tree_id.alias("tree"),
            node["id"].alias("node"),
            F.when(
                is_split, F.lit(list(features))[node["split"]["featureIndex"]]
            ).alias("feature"),
            F.when(is_split, node["split"]["leftCategoriesOrThreshold"][0]).alias(
                "threshold"
            ),
            F.when(is_split, node["leftChild"]).alias("le_node"),
            F.when(is_split, node["rightChild"]).alias("gt_node"),
            F.when(~is_split, weight * node["prediction"]).alias("leaf_value"),
        )
    )
    return sort_nodes(nodes_df.toArrow())


def tree_importances(
    rows: DataFrame, features: Sequence[str], target: str, max_depth: int
) -> dict[str, float]:
    """Return each feature's share of the squared-error reduction in a single regression tree."""
    with tree_scorer(rows, features, target, max_depth) as (score, _):
        return score(features)


@contextmanager
def tree_scorer(
    rows: DataFrame, features: Sequence[str], target: str, max_depth: int
) -> Iterator[tuple[Callable[[Sequence[str]], dict[str, float]], int]]:
    """Yield a scorer that computes ``tree_importances`` for any subset of ``features``, and the row count.

    Rows are binned once, without a shuffle. Only ``row_id`` is sorted, so bins are reproducible on any cluster.
    """
    row_id = (
        F.col("row_id") if "row_id" in rows.columns else F.monotonically_increasing_id()
    )
    rows = rows.select(row_id.alias("row_id"), F.col(target).alias("target"), *features)
    row_count, max_abs_target = rows.agg(F.count("*"), F.max(F.abs("target"))).first()
    if not row_count:
        yield lambda subset: dict.fromkeys(subset, 0.0), 0
        return
    edges = compute_bin_edges(
        rows,
        _repartition_by_row_id(rows.select("row_id"), row_count),
        row_count,
        features,
        IMPORTANCE_BINS,
    )
    resolution = exact_sum_resolution(max_abs_target, row_count)

    def score(subset: Sequence[str]) -> dict[str, float]:
        feature_indices = [features.index(name) for name in subset]
        rule = SplitRule(
            [len(edges[index]) + 1 for index in feature_indices],
            max_depth,
            1,
            0.0,
            1.0,
            (SEED,),
        )

        def to_full_sample(block: Block) -> Sample:
            bins, targets, _ = block
            return (
                bins[feature_indices],
                np.rint(targets / resolution) * resolution,
                np.ones(len(targets), bool),
            )

        samples = blocks.map(to_full_sample)
        splits = grow_by_levels(
            samples,
            sum_arrays(samples.map(lambda sample: rule.totals(*sample[:2]))),
            rule,
        )
        child_counts = splits["rows"]
        gains = (
            np.diff(splits["sums"] / child_counts).ravel() ** 2
            * child_counts.prod(axis=1)
            / child_counts.sum(axis=1)
        )
        importances = np.bincount(splits["feature"], gains, len(subset)) / (
            gains.sum() or 1.0
        )
        return dict(zip(subset, importances.tolist()))

    with PeriodicCheckpointer(rows.sparkSession) as checkpointer:
        blocks = checkpointer.advance(
            build_binned_blocks(rows, features, edges, F.lit(True))
        )
        yield score, row_count
