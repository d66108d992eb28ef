from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from meterlab.models.ensemble import NODE_SCHEMA, _Forest, predict_ensemble
from meterlab.models.totals import HistogramAccumulator
from meterlab.models.trees import (
    BoostingSettings,
    fit_boosted,
    fit_mllib_gbt,
    with_feature_vector,
)
from meterlab.storage import scratch
from meterlab.storage.files import exists
from tests.helpers import counting_jobs, rmse

FEATURES = ["wave", "vee", "level", "flat"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return data with a noisy target based on two continuous features and a discrete one, plus a constant feature."""
    rng, num_rows = np.random.default_rng(5), 15_013
    pdf = pd.DataFrame(rng.uniform(-1, 1, (num_rows, 2)), columns=["wave", "vee"])
    pdf = pdf.assign(
        level=rng.integers(1, 6, num_rows), flat=1.0, row_id=range(num_rows)
    )
    target = (
        np.sin(3 * pdf.wave) + pdf.level * pdf.vee.abs() + rng.normal(0, 0.3, num_rows)
    )
    split = np.where(pdf.row_id % 5 == 4, "validation", "train")
    return spark.createDataFrame(pdf.assign(target=target, split=split)).coalesce(2)


@pytest.fixture(scope="module")
def steep(spark):
    """Return data whose target quadruples with each level, so every split isolates the highest remaining level."""
    level = F.col("id") % 12
    columns = {
        "row_id": F.col("id"),
        "level": level,
        "target": F.pow(4.0, level),
        "split": F.lit("train"),
    }
    return spark.range(1_200, numPartitions=3).withColumns(columns)


def test_boosting_matches_mllib_predictions_and_reports_correct_rmse(rows):
    settings = BoostingSettings(round_limit=4, max_depth=5, min_gain=0.02, max_bins=32)
    model = fit_boosted(rows, FEATURES, settings, with_train_errors=True)
    features_df = with_feature_vector(rows, FEATURES)
    mllib_df = fit_mllib_gbt(
        features_df.where("split = 'train'"), settings, 4
    ).transform(features_df)
    prediction_col = predict_ensemble({0: model.nodes}, F.lit(0), FEATURES).alias("own")
    scored = mllib_df.select("split", "target", "prediction", prediction_col).toPandas()
    np.testing.assert_allclose(scored.own, scored.prediction, atol=1e-9)
    expected_errors = [
        rmse(group.own, group.target) for _, group in scored.groupby("split")
    ]
    assert [model.train_errors[-1], model.validation_errors[-1]] == pytest.approx(
        expected_errors, rel=1e-12
    )


def test_job_count_is_independent_of_tree_depth(spark, rows):
    job_counts = []
    for depth in (2, 13):
        with counting_jobs(spark, job_counts):
            fit_boosted(
                rows,
                FEATURES,
                BoostingSettings(round_limit=2, max_depth=depth, min_leaf_rows=2),
            )
    assert job_counts[0] == job_counts[1]


def test_learning_curve_job_count_is_independent_of_likely_rounds(spark, rows):
    settings = BoostingSettings(round_limit=4, max_depth=2, patience=1)
    job_counts = []
    for options in (
        {"likely_rounds": 4},
        {"likely_rounds": 1, "with_train_errors": True},
    ):
        with counting_jobs(spark, job_counts):
            model = fit_boosted(rows, FEATURES, settings, **options)
    assert job_counts[0] == job_counts[1]
    assert model.kept_rounds == len(model.train_errors) == 4


@pytest.mark.parametrize(
    "bin_counts", [[1], [1, 1], [256, 1], [16, 16, 2], [300, 128, 24, 5, 2, 1]]
)
def test_shared_histogram_preserves_per_feature_totals(bin_counts):
    rng = np.random.default_rng(3)
    bins = np.array(
        [rng.integers(0, num_bins, 900) for num_bins in bin_counts],
        np.min_scalar_type(max(bin_counts) - 1),
    )
    values = rng.integers(-9, 9, 900).astype(float)
    node_ids = rng.integers(0, 3, 900)
    left_masks = np.array(
        [
            feature_bins <= split_bin
            for feature_bins, num_bins in zip(bins, bin_counts)
            for split_bin in range(num_bins)
        ],
        float,
    )
    expected = [
        [
            left_masks @ (node_ids == node_id),
            left_masks @ (values * (node_ids == node_id)),
        ]
        for node_id in range(3)
    ]
    for expected_rows in (0, 10**6):
        histogram = HistogramAccumulator(bin_counts, 3, expected_rows)
        for batch in (slice(0, 500), slice(500, 500), slice(500, 900)):
            histogram.add(bins[:, batch], values[batch], node_ids[batch])
        np.testing.assert_array_equal(histogram.totals(), expected)


def test_colocated_rows_are_not_shuffled(steep, monkeypatch):
    monkeypatch.delattr(RDD, "partitionBy")
    assert (
        len(
            fit_boosted(
                steep,
                ["level"],
                BoostingSettings(round_limit=1, max_depth=7, patience=None),
            ).nodes
        )
        == 15
    )


def test_constant_target_produces_single_leaf(rows):
    model = fit_boosted(
        rows.withColumn("target", F.lit(2.5)), FEATURES, BoostingSettings(patience=1)
    )
    assert model.nodes["leaf_value"].to_pylist() == [2.5]


def test_batch_prediction_handles_leaves_at_different_depths(table):
    leaves = [(0, 0, 100.0), (1, 1, 1.0), (1, 3, 2.0), (1, 4, 3.0)]
    nodes = [
        (tree, node, None, None, None, None, value) for tree, node, value in leaves
    ]
    nodes += [(1, 0, "y", 0.0, 1, 2, None), (1, 2, "x", 5.0, 3, 4, None)]
    forest = _Forest(table(NODE_SCHEMA, nodes).toArrow(), ["x", "y"])
    assert forest.predict(np.array([[9.0, 5.0, 6.0], [0.0, 1.0, 1.0]])).tolist() == [
        101.0,
        102.0,
        103.0,
    ]


def test_checkpointer_keeps_only_latest_checkpoint_and_recovers_from_it(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "STEPS_PER_CHECKPOINT", 2)
    rdds = [spark.sparkContext.parallelize([0], 1)]
    with scratch.PeriodicCheckpointer(spark) as checkpointer:
        for _ in range(5):
            rdds.append(rdds[-1].map(lambda value: value + 1))
            checkpointer.advance(rdds[-1])
            rdds[-1].count()
            checkpointer.release_earlier()
        old_checkpoint, latest_checkpoint = filter(
            None, (rdd.getCheckpointFile() for rdd in rdds)
        )
        assert (exists(spark, old_checkpoint), exists(spark, latest_checkpoint)) == (
            False,
            True,
        )
        assert [rdd.is_cached for rdd in rdds] == [False] * 5 + [True]
        assert rdds[-1].unpersist(blocking=True).collect() == [5]
    assert not exists(spark, latest_checkpoint)


def test_checkpointer_uses_deserialized_memory_and_disk_storage(spark):
    with scratch.PeriodicCheckpointer(spark) as checkpointer:
        storage_level = checkpointer.advance(
            spark.sparkContext.parallelize([0], 1)
        ).getStorageLevel()
    assert (
        storage_level.deserialized and storage_level.useMemory and storage_level.useDisk
    )
