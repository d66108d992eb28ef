import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from meterlab.domain import MODEL_FEATURES
from meterlab.frames import create_small_df
from meterlab.models import trees
from meterlab.models.encoder import STATE_SCHEMA, Encoder
from meterlab.models.ensemble import predict_ensemble
from meterlab.models.fitting import Experiment
from meterlab.models.trees import (
    BoostingSettings,
    export_nodes,
    fit_mllib_gbt,
    find_best_round,
    with_feature_vector,
)
from tests.helpers import (
    counting_jobs,
    executed_plan,
    expected,
    rmse,
    collect_tuples,
)

FEATURES = list(MODEL_FEATURES)


@pytest.fixture
def planted(spark) -> Experiment:
    """Return a synthetic single-meter experiment with target ``abs(x)`` and an identity encoder."""
    x = (F.col("id") * 0.618 % 2 - 1).alias("x")
    split = F.lit(["train", "train", "train", "validation", "test"])[
        F.pmod(F.hash("id"), F.lit(5))
    ]
    constants = {
        "meter": F.lit(0),
        "primary_use": F.lit("Shop"),
        "country": F.lit("US"),
    }
    df = spark.range(600).withColumns(
        {"row_id": F.col("id"), "split": split, "x": x, "target": F.abs(x), **constants}
    )
    state_df = create_small_df(
        spark, [(0, "mean", "x", "", 0.0), (0, "std", "x", "", 1.0)], STATE_SCHEMA
    )
    return Experiment(df, ["x"], Encoder(state_df))


def with_target(experiment: Experiment, split: str, target) -> Experiment:
    target_col = F.when(F.col("split") == split, target).otherwise(F.col("target"))
    return replace(
        experiment, rows=experiment.rows.withColumn("target", target_col).repartition(5)
    )


def test_incomplete_rows_are_filtered_without_scanning_feature_columns(table, store):
    schema = "row_id bigint, meter int, meter_reading double, primary_use string, country string, wind_speed double"
    df = table(
        schema,
        [
            (0, 0, 1.0, "Inn", "US", 2.0),
            (1, 0, 2.0, "Inn", "US", None),
            (2, 0, 3.0, None, "US", 1.0),
        ],
    )
    experiment = Experiment.prepare(
        df, ["primary_use", "country", "wind_speed"], F.lit("train"), store
    )
    assert collect_tuples(experiment.rows, "row_id") == [(0,)]
    assert collect_tuples(store.read("dropped_rows")) == [(0, 3, 2)]
    assert "wind_speed" not in executed_plan(experiment.rows.select("row_id"))


def test_fit_is_independent_of_test_split_and_partitioning(planted):
    model_settings = {
        "m": BoostingSettings(round_limit=2, max_depth=3, row_fraction=0.7)
    }
    baseline = planted.fit(model_settings, 1e-4)
    perturbed = with_target(planted, "test", 99.0).fit(model_settings, 1e-4)
    assert baseline.ensembles == perturbed.ensembles
    assert baseline.lassos[0].intercept == pytest.approx(perturbed.lassos[0].intercept)


def test_multi_partition_fit_is_independent_of_parallelism_and_other_meters(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(trees, "MIN_ROWS_PER_TASK", 100)
    with planted.boosting_input(0) as input_df:
        assert input_df.rdd.getNumPartitions() == 4

    def with_second_meter(df):
        return df.union(df.withColumn("meter", F.lit(1)))

    two_meter_experiment = Experiment(
        with_second_meter(planted.rows),
        ["x"],
        Encoder(with_second_meter(planted.encoder.state)),
    )
    model_settings = {
        "m": BoostingSettings(round_limit=2, max_depth=3, row_fraction=0.7)
    }
    fits = []
    for parallelism, experiment in ((1, planted), (64, two_meter_experiment)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        fits.append(experiment.boost(model_settings)["m"][0].nodes)
    assert fits[0].equals(fits[1])


def test_early_stopping_tolerates_only_plateaus_shorter_than_patience():
    errors = [5.0, 4.0, 4.0, 4.5, 3.0, 3.5]
    assert [find_best_round(errors, patience) for patience in (1, 2, 3)] == [2, 2, 5]


def test_fit_is_independent_of_initial_round_estimate(planted, monkeypatch):
    noisy_experiment = with_target(
        planted, "train", F.col("target") + F.hash("id") / 2.0**33
    )
    model_settings = {
        "m": BoostingSettings(
            learning_rate=0.3, max_depth=1, row_fraction=0.8, patience=2
        )
    }
    fits = []
    for rounds in (1, 25):
        monkeypatch.setattr(
            BoostingSettings, "likely_rounds", lambda *_, rounds=rounds: rounds
        )
        fits.append(noisy_experiment.boost(model_settings)["m"][0])
    assert fits[0] == fits[1]
    assert (
        len(fits[0].validation_errors) - 2
        == fits[0].kept_rounds
        == np.argmin(fits[0].validation_errors) + 1
        > 3
    )


def test_round_tuning_caches_final_fit(spark, planted):
    noisy_experiment = with_target(
        planted, "train", F.col("target") + F.hash("id") / 2.0**33
    )
    job_counts = []
    tuned_settings = noisy_experiment.with_chosen_rounds(
        {"m": BoostingSettings(learning_rate=0.4, max_depth=2, patience=1)}
    )
    with counting_jobs(spark, job_counts):
        fits = noisy_experiment.boost(tuned_settings)
    assert job_counts == [0]
    assert fits == replace(noisy_experiment).boost(tuned_settings)
    assert 1 < fits["m"][0].kept_rounds == tuned_settings["m"][0].round_limit < 1_000


def test_round_tuning_caches_final_fit_when_too_few_rows_for_holdout(spark, planted):
    small_experiment = replace(
        planted, rows=planted.rows.where("id < 30").withColumn("split", F.lit("train"))
    )
    job_counts = []
    settings = BoostingSettings(max_depth=2, min_leaf_rows=2)
    tuned_settings = small_experiment.with_chosen_rounds({"m": settings})
    with counting_jobs(spark, job_counts):
        nodes = small_experiment.fit(tuned_settings).ensembles["m"][0]
    assert (job_counts, len(nodes["tree"].unique())) == (
        [0],
        settings.likely_rounds(30),
    )


def test_boosting_stops_early_when_validation_error_increases(planted):
    inverted_experiment = with_target(planted, "validation", 1 - F.col("target"))
    release = inverted_experiment.fit(
        {"m": BoostingSettings(round_limit=50, max_depth=2)}
    )
    assert set(release.ensembles["m"][0]["tree"].to_pylist()) == {0}


def test_exported_tree_predictions_match_mllib(spark, planted):
    features = ["id", "x"]
    assembled_df = with_feature_vector(planted.rows, features)
    model = fit_mllib_gbt(assembled_df, BoostingSettings(max_depth=3), 3)
    exported_prediction = predict_ensemble(
        {0: export_nodes(spark, model, features, 3)}, F.col("meter"), features
    )
    prediction_pairs = (
        model.transform(assembled_df)
        .select("prediction", exported_prediction)
        .collect()
    )
    np.testing.assert_allclose(*zip(*prediction_pairs), atol=1e-12)
