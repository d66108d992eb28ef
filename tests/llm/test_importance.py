"""Tests for importance resampling. The low-quality text in this file is synthetic."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from meterlab.llm.corpus import read_table
from meterlab.llm.importance import (
    ImportanceModel,
    filter_resampled,
    select_labelled_documents,
    resample,
)
from meterlab.llm.queries import fit_quality_model, quality_sample
from tests.conftest import data_folder
from tests.helpers import settings, collect_tuples
from tests.llm.corpus import NO_BROADCAST_CONF, EDGE_CASE_ROWS, generate_text


def test_weights_are_ratios_of_ngram_frequencies(documents):
    target = documents([(1, "a a b a")])
    raw = documents([(2, "a"), (3, "b B"), (4, "b")])
    model = ImportanceModel.fit(
        target, raw, buckets=1 << 10, longest_ngram=1, min_ratio=1
    )
    weights = [
        weight
        for _, weight in collect_tuples(resample(raw, model), "doc_id", "log_weight")
    ]
    log_ratio_a = math.log((3 + 1) / (1 + 1))
    log_ratio_b = math.log((1 + 1) / (3 + 1))
    baseline = (3 * math.log((2 + 1) / (1 + 1)) + math.log((0 + 1) / (3 + 1))) / 4
    np.testing.assert_allclose(
        weights,
        [log_ratio_a - baseline, 2 * (log_ratio_b - baseline), log_ratio_b - baseline],
    )


def test_quality_filter_generalizes_to_unlabelled_documents(spark, documents, table):
    rng = random.Random(6)
    rows = [
        (i, generate_text(rng, 200, 300).replace(" ", "!!! " if i % 5 == 0 else " "))
        for i in range(300)
    ]
    docs = documents(rows)
    labels = table("doc_id long", [(i,) for i in range(150) if i % 5] + [(None,), (1,)])
    with settings(spark, NO_BROADCAST_CONF):
        filtered_df = filter_resampled(
            docs, ImportanceModel.fit(select_labelled_documents(docs, labels), docs)
        )
        assert filtered_df.columns == docs.columns
        assert collect_tuples(filtered_df, "doc_id") == [
            (i,) for i in range(300) if i % 5
        ]


@pytest.mark.parametrize(
    "junk_words, loss, cutoff", [(3, 0.1, -5), (3, 0.0, -14), (9, 0.0, -25)]
)
def test_cutoff_limits_fraction_of_target_documents_dropped(
    documents, junk_words, loss, cutoff
):
    clean_rows = [(i, "a b " * 100) for i in range(19)]
    target = documents([*clean_rows, (19, " ".join("xyz" * (junk_words // 3)))])
    raw = documents([*clean_rows, (20, "x y z " * 100)])
    # Each junk word has an expected count of 93. A single occurrence has a leave-one-out count of 0,
    # so three such words score 3 * ln(1 / 94) = -13.6.
    assert (
        ImportanceModel.fit(
            target, raw, 1 << 10, longest_ngram=1, target_loss=loss
        ).cutoff
        == cutoff
    )


def test_samples_documents_in_proportion_to_weights(documents):
    docs = documents([(i, "word" if i % 2 else "") for i in range(20_000)])
    resampled = resample(
        docs, ImportanceModel(np.full(4, math.log(3)), 1), size=800
    ).toPandas()
    assert (
        sorted(resampled["rank"]) == list(range(1, 20_001))
        and resampled["kept"].sum() == 800
    )
    assert 0.70 < (resampled[resampled["kept"]]["doc_id"] % 2).mean() < 0.80


def test_empty_target_keeps_all_edge_case_rows(documents):
    docs = documents([*EDGE_CASE_ROWS, (1, "long " * 300_000)])
    model = ImportanceModel.fit(documents([]), docs)
    assert collect_tuples(filter_resampled(docs, model)) == collect_tuples(docs)
    feature_counts = dict(collect_tuples(resample(docs, model), "doc_id", "n_features"))
    assert (feature_counts[9001], feature_counts[9003], feature_counts[1]) == (
        0,
        0,
        599_999,
    )
    assert resample(docs, model, size=3).where("kept").count() == 3


def test_handles_empty_input(documents):
    assert (
        filter_resampled(
            documents([]), ImportanceModel.fit(documents([]), documents([]))
        ).count()
        == 0
    )


def test_quality_sample_agrees_with_labels(spark, sample_data):
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pandas()
    resampled = quality_sample(spark, sample_data).toPandas().merge(labels, how="left")
    assert resampled.query("quality == 0")["kept"].mean() < 0.05
    assert resampled.query("quality == 1 and toxic == 0")["kept"].mean() > 0.99
    assert (
        abs(
            resampled[resampled["quality"].isna()]["kept"].mean()
            - labels["quality"].mean()
        )
        < 0.1
    )


def test_drops_low_quality_and_most_toxic_text_but_keeps_held_out_clean_text(spark):
    """Toxic words are rare, so detecting that most are absent from the target takes thousands of labels."""
    docs, labels = (
        read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 4 != 0"))
    resampled = resample(docs, model).join(labels, "doc_id").toPandas()
    assert resampled.query("quality == 0")["kept"].mean() < 0.05
    assert resampled.query("quality == 1 and toxic == 1")["kept"].mean() < 0.5
    assert (
        resampled.query("quality == 1 and toxic == 0 and doc_id % 4 == 0")[
            "kept"
        ].mean()
        > 0.98
    )
