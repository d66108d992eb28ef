import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlab.llm.language_model import PitmanYor, score_documents
from meterlab.llm.queries import language_model_scores
from meterlab.llm.seating import sample_table_counts, stirling_ratios
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    read_document_rows,
    split_words,
)

BOUNDARY_TOKEN = b" "
FAST_PITMAN_YOR = PitmanYor(burn_in=0, samples=2)


def extract_bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    return list(
        itertools.pairwise([BOUNDARY_TOKEN, *split_words(text), BOUNDARY_TOKEN])
    )


def assert_unigram_columns(scores_df, rows: list[tuple], is_training) -> None:
    counts = Counter(
        word
        for doc_id, text in rows
        if is_training(doc_id)
        for _, word in extract_bigrams(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[word] for _, word in extract_bigrams(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                not is_training(doc_id),
                len(token_counts),
                np.count_nonzero(token_counts),
                total,
                score,
            )
        )
    actual, expected = collect_tuples(scores_df.drop("score", "perplexity")), sort_rows(
        expected
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    np.testing.assert_allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], rtol=1e-10
    )


class ChineseRestaurantSampler:
    """Reference Chinese restaurant process sampler that updates explicit table sizes one customer at a time."""

    def __init__(self, model: PitmanYor, parent, rng: random.Random):
        self.model = model
        self.parent = parent
        self.generator = rng
        self.tables = {}
        self.customers = 0
        self.table_count = 0

    def weights(self, word) -> list[float]:
        base_prob = (
            self.parent.probability(word)
            if isinstance(self.parent, ChineseRestaurantSampler)
            else self.parent
        )
        new_table_weight = (
            self.model.strength + self.model.discount * self.table_count
        ) * base_prob
        return [size - self.model.discount for size in self.tables.get(word, [])] + [
            new_table_weight
        ]

    def probability(self, word) -> float:
        return sum(self.weights(word)) / (self.model.strength + self.customers)

    def move(self, word, delta: int) -> None:
        sizes = self.tables.setdefault(word, [])
        weights = self.weights(word) if delta > 0 else sizes
        [table_index] = self.generator.choices(range(len(weights)), weights)
        new_sizes = [
            size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])
        ]
        self.tables[word] = [size for size in new_sizes if size]
        self.customers += delta
        if len(self.tables[word]) != len(sizes):
            self.table_count += delta
            if isinstance(self.parent, ChineseRestaurantSampler):
                self.parent.move(word, delta)


def exact_and_empirical_cdfs(
    customers: int, rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact CDF of the table count and the empirical CDF of sampled counts."""
    *_, ratios = stirling_ratios(0.8, customers)
    log_weights = np.log(ratios * rate).cumsum()
    samples = sample_table_counts(
        np.full(20_000, customers), np.full(20_000, rate), 0.8, np.random.default_rng(0)
    )
    exact_pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    return exact_pmf.cumsum(), np.bincount(samples - 1, None, customers).cumsum() / len(
        samples
    )


@pytest.mark.parametrize(
    "customers, rate",
    [(2, 0.3), (7, 1.5), (200, 9.0), (600, 0.01), (600, 150.0), (600, 3.0), (600, 4e3)],
)
def test_table_counts_match_exact_conditional_distribution(customers, rate):
    exact_cdf, empirical_cdf = exact_and_empirical_cdfs(customers, rate)
    assert np.abs(empirical_cdf - exact_cdf).max() < 0.02


@pytest.mark.parametrize("rate", [0.01, 3.0, 500.0, 2e3, 2e4])
def test_sampling_error_is_below_one_table_for_large_customer_counts(rate):
    exact_cdf, empirical_cdf = exact_and_empirical_cdfs(3_000, rate)
    assert np.abs(empirical_cdf - exact_cdf).sum() < 1


def test_stirling_ratios_match_hand_computed_values():
    one_table = 0.75 * 1.75
    two_tables = 3 * 0.75
    three_tables = 1
    np.testing.assert_allclose(
        [*stirling_ratios(0.25, 3)][-1],
        [1, two_tables / one_table, three_tables / two_tables],
    )


def test_scores_match_sequential_sampler(documents):
    rng = random.Random(5)
    model = PitmanYor(burn_in=5, samples=4)
    rows = [(i, f"{generate_text(rng, 30, 200)} a set phrase") for i in range(120)]
    train_bigrams = [
        bigram for _, text in rows[:100] for bigram in extract_bigrams(text)
    ]
    parent = ChineseRestaurantSampler(
        model, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    samplers = {
        context: ChineseRestaurantSampler(model, parent, rng)
        for _, text in rows
        for context, _ in extract_bigrams(text)
    }
    mean_probs = dict.fromkeys(
        (bigram for _, text in rows for bigram in extract_bigrams(text)), 0.0
    )
    for sweep in range(30):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                samplers[context].move(word, delta)
        for context, word in mean_probs if sweep >= 20 else ():
            mean_probs[context, word] += samplers[context].probability(word) / 10
    expected = [
        sum(math.log10(mean_probs[bigram]) for bigram in extract_bigrams(text))
        for _, text in rows
    ]

    scores_df = score_documents(
        documents(rows), F.col("doc_id") < 100, model, block_bytes=60_000
    )
    actual = [score for _, score in collect_tuples(scores_df, "doc_id", "score")]
    np.testing.assert_allclose(actual, expected, rtol=0.03)
    np.testing.assert_allclose(sum(actual[100:]), sum(expected[100:]), rtol=0.005)


def test_edge_case_scores_are_independent_of_partitioning(documents):
    rows = [
        (1, "The cat THE Cat"),
        (2, "the dog"),
        (3, "the " * 300_000 + "end"),
        *EDGE_CASE_ROWS,
    ]
    baseline_df, repartitioned_df = (
        score_documents(docs_df, F.col("doc_id") != 2, FAST_PITMAN_YOR)
        for docs_df in (documents(rows), documents(rows[::-1]).repartition(5))
    )
    assert_unigram_columns(baseline_df, rows, lambda doc_id: doc_id not in (None, 2))
    assert collect_tuples(baseline_df) == collect_tuples(repartitioned_df)
    assert all(
        -math.inf < score < 0 for (score,) in collect_tuples(baseline_df, "score")
    )


def test_handles_empty_training_set_and_empty_input(documents):
    assert collect_tuples(
        score_documents(documents([(1, "a b")]), F.lit(False), FAST_PITMAN_YOR)
    ) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents([]), model=FAST_PITMAN_YOR).count() == 0


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_data):
    scores_df = language_model_scores(spark, sample_data)
    assert_unigram_columns(
        scores_df,
        read_document_rows(sample_data),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2,
    )
    model_score, unigram_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert unigram_score < model_score < 0
