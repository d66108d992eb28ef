"""Select documents that resemble a target corpus using importance resampling.

Two bag-of-n-grams models over hashed unigrams and bigrams of words and punctuation are fitted, one to the target text
and one to the raw text. A document's importance weight is the ratio of its probabilities under the two. Adding
Gumbel noise to the log weights and taking the top *k* samples *k* documents without replacement in
proportion to their weights (Xie et al., "Data selection for language models via importance
resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.arrays import (
    run_start_mask,
    offsets_to_row_indices,
    split_text_batches,
)
from meterlab.llm.corpus import row_key, text_or_empty
from meterlab.llm.joins import anti_join_by_key
from meterlab.llm.parcels import MESSAGE_SCHEMA, Topic
from meterlab.llm.words import CACHED_BYTES, hash_ngrams, hash_words
from meterlab.operators.ranking import with_row_position
from meterlab.session import run_concurrently
from meterlab.storage.scratch import materialize

# Bounds on the calibrated cutoff. A noisy target cannot loosen it beyond about a dozen n-grams that are
# nearly absent from the target, and a very homogeneous target cannot tighten it below about two.
LOWEST_CUTOFF, HIGHEST_CUTOFF = -25, -5

_COUNTS = Topic("counts", bucket="u4", count="i8")
_BUCKETS_PER_SHARD = 1 << 12

# Sentinel for any word equal to the previous two, so that repetition is one feature rather than one per word.
_REPEATED_WORD_HASH = np.uint64(1)


@dataclass(frozen=True)
class ImportanceModel:
    """Holds ln(target probability / raw probability) per n-gram hash bucket, minus its mean over the target text.

    Typical target text therefore has log weight 0 at any length and rarely falls below ``cutoff``.
    Each n-gram order has separate buckets, so the many bigrams do not mask a rare but informative unigram.
    """

    log_ratios: np.ndarray
    longest_ngram: int
    cutoff: float = LOWEST_CUTOFF

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        buckets: int = 1 << 20,
        longest_ngram: int = 2,
        min_ratio: float = 8.0,
        target_loss: float = 0.005,
    ) -> ImportanceModel:
        """Count the n-grams in all documents of both corpora and calibrate the cutoff on the target.

        The target model uses add-one smoothing and backs off to the raw model wherever the two differ by less
        than a factor of ``min_ratio``. Otherwise it would overfit to rare words in the target
        documents. If there is no target text, every weight is 1.

        The cutoff is the highest value that rejects at most a ``target_loss`` fraction of the target documents.
        Both the cutoff and the mean use leave-one-out n-gram counts to simulate unseen text.
        """
        target_counts, raw_counts = run_concurrently(
            raw.sparkSession,
            lambda: _count_ngram_buckets(target, buckets, longest_ngram),
            lambda: _count_ngram_buckets(raw, buckets, longest_ngram),
        )
        expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)

        def compute_log_ratios(counts: np.ndarray) -> np.ndarray:
            ratios = np.log((counts + 1) / (expected_counts + 1))
            return np.where(np.abs(ratios) < np.log(min_ratio), 0, ratios)

        leave_one_out_ratios = compute_log_ratios(np.maximum(target_counts - 1, 0))
        mean_log_ratio = (
            leave_one_out_ratios @ target_counts / max(target_counts.sum(), 1)
        )
        cutoff = _calibrate_cutoff(
            cls(leave_one_out_ratios - mean_log_ratio, longest_ngram).weigh(target),
            target_loss,
        )
        return cls(
            compute_log_ratios(target_counts) - mean_log_ratio, longest_ngram, cutoff
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return the ``key``, n-gram count (``n_features``) and ``log_weight`` of every row."""
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios)
        longest_ngram = self.longest_ngram
        buckets = len(self.log_ratios) // longest_ngram

        def sum_log_ratios(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, 4 * CACHED_BYTES):
                counts = np.zeros(len(batch), np.int64)
                weights = np.zeros(len(batch))
                for features, offsets in _features(
                    batch["text"], buckets, longest_ngram
                ):
                    counts += np.diff(offsets)
                    weights += np.bincount(
                        offsets_to_row_indices(offsets),
                        broadcast_ratios.value[features],
                        len(batch),
                    )
                yield pa.record_batch(
                    {"key": batch["key"], "n_features": counts, "log_weight": weights}
                )

        texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        return texts.mapInArrow(
            sum_log_ratios,
            "key struct<doc_id: long, text_hash: long>, n_features long, log_weight double",
        )


def select_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labels: int = 1_000_000
) -> DataFrame:
    """Return the ids and texts of documents whose ``doc_id`` occurs in ``labels``, for use as a target corpus.

    Labels are hash-sampled down to at most ``max_labels``. This limits the broadcast size, and no text is shuffled.
    """
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    sample = (
        labels.select("doc_id")
        .filter(sample_key < max_labels)
        .orderBy(sample_key, "doc_id")
        .limit(max_labels)
    )
    return docs.join(F.broadcast(sample), "doc_id", "left_semi").select(
        "doc_id", "text"
    )


def resample(
    docs: DataFrame, model: ImportanceModel, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``log_weight``, the 1-based sampling ``rank`` and ``kept`` for every row.

    Exactly ``size`` rows are kept, or all if there are fewer. It defaults to the number of rows that reach
    the model's cutoff, so clean text is retained. The noise is a hash of the row, so task retries are deterministic.

    Null and empty texts have no n-grams and log weight 0, and long texts are scored in full. Null ids are
    sampled like any others. Identical rows get the same noise and adjacent ranks. Other columns are ignored,
    and empty input gives empty output.
    """
    return _rank_and_sample(docs, model, size, seed).select(
        "key.doc_id", "n_features", "log_weight", "rank", "kept"
    )


def filter_resampled(
    docs: DataFrame, model: ImportanceModel, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the documents kept by ``resample``, unchanged. Identical rows are all dropped if any one of them is."""
    return anti_join_by_key(
        docs,
        materialize(
            _rank_and_sample(docs, model, size, seed)
            .filter(~F.col("kept"))
            .select("key")
        ),
    )


def _rank_and_sample(
    docs: DataFrame, model: ImportanceModel, size: int | None, seed: int
) -> DataFrame:
    weights = materialize(model.weigh(docs))
    if size is None:
        size = weights.filter(F.col("log_weight") >= model.cutoff).count()
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 12) + 0.5) / float(
        1 << 52
    )
    priority = F.col("log_weight") - F.log(-F.log(uniform))
    ranked = with_row_position(
        weights.withColumn("priority", priority), [], [F.desc("priority"), "key"]
    )
    return ranked.withColumns(
        {"rank": F.col("position") + 1, "kept": F.col("position") < size}
    )


def _calibrate_cutoff(weights: DataFrame, target_loss: float) -> int:
    """Return the highest integer cutoff in the allowed range rejecting at most a ``target_loss`` fraction of rows."""
    weight_bin = F.greatest(
        F.least(F.floor("log_weight"), F.lit(HIGHEST_CUTOFF)), F.lit(LOWEST_CUTOFF)
    )
    counts = dict(sorted(weights.groupBy(weight_bin).count().collect()))
    max_rejected = target_loss * sum(counts.values())
    return next(
        (
            cutoff
            for cutoff, cumulative in zip(counts, accumulate(counts.values()))
            if cumulative > max_rejected
        ),
        LOWEST_CUTOFF,
    )


def _features(
    texts: pa.Array, buckets: int, longest_ngram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the bucket indices of all n-grams and their per-text offsets."""
    words, offsets = hash_words(texts, split_punctuation=True)
    is_run_start = run_start_mask(words) | run_start_mask(
        offsets_to_row_indices(offsets)
    )
    words = np.where(
        is_run_start | np.roll(is_run_start, 1), words, _REPEATED_WORD_HASH
    )
    for n in range(1, longest_ngram + 1):
        hashes, ngram_offsets = hash_ngrams(words, offsets, n)
        yield (n - 1) * buckets + ((hashes >> 32) * np.uint64(buckets) >> 32).view(
            np.int64
        ), ngram_offsets


def _count_ngram_buckets(
    docs: DataFrame, buckets: int, longest_ngram: int
) -> np.ndarray:
    """Count n-grams per bucket. Per-task counts are summed by shard on the executors; only totals are collected."""
    total_buckets = buckets * longest_ngram

    def pack_by_shard(counts: np.ndarray) -> list[pa.RecordBatch]:
        nonzero = np.flatnonzero(counts)
        return _COUNTS.pack(
            0, nonzero // _BUCKETS_PER_SHARD, bucket=nonzero, count=counts[nonzero]
        ).to_batches()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total_buckets, np.int64)
        for batch in split_text_batches(batches, 4 * CACHED_BYTES):
            for features, _ in _features(batch["text"], buckets, longest_ngram):
                np.add.at(counts, features, 1)
        yield from pack_by_shard(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total_buckets, np.int64)
        for messages in split_text_batches(batches, CACHED_BYTES, "payload"):
            records = _COUNTS.records(pa.table(messages))
            np.add.at(
                counts, records["bucket"].astype(np.int64), records["count"].copy()
            )
        yield from pack_by_shard(counts)

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_ngrams, MESSAGE_SCHEMA
    )
    totals = _COUNTS.records(
        partial_counts.repartition("target")
        .mapInArrow(merge_counts, MESSAGE_SCHEMA)
        .toArrow()
    )
    return np.bincount(totals["bucket"], totals["count"], total_buckets)
