"""Exact deduplication by two-pass Bloom filtering, using only DataFrame functions.

The first pass adds the hash of every text to a counting Bloom filter and keeps the counters that were
hit twice. The second pass probes that filter. Rows that miss it are guaranteed unique and skip the
shuffle; only the remaining candidates are shuffled and compared by SHA-256.

Texts are duplicates if they match after removing ASCII whitespace, with null treated as empty. The row
with the most code points is kept, with ties broken by smallest id, nulls last.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.bloom import MAX_WORDS, BloomFilter
from meterlab.llm.corpus import WHITESPACE, text_or_empty
from meterlab.llm.joins import join_skewed_groups
from meterlab.storage.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Null, empty and blank texts form one group, and long texts are hashed in full. Identical rows each
    count towards ``group_size`` and get the same result. Other columns are ignored, and empty input
    gives empty output. ``max_filter_words`` limits the broadcast size and does not affect the result.
    """
    fingerprints = materialize(
        docs.select(_fingerprint().alias("key"), _dedup_sort_key().alias("precedence"))
    )
    candidates, unique = BloomFilter.of_repeated_keys(
        fingerprints, max_filter_words
    ).split(fingerprints)
    groups = candidates.groupBy("key").agg(
        F.min("precedence").alias("winner"), F.count("*").alias("group_size")
    )
    duplicates = materialize(groups.filter(F.col("group_size") > 1))
    annotated = join_skewed_groups(
        candidates, duplicates, "key", "group_size", "left"
    ).unionByName(unique, allowMissingColumns=True)
    canonical = F.coalesce("winner", "precedence")
    return annotated.select(
        "precedence.doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical == F.col("precedence")).alias("kept"),
        F.col("key").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, even among identical rows, with all columns unchanged.

    Each task shuffles only its top-ranked row per group, so a large group never ends up in a single partition.
    """
    rows = docs.select(
        _fingerprint().alias("key"),
        _dedup_sort_key().alias("precedence"),
        F.struct("*").alias("row"),
    )
    candidates, unique = BloomFilter.of_repeated_keys(rows, max_filter_words).split(
        rows
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("precedence"))
    deduplicated = candidates.withColumn("place", row_number).filter(
        F.col("place") == 1
    )
    return unique.select("row").union(deduplicated.select("row")).select("row.*")


def _fingerprint() -> Column:
    # Six byte-wise replacements are several times faster than one regular expression.
    return F.sha2(
        reduce(
            lambda text, char: F.replace(text, F.lit(char)), WHITESPACE, text_or_empty()
        ),
        256,
    )


def _dedup_sort_key() -> Column:
    """Return a sort key that orders the row to keep before its duplicates."""
    doc_id = F.col("doc_id")
    return F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        doc_id.isNull().alias("no_id"),
        doc_id,
    )
