"""Join helpers that minimize shuffling of document text and handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.bloom import BloomFilter
from meterlab.llm.corpus import row_key
from meterlab.operators.joins import can_broadcast

# Once the N largest groups are broadcast, no remaining group holds more than 1/N of the rows.
MAX_BROADCAST_GROUPS = 10_000


def join_sparse(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join a wide ``df`` on the ``key`` column to a materialized ``lookup`` that matches a minority of its rows.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise a Bloom filter of bounded
    size selects the rows that may match, and only those are shuffled.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"notes keep or drop rows; they cannot be joined by {how!r}")
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), "key", how)
    candidates, unmatched = BloomFilter.of_keys(lookup).split(df)
    joined = candidates.join(lookup, "key", how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with all its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def anti_join_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` matches a ``key`` in the materialized ``excluded_keys``, keeping all columns."""
    return join_sparse(to_keyed_rows(docs), excluded_keys, "left_anti").select("row.*")


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, on: str, size_column: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to materialized per-group aggregates whose ``size_column`` holds the group size.

    Aggregates for the largest groups are broadcast, so rows with skewed keys stay spread across the cluster.
    """
    if can_broadcast(groups):
        return df.join(F.broadcast(groups), on, how)
    largest_groups = F.broadcast(
        groups.orderBy(F.desc(size_column), on).limit(MAX_BROADCAST_GROUPS)
    )
    return df.join(largest_groups, on).unionByName(
        df.join(largest_groups, on, "left_anti").join(groups, on, how)
    )
