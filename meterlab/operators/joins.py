"""Skew-resistant joins between a large fact table and tables that grow with it."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 16

# Expected sample rows for a key at the hot-key threshold, enough to estimate its share within a few percent.
SAMPLES_PER_HOT_KEY = 200

# In a small table, such as a micro-batch, every key has a large share. Salting so few rows has no benefit.
MIN_ROWS_PER_SALT = 50

# Approximate number of fact rows a join task can sort without spilling.
SORTED_ROWS_PER_TASK = 2_000_000


class HotKeys(NamedTuple):
    """Hot keys of ``columns``. ``parts`` maps the hash of each hot key to its number of salt buckets."""

    columns: Sequence[str]
    parts: Mapping[int, int]
    table_rows: int = 0


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For a full file scan, this is the size of the files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str = "row_id",
) -> DataFrame:
    """Join ``facts`` to ``dimension``, choosing a strategy that avoids skew from hot keys.

    * If the dimension is small enough, broadcast it so the facts are not shuffled.
    * If the fact keys are small enough to broadcast, as in a micro-batch, prefilter the dimension
      with a semi join.
    * Otherwise replicate the dimension ``SALT_BUCKETS`` times and salt each fact row by the hash of
      its ``spread_by`` column, which is deterministic across task retries. Salting also gives both
      sides a dedicated shuffle, which adaptive query execution needs to split any remaining skew.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or drops facts; it cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    if can_broadcast(fact_keys_df := facts.select(keys)):
        return facts.join(
            dimension.join(F.broadcast(fact_keys_df.distinct()), keys, "left_semi"),
            keys,
            how,
        )
    return _salted_join(facts, dimension, keys, how, spread_by, F.lit(SALT_BUCKETS))


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], share_denominator: int = 100
) -> HotKeys:
    """Find keys with more than ``1 / share_denominator`` of the rows, which also bounds the number of hot keys.

    Hot keys only affect partitioning, so they are estimated from a sample whose size does not grow with ``df``.
    """
    table_rows = df.count()
    sample_df = df.sample(
        min(1.0, SAMPLES_PER_HOT_KEY * share_denominator / max(table_rows, 1)), seed=0
    )
    counts_df = (
        sample_df.select(F.xxhash64(*columns).alias("key")).rollup("key").count()
    )
    key_counts = dict(counts_df.orderBy(F.desc("count")).take(share_denominator + 1))
    sample_size = key_counts.pop(None, 0)
    threshold = max(sample_size / share_denominator, MIN_ROWS_PER_SALT)
    return HotKeys(
        columns,
        {
            key: math.ceil(count / threshold)
            for key, count in key_counts.items()
            if count > threshold
        },
        table_rows,
    )


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    spread_by: str = "row_id",
) -> DataFrame:
    """Left-join a table that is too large to replicate, salting only the hot keys.

    ``hot_keys`` may cover some or all of the join columns. It only affects partitioning and the
    number of tasks, never the result.
    """
    min_partitions = math.ceil(hot_keys.table_rows / SORTED_ROWS_PER_TASK)
    if not hot_keys.parts:
        return _join_with_min_partitions(facts, other, on, "left", min_partitions)
    # Equal numbers of different types hash differently, so cast both sides to the fact table's types.
    key_hash = F.xxhash64(
        *(
            F.col(name).try_cast(facts.schema[name].dataType)
            for name in hot_keys.columns
        )
    )
    bucket_counts = F.map_from_arrays(
        F.lit(list(hot_keys.parts)).cast("array<bigint>"),
        F.lit(list(hot_keys.parts.values())),
    )
    return _salted_join(
        facts,
        other,
        on,
        "left",
        spread_by,
        F.coalesce(bucket_counts[key_hash], F.lit(1)),
        min_partitions,
    )


def _salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    num_buckets: Column,
    min_partitions: int = 0,
) -> DataFrame:
    salted_df = facts.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated_df = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _join_with_min_partitions(
        salted_df, replicated_df, [*keys, "_salt"], how, min_partitions
    ).drop("_salt")


def _join_with_min_partitions(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    min_partitions: int,
) -> DataFrame:
    """Join the tables, repartitioning to ``min_partitions`` if a shuffle is needed and the session setting is lower."""
    if min_partitions > int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ) and not can_broadcast(other):
        facts = facts.repartition(min_partitions, *keys)
        other = other.repartition(min_partitions, *keys)
    return facts.join(other, list(keys), how)
