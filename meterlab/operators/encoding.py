"""Fitted feature transforms: rare-label grouping, target encoding, one-hot encoding and standard scaling.

Fitted state is a DataFrame keyed by ``by``, so one aggregation fits every meter type, and it is
applied with size-aware lookup joins. Label transforms are fitted on *label totals*, a table with the
``rows`` and ``target_sum`` of each label, so they all share a single scan of the source data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.frames import aggregate_features
from meterlab.operators.distributions import weighted_moments
from meterlab.operators.joins import join_dimension
from meterlab.operators.ranking import with_row_position
from meterlab.storage.scratch import materialize

RARE_LABEL = "Rare"
RARE_SHARE_THRESHOLD = 0.05

# Columns with at most this many distinct labels keep all of them, regardless of frequency.
LOW_CARDINALITY_THRESHOLD = 10


def aggregate_label_totals(
    df: DataFrame, keys: Sequence[str], target: str | Column
) -> DataFrame:
    """Aggregate the row count (``rows``) and ``target_sum`` for each combination of ``keys``."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.sum(target).alias("target_sum")
    )


def compute_label_shares(
    totals: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Return totals per group and label, with each label's ``share`` of non-null rows and the ``label_count``."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("rows", "target_sum")
        if name in totals.columns
    )
    label_totals = (
        totals.filter(F.isnotnull(column)).groupBy(*by, column).agg(*sum_exprs)
    )
    group_totals = label_totals.groupBy(*by).agg(
        F.sum("rows").alias("_all_rows"), F.count("*").alias("label_count")
    )
    joined_df = join_dimension(label_totals, group_totals, by, spread_by=column)
    return joined_df.withColumn("share", F.col("rows") / F.col("_all_rows")).drop(
        "_all_rows"
    )


def fit_frequent_labels(
    totals: DataFrame,
    by: Sequence[str],
    column: str,
    min_share: float = RARE_SHARE_THRESHOLD,
) -> DataFrame:
    """Return the labels in each group that are frequent enough not to be grouped as ``Rare``."""
    return (
        compute_label_shares(totals, by, column)
        .filter(_is_frequent(min_share))
        .select(*by, column)
    )


def pool_rare_labels(
    totals: DataFrame,
    by: Sequence[str],
    column: str,
    min_share: float = RARE_SHARE_THRESHOLD,
) -> DataFrame:
    """Return totals per group and label, with infrequent labels renamed to ``Rare``."""
    label = F.when(_is_frequent(min_share), F.col(column)).otherwise(RARE_LABEL)
    return (
        compute_label_shares(totals, by, column)
        .withColumn(column, label)
        .drop("share", "label_count")
    )


def group_rare_labels(
    df: DataFrame, frequent_df: DataFrame, column: str, spread_by: str = "row_id"
) -> DataFrame:
    """Replace labels not in ``frequent_df``, including unseen ones, with ``Rare``. Nulls are preserved."""
    flagged_df = join_dimension(
        df,
        frequent_df.withColumn("_frequent", F.lit(True)),
        frequent_df.columns,
        spread_by=spread_by,
    )
    label = F.when(F.col("_frequent") | F.isnull(column), F.col(column)).otherwise(
        RARE_LABEL
    )
    return flagged_df.withColumn(column, label).select(df.columns)


def fit_target_encoding(
    totals: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the unsmoothed target mean (``code``) per group, ``feature`` and ``label``."""
    unpivoted_df = totals.unpivot(
        [*by, "rows", "target_sum"], list(columns), "feature", "label"
    )
    return (
        unpivoted_df.filter(F.isnotnull("label"))
        .groupBy(*by, "feature", "label")
        .agg((F.sum("target_sum") / F.sum("rows")).alias("code"))
    )


def apply_target_encoding(
    df: DataFrame,
    encodings: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    spread_by: str = "row_id",
) -> DataFrame:
    """Replace the labels in ``columns`` with their target encodings. Unseen labels become null."""
    for column in columns:
        lookup_df = encodings.filter(F.col("feature") == column).select(
            *by, F.col("label").alias(column), "code"
        )
        joined_df = join_dimension(
            df,
            lookup_df.withColumnRenamed("code", "_code"),
            [*by, column],
            spread_by=spread_by,
        )
        df = joined_df.withColumn(column, F.col("_code")).select(df.columns)
    return df


def fit_scaler(df: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` and population standard deviation (``std``) per group and ``feature``.

    A constant feature gets ``std`` 1 and its own value as the mean, so it scales to exactly 0.
    """

    def build_stat_exprs(name: str) -> dict[str, Column]:
        is_constant = F.min(name) == F.max(name)
        return {
            "mean": F.when(is_constant, F.min(name).cast("double")).otherwise(
                F.avg(name)
            ),
            "std": F.when(is_constant, 1.0).otherwise(F.stddev_pop(name)),
        }

    return aggregate_features(
        df, {name: build_stat_exprs(name) for name in features}, by
    )


def fit_scaler_on_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a scaler like ``fit_scaler``, using the ``weight`` of each ``value`` per group and ``feature``."""
    population_std = F.sqrt(F.col("squares") / F.col("value_count"))
    std = F.when(F.col("minimum") == F.col("maximum"), 1.0).otherwise(population_std)
    return weighted_moments(counts, [*by, "feature"]).select(
        *by, "feature", "mean", std.alias("std")
    )


def apply_scaler(
    df: DataFrame,
    scaler: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    spread_by: str = "row_id",
) -> DataFrame:
    """Standardize each feature as (value - mean) / std. Features of unfitted groups become null."""
    stats_df = scaler.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("feature") == name, F.col(stat))).alias(
                f"_{stat}_{name}"
            )
            for name in features
            for stat in ("mean", "std")
        )
    )
    scaled_cols = {
        name: (F.col(name) - F.col(f"_mean_{name}")) / F.col(f"_std_{name}")
        for name in features
    }
    return (
        join_dimension(df, stats_df, by, spread_by=spread_by)
        .withColumns(scaled_cols)
        .select(df.columns)
    )


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct labels with their ``label_index`` in code point order and the total ``label_count``."""
    indexed_df = with_row_position(df.select(column).dropna().distinct(), [], [column])
    index, count = (F.col(name).cast("int") for name in ("position", "group_size"))
    return materialize(
        indexed_df.select(
            column, index.alias("label_index"), count.alias("label_count")
        )
    )


def one_hot_encode(
    df: DataFrame, vocabulary: DataFrame, column: str, spread_by: str = "row_id"
) -> DataFrame:
    """Add each row's ``label_index`` and ``indicators``, a one-hot array over the vocabulary."""
    index = F.col("label_index")
    leading_zeros, trailing_zeros = (
        F.array_repeat(F.lit(0), count)
        for count in (index, F.col("label_count") - index - 1)
    )
    indicators = F.concat(leading_zeros, F.lit([1]), trailing_zeros).alias("indicators")
    return join_dimension(df, vocabulary, column, spread_by=spread_by).select(
        *df.columns, index, indicators
    )


def crosstab(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the row ``count`` for every combination of ``key`` and ``column``, including zero counts.

    Each key is exploded to one row per vocabulary index, which avoids both a cross join and
    collecting the labels to the driver.
    """
    vocabulary = fit_vocabulary(df, column).drop("label_count")
    label_indexes = F.posexplode(F.array_repeat(F.lit(0), vocabulary.count())).alias(
        "label_index", "_zero"
    )
    grid_df = join_dimension(
        df.select(key).distinct().select(key, label_indexes),
        vocabulary,
        "label_index",
        spread_by=key,
    )
    counts_df = grid_df.join(df.groupBy(key, column).count(), [key, column], "left")
    return counts_df.select(key, column, F.coalesce("count", "_zero").alias("count"))


def _is_frequent(min_share: float) -> Column:
    return (F.col("share") >= min_share) | (
        F.col("label_count") <= LOW_CARDINALITY_THRESHOLD
    )
