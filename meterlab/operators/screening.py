"""Screening for constant, quasi-constant, duplicate and correlated features."""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.frames import aggregate_features, create_small_df, union_all
from meterlab.operators.moments import compute_moments

QUASI_CONSTANT_VARIANCE = 0.01
EQUALITY_TOLERANCE = 1e-9

# Each correlation needs 11 aggregation buffer fields, and Spark skips whole-stage codegen above 100.
PAIRS_PER_SCAN = 8


def screen_variances(
    df: DataFrame, features: Sequence[str], threshold: float = QUASI_CONSTANT_VARIANCE
) -> DataFrame:
    """Compute the sample ``variance`` per ``feature`` and flag whether it is 0 or below ``threshold``."""
    statistics = {
        name: {
            "value_count": F.count(name),
            "variance": F.var_samp(name),
            "_is_flat": F.min(name) == F.max(name),
        }
        for name in features
    }
    variance = F.when(F.col("_is_flat") & (F.col("value_count") > 1), 0.0).otherwise(
        F.col("variance")
    )
    return aggregate_features(df, statistics).select(
        "feature",
        "value_count",
        variance.alias("variance"),
        F.coalesce(variance == 0, F.lit(False)).alias("is_constant"),
        F.coalesce(variance < threshold, F.lit(False)).alias("is_quasi_constant"),
    )


def screen_duplicates(
    df: DataFrame, features: Sequence[str], tolerance: float = EQUALITY_TOLERANCE
) -> DataFrame:
    """Count the rows on which each pair of features differs, and flag duplicate features.

    The comparison is null-safe. Duplicates must also have the same data type.
    """
    dtypes = dict(df.dtypes)
    names = sorted(features)
    value = F.col("_value")

    def is_mismatch(name: str) -> Column:
        return F.coalesce(
            F.abs(value - F.col(name)) > tolerance, value.isNull() != F.isnull(name)
        )

    # One group per feature keeps the aggregation narrow enough for codegen, unlike one column per pair.
    exploded = F.posexplode(F.array(*names).cast("array<double>")).alias(
        "_index", "_value"
    )
    counts = (
        df.select(exploded, *names)
        .groupBy("_index")
        .agg(*(F.count_if(is_mismatch(name)) for name in names))
    )
    mismatches = Counter(
        {
            (names[index], b): n
            for index, *row in counts.collect()
            for b, n in zip(names, row)
        }
    )
    rows = [
        (a, b, mismatches[a, b], not mismatches[a, b] and dtypes[a] == dtypes[b])
        for a, b in combinations(names, 2)
    ]
    schema = "feature_a string, feature_b string, differing_rows bigint, is_duplicate boolean"
    return create_small_df(df.sparkSession, rows, schema)


def correlate_selected_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Correlate a few selected pairs like ``correlate_pairs``, but in the JVM. Each scan reads only the columns it needs."""

    def build_pair_struct(a: str, b: str) -> Column:
        correlation = F.try_divide(
            F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
        )
        name_cols = (F.lit(a).alias("column_a"), F.lit(b).alias("column_b"))
        return F.struct(
            *name_cols,
            F.regr_count(a, b).alias("pair_rows"),
            correlation.alias("correlation")
        )

    batches = (
        pairs[start : start + PAIRS_PER_SCAN]
        for start in range(0, len(pairs), PAIRS_PER_SCAN)
    )
    return union_all(
        df.agg(F.inline(F.array(*(build_pair_struct(*pair) for pair in batch))))
        for batch in batches
    )


def correlate_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``pair_rows`` where both are present."""
    names = sorted(columns)
    moments = compute_moments(df, names)
    rows = [
        (names[a], names[b], int(moments.rows[a, b]), moments.correlation(a, b))
        for a, b in combinations(range(len(names)), 2)
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, pair_rows bigint, correlation double",
    )
