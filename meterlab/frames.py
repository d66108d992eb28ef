"""Small helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FEATURES_PER_SCAN = 10


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted coefficients, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def settled(report_df: DataFrame) -> DataFrame:
    """Materialize a report on the driver. Use only with one row per column, rule or model, never per record."""
    return create_small_df(
        report_df.sparkSession, report_df.collect(), report_df.schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def pack_columns(columns: Iterable[str]) -> Column:
    """Pack numeric columns into one array of doubles, which transfers to Python much faster than separate columns."""
    return F.array(*(F.col(name).cast("double") for name in columns))


def unpack_columns(arrays: pa.ListArray) -> np.ndarray:
    """Unpack a batch of ``pack_columns`` rows into one array per column, with NaN for missing values."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), -1)
        .T.copy()
    )


def explode_named_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that unpivots one wide row into one row per name in ``rows``.

    This lets reports compute statistics for all columns in a single aggregation and still return
    one row per column.
    """
    structs = [
        F.struct(
            F.lit(name).alias(label_col),
            *(value.alias(key) for key, value in fields.items())
        )
        for name, fields in rows.items()
    ]
    return F.inline(F.array(*structs))


def aggregate_by_label(
    df: DataFrame,
    label_col: str,
    aggregations: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute named sets of aggregations in one pass, returning one row per group and name."""
    return df.groupBy(*by).agg(explode_named_rows(label_col, aggregations))


def aggregate_features(
    df: DataFrame,
    aggregations: Mapping[str, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregate_by_label`` to a wide materialized table, one batch of features per scan.

    Spark skips whole-stage codegen for aggregations with over 100 buffer fields. Each scan reads only
    the columns it needs, so multiple scans are cheaper than losing codegen.
    """
    items = list(aggregations.items())
    batches = (
        dict(items[start : start + FEATURES_PER_SCAN])
        for start in range(0, len(items), FEATURES_PER_SCAN)
    )
    return union_all(aggregate_by_label(df, "feature", batch, by) for batch in batches)
