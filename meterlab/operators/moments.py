"""Single-pass means, variances and covariances for all pairs of columns.

These are sufficient statistics for correlations and linear models. With k columns, SQL would need
about 3 * k^2 aggregates, far more than Spark's code generation handles well. Instead, each task
reduces its rows to k-by-k matrices with NumPy, and Spark merges the partial results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.frames import pack_columns, unpack_columns

_CELL_SCHEMA = "group bigint, a bigint, b bigint, rows double, mean_a double, mean_b double, squares double, products double"


class Moments(NamedTuple):
    """Pairwise statistics as square matrices. Cell (a, b) covers the rows where columns a and b are both present.

    ``means`` and ``squares`` hold the mean and sum of squared deviations of column a over those rows.
    ``products`` holds the sum of cross-products of deviations. ``squares`` is exactly 0 for a constant column.
    """

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> Moments:
        return cls(*np.zeros((4, num_columns, num_columns)))

    @classmethod
    def of(cls, columns: np.ndarray) -> Moments:
        """Compute the moments of a batch, given as one array per column with NaN for missing values."""
        moments = cls.empty(len(columns))
        present = ~np.isnan(columns)
        columns_by_mask = defaultdict(list)
        for index, mask in enumerate(present):
            columns_by_mask[mask.tobytes()].append(index)
        for left, right in combinations_with_replacement(columns_by_mask.values(), 2):
            both_present = present[left[0]] & present[right[0]]
            if both_present.any():
                sides = [
                    (indexes, *_centre(columns[indexes].compress(both_present, axis=1)))
                    for indexes in (left, right)
                ]
                for (indexes_a, means, deviations_a), (indexes_b, _, deviations_b) in (
                    sides,
                    sides[::-1],
                ):
                    block = np.ix_(indexes_a, indexes_b)
                    moments.rows[block] = both_present.sum()
                    moments.means[block] = means
                    moments.squares[block] = (deviations_a**2).sum(
                        axis=1, keepdims=True
                    )
                    moments.products[block] = deviations_a @ deviations_b.T
        return moments

    def pooled_with(self, other: Moments) -> Moments:
        """Merge the moments of two disjoint sets of rows (Chan, Golub and LeVeque)."""
        total_rows = self.rows + other.rows
        weight = other.rows / np.maximum(total_rows, 1)
        delta = other.means - self.means
        return Moments(
            total_rows,
            self.means + delta * weight,
            self.squares + other.squares + delta * delta * self.rows * weight,
            self.products + other.products + delta * delta.T * self.rows * weight,
        )

    def correlation(self, a: int, b: int) -> float | None:
        """Return the Pearson correlation, or None if either column is constant over their shared rows."""
        denominator = np.sqrt(self.squares[a, b]) * np.sqrt(self.squares[b, a])
        return (
            float(np.clip(self.products[a, b] / denominator, -1, 1))
            if denominator > 0
            else None
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of numeric columns over all rows."""
    return compute_group_moments(df, columns, F.lit(0)).get(
        0, Moments.empty(len(columns))
    )


def compute_group_moments(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, Moments]:
    """Compute moments per ``group``, a low-cardinality integer key such as meter type or fold."""
    packed_df = df.select(
        group.cast("long").alias("_group"), pack_columns(columns).alias("_values")
    )
    moments = defaultdict(lambda: Moments.empty(len(columns)))
    for key, a, b, *statistics in _merge_partial_moments(
        packed_df.mapInArrow(_reduce_partition, _CELL_SCHEMA)
    ).collect():
        for matrix, statistic in zip(moments[key], statistics, strict=True):
            matrix[a, b] = statistic
    return dict(moments)


def _centre(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return means and deviations. Shifting by the first value keeps both exact for a constant column."""
    offsets = columns - columns[:, :1]
    mean_offsets = offsets.mean(axis=1, keepdims=True)
    return columns[:, :1] + mean_offsets, offsets - mean_offsets


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        groups = batch["_group"].to_numpy(zero_copy_only=False)
        values = unpack_columns(batch["_values"])
        for key in np.unique(groups):
            moments = Moments.of(values.compress(groups == key, axis=1))
            totals[key] = totals[key].pooled_with(moments) if key in totals else moments
    for key, (row_counts, means, squares, products) in totals.items():
        a, b = np.nonzero(row_counts)
        matrices = {
            "rows": row_counts,
            "mean_a": means,
            "mean_b": means.T,
            "squares": squares,
            "products": products,
        }
        yield pa.record_batch(
            {"group": np.full(len(a), key), "a": a, "b": b}
            | {n: m[a, b] for n, m in matrices.items()}
        )


def _merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    """Merge per-partition moments, shifting by the largest partition's means to avoid catastrophic cancellation."""
    cell_window = Window.partitionBy("group", "a", "b")
    anchored_df = partials_df.withColumns(
        {
            f"anchor_{side}": F.max_by(f"mean_{side}", "rows").over(cell_window)
            for side in "ab"
        }
    )
    row_count = F.col("rows")
    delta_a, delta_b = (
        F.col(f"mean_{side}") - F.col(f"anchor_{side}") for side in "ab"
    )

    def compute_correction(left: Column, right: Column) -> Column:
        return F.sum(row_count * left * right) - F.sum(row_count * left) * F.sum(
            row_count * right
        ) / F.sum(row_count)

    return anchored_df.groupBy("group", "a", "b").agg(
        F.sum(row_count),
        F.max("anchor_a") + F.sum(row_count * delta_a) / F.sum(row_count),
        F.sum("squares") + compute_correction(delta_a, delta_a),
        F.sum("products") + compute_correction(delta_a, delta_b),
    )
