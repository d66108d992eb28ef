"""Missing value imputation by time series interpolation, from a donor series, or with group medians."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.functions.clock import EPOCH, epoch_seconds
from meterlab.operators.distributions import group_medians, count_values
from meterlab.operators.joins import join_dimension
from meterlab.operators.spline import spline_fill
from meterlab.storage.scratch import materialize

FILL_METHODS = ("carry", "linear", "cubic")


def fill_gaps(
    df: DataFrame, keys: Sequence[str], methods: Mapping[str, str], time_col: str = "ts"
) -> DataFrame:
    """Fill the nulls in each time series, using the method given for each column.

    * ``carry`` forward-fills the last known value.
    * ``linear`` interpolates linearly in time between the nearest known values.
    * ``cubic`` interpolates with a not-a-knot cubic spline through all known values, falling back to
      linear interpolation if there are fewer than four.

    Every method fills leading and trailing nulls with the nearest known value. A column that is all
    null within a series stays null. ``df`` must have at most one row per series and timestamp, as
    produced by ``hourly_grid``, which also bounds memory per task. All methods share one shuffle.
    """
    if unknown := set(methods.values()) - set(FILL_METHODS):
        raise ValueError(
            f"unknown fill methods {sorted(unknown)}; choose from {FILL_METHODS}"
        )
    # If cubic interpolation already requires NumPy, run linear interpolation there too.
    numpy_methods = ("linear", "cubic") if "cubic" in methods.values() else ()
    if window_fills := {
        name: method for name, method in methods.items() if method not in numpy_methods
    }:
        df = _fill_with_windows(df, keys, window_fills, time_col)
    if spline_fills := {
        name: method for name, method in methods.items() if method in numpy_methods
    }:
        df = _fill_with_splines(df, keys, spline_fills, time_col)
    return df


def _fill_with_windows(
    df: DataFrame, keys: Sequence[str], methods: Mapping[str, str], time_col: str
) -> DataFrame:
    partition_by = ", ".join(f"`{key}`" for key in keys)

    def get_nearest_non_null(window_func: str, value: str) -> Column:
        # IGNORE NULLS is only available in SQL, and finds both neighbours in a single sorted pass.
        return F.expr(
            f"{window_func}({value}) IGNORE NULLS OVER (PARTITION BY {partition_by} ORDER BY `{time_col}`)"
        )

    def fill_column(name: str, method: str) -> Column:
        prev_value = get_nearest_non_null("lag", f"`{name}`")
        next_value = get_nearest_non_null("lead", f"`{name}`")
        if method == "carry":
            return F.coalesce(name, prev_value, next_value)
        observed_at = f"if(`{name}` IS NULL, NULL, _second)"
        start = get_nearest_non_null("lag", observed_at)
        end = get_nearest_non_null("lead", observed_at)
        interpolated = prev_value + (next_value - prev_value) * F.try_divide(
            F.col("_second") - start, end - start
        )
        return F.coalesce(name, interpolated, prev_value, next_value)

    seconds_df = df.withColumn("_second", epoch_seconds(F.col(time_col)))
    return seconds_df.withColumns(
        {name: fill_column(name, method) for name, method in methods.items()}
    ).drop("_second")


def _fill_with_splines(
    df: DataFrame, keys: Sequence[str], methods: Mapping[str, str], time_col: str
) -> DataFrame:
    """Interpolate in NumPy. A spline depends on every known point, so window functions cannot express it.

    Series are processed in batches. ``applyInArrow`` would make one round trip to Python per series,
    which dominates the runtime for short series such as the weather data of a request.
    """

    def fill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, series_ids in _rebatch_by_series(batches, keys):
            seconds = (
                table[time_col].to_numpy() - np.datetime64(EPOCH)
            ) / np.timedelta64(1, "s")
            for name, method in methods.items():
                values = spline_fill(
                    series_ids, seconds, table[name].to_numpy(), cubic=method == "cubic"
                )
                table = table.set_column(
                    table.column_names.index(name),
                    name,
                    pa.array(values, from_pandas=True),
                )
            yield from table.to_batches()

    cast_df = df.withColumns({name: F.col(name).cast("double") for name in methods})
    return (
        cast_df.repartition(*keys)
        .sortWithinPartitions(*keys, time_col)
        .mapInArrow(fill_partition, cast_df.schema)
    )


def _rebatch_by_series(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to series boundaries, yielding each table with a series ID per row."""
    buffered, series_ids = [], None
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        key_changes = [
            np.diff(
                pc.rank(table[key], tiebreaker="dense").to_numpy().astype(int),
                prepend=0,
            )
            for key in keys
        ]
        series_ids = np.cumsum(np.any(key_changes, axis=0))
        last_series_start = int(np.searchsorted(series_ids, series_ids[-1]))
        yield table.slice(0, last_series_start), series_ids[:last_series_start]
        buffered = table.slice(last_series_start).to_batches()
        series_ids = series_ids[last_series_start:]
    if buffered:
        yield pa.Table.from_batches(buffered), series_ids


def copy_from_donor(
    df: DataFrame, column: str, key: str, donor_col: str, align_on: Sequence[str]
) -> DataFrame:
    """Overwrite ``column`` with the value from the donor series referenced by ``donor_col``.

    Rows are matched on ``align_on``, usually the timestamp. A row keeps its own value if the donor has
    none, and ``from_donor`` flags the copied values. Only a donor's original values are copied, so
    copying is not transitive. Rows without a donor bypass the join. ``df`` is read three times, so
    materialize it first.
    """
    donor_values_df = df.where(F.col(column).isNotNull()).select(
        F.col(key).alias(donor_col), *align_on, F.col(column).alias("_offered")
    )
    with_donor_df = (
        df.where(F.col(donor_col).isNotNull())
        .join(donor_values_df, [donor_col, *align_on], "left")
        .withColumns(
            {
                column: F.coalesce("_offered", column),
                "from_donor": F.col("_offered").isNotNull(),
            }
        )
    )
    without_donor_df = df.where(F.col(donor_col).isNull()).withColumn(
        "from_donor", F.lit(False)
    )
    return without_donor_df.unionByName(with_donor_df.drop("_offered"))


def fill_with_group_medians(
    df: DataFrame, column: str, passes: Sequence[str], spread_by: str
) -> DataFrame:
    """Impute nulls with the group median, trying each grouping column in ``passes`` in order.

    Each pass includes the values imputed by earlier passes. Its medians are materialized, which keeps
    the query plan from doubling with every pass and gives the lookup join an accurate size estimate.
    """
    for group_col in passes:
        medians = materialize(
            group_medians(count_values(df, column, [group_col]), [group_col])
        )
        joined_df = join_dimension(df, medians, group_col, spread_by=spread_by)
        df = joined_df.withColumn(column, F.coalesce(column, "median")).select(
            df.columns
        )
    return df
