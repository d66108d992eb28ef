"""Ordering and numbering rows without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlab.frames import union_with_label
from meterlab.storage.scratch import materialize


def with_row_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the row counts of the preceding partitions. Range boundaries
    are sampled, so the partitions are materialized before counting. ``order_by`` must have no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    # This window runs over one count per range partition, not over the full data.
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned_df.groupBy(*by, "_slice")
        .count()
        .select(
            *by,
            "_slice",
            (
                F.sum("count").over(group_window.orderBy("_slice")) - F.col("count")
            ).alias("_offset"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*by, "_slice").orderBy(*order_by)
    )
    return partitioned_df.join(offsets, [*by, "_slice"]).select(
        *df.columns, (F.col("_offset") + row_number - 1).alias("position"), "group_size"
    )


def head_and_tail(df: DataFrame, order_by: str, count: int) -> DataFrame:
    """Return the first and last ``count`` rows ordered by a unique column, with their ``side`` and ``position``."""
    sort_orders = {"head": F.asc(order_by), "tail": F.desc(order_by)}
    head_tail_df = union_with_label(
        "side",
        {side: df.orderBy(order).limit(count) for side, order in sort_orders.items()},
    )
    position = F.row_number().over(Window.partitionBy("side").orderBy(order_by))
    return head_tail_df.select("side", position.alias("position"), *df.columns)
