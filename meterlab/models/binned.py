"""Feature binning and packing of rows into compact blocks for tree training."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterlab.frames import pack_columns, unpack_columns

# Sized so that a block's arrays fit in a CPU core's cache.
ROWS_PER_BLOCK = 40_000

# As in MLlib, bin edges are quantiles of a sample of max_bins**2 rows, with this minimum sample size.
MIN_ROWS_FOR_EDGES = 10_000

# The seed MLlib uses for that sample when the model's seed is 0.
_EDGE_SEED = 520798028

# (bins indexed by feature and row, residual per row, hash per training row). Training rows come first.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_bin_edges(
    df: DataFrame,
    ordered_ids: DataFrame,
    row_count: int,
    features: Sequence[str],
    max_bins: int,
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a sample whose size does not grow with ``df``.

    The thresholds match those MLlib computes for rows partitioned and ordered like ``ordered_ids``.
    """
    fraction = min(1.0, max(max_bins**2, MIN_ROWS_FOR_EDGES) / row_count)
    sample_df = df.select("row_id", pack_columns(features).alias("values"))
    if fraction < 1:
        spark = df.sparkSession
        ids_jdf = ordered_ids.select("row_id")._jdf
        # Sample the Java RDD: the Python RDD and DataFrame samplers would select different rows.
        sampled_ids_jdf = spark._jsparkSession.createDataFrame(
            ids_jdf.javaRDD().sample(False, fraction, _EDGE_SEED), ids_jdf.schema()
        )
        id_counts_df = F.broadcast(
            DataFrame(sampled_ids_jdf, spark).groupBy("row_id").count()
        )
        sample_df = (
            sample_df.join(id_counts_df, "row_id")
            .groupBy("row_id", "count")
            .agg(F.min("values").alias("values"))
        )
        sample_df = sample_df.select(
            F.explode(F.array_repeat("values", F.col("count").cast("int"))).alias(
                "values"
            )
        )
    columns = unpack_columns(sample_df.select("values").toArrow()[0].combine_chunks())
    return [
        _quantile_thresholds(column, fraction * row_count, max_bins)
        for column in columns
    ]


def _quantile_thresholds(
    column: np.ndarray, expected_rows: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample, zero-padded to ``expected_rows``, into roughly equal-frequency bins."""
    values, counts = np.unique(column[column != 0], return_counts=True)
    if (zero_count := round(expected_rows) - counts.sum()) > 0:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts, zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    target_count = stride = expected_rows / max_bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            thresholds.append(midpoint)
            target_count += stride
    return np.array(thresholds)


def build_binned_blocks(
    df: DataFrame,
    features: Sequence[str],
    edges: Sequence[np.ndarray],
    is_train: Column,
) -> RDD[Block]:
    """Bin the features and pack all rows of ``df`` into blocks, using ``target`` as the initial residual."""
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        values, *columns = (
            column.combine_chunks() for column in pa.Table.from_batches(batches).columns
        )
        matrix, (targets, hashes, train_mask) = unpack_columns(values), (
            c.to_numpy(zero_copy_only=False) for c in columns
        )
        if not (np.isfinite(matrix).all() and np.isfinite(targets).all()):
            raise ValueError("trees need finite features and targets")
        order = np.argsort(~train_mask, kind="stable")
        bins = np.array(
            [
                np.searchsorted(thresholds, column)
                for thresholds, column in zip(edges, matrix)
            ],
            bin_dtype,
        )
        arrays = {
            "bins": bins.take(order, axis=1),
            "residuals": targets[order],
            "hashes": hashes[train_mask],
        }
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
                yield pack_block(buffer)
                buffer = []
        if buffer:
            yield pack_block(buffer)

    def unpack_block(row: Row) -> Block:
        bins = np.frombuffer(row.bins, bin_dtype).reshape(len(features), -1)
        return bins, np.frombuffer(row.residuals), np.frombuffer(row.hashes, np.uint32)

    projected_df = df.select(
        pack_columns(features).alias("values"),
        F.col("target").cast("double"),
        F.hash("row_id").alias("hash"),
        is_train.alias("is_train"),
    )
    return projected_df.mapInArrow(
        pack_partition, "bins binary, residuals binary, hashes binary"
    ).rdd.map(unpack_block)


def uniform_from_keys(keys: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Hash each key with the seed to a uniform value in [0, 1), so draws are deterministic across task retries."""
    mixed = keys.astype(np.uint64) + np.random.SeedSequence(seed).generate_state(
        1, np.uint64
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed >> 11) / 2.0**53
