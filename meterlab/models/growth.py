"""Distributed training of a single regression tree on binned rows.

Nodes too large for one task are split using histograms aggregated across all partitions. The rows of the
smaller nodes are then shuffled once by node, and each task grows its assigned subtrees locally. Deep levels,
whose histograms would be larger than their rows, therefore need no extra job or shuffle. Both phases use
the same split rule, so the tree does not depend on where training switches from distributed to local.

A tree fitted on residuals tends to be unbalanced: each split removes a few rows from one node that stays large
down to the last level. Histograms of large nodes are therefore aggregated per cell of a grid of candidate cuts,
so a split that matches a candidate needs no further job. A miss costs one job but never changes a split.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

from meterlab.models.binned import ROWS_PER_BLOCK, uniform_from_keys
from meterlab.models.totals import (
    Cuts,
    HistogramAccumulator,
    cell_count,
    assign_cells,
    get_feature_slices,
    select_candidate_cuts,
    slice_at_cut,
)

# The root has key 1, and node k has children 2k (left) and 2k + 1 (right). Bins <= ``bin`` go to the left child.
ROOT = 1
MAX_DEPTH = 61
SPLIT_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("feature", "i4"),
        ("bin", "i4"),
        ("rows", "f8", 2),
        ("sums", "f8", 2),
    ]
)

# Histograms with this many bins take under 1 MB, so they fit in a CPU core's cache and keep task results small.
BINS_PER_BATCH = 60_000
MAX_CELLS = 256

# (bins indexed by feature and row, value to fit per row, mask of included rows).
Sample = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SplitRule:
    """Split selection criteria for one tree. Gain is the reduction in the variance of a node's values."""

    bin_counts: Sequence[int]
    max_depth: int
    min_leaf_rows: int
    min_gain: float
    feature_fraction: float
    seed: Sequence[int]

    @property
    def max_cells(self) -> int:
        """The maximum number of cells that candidate cuts may divide the rows into in one job."""
        return min(MAX_CELLS, BINS_PER_BATCH // sum(self.bin_counts))

    def totals(self, bins: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Compute one node's histogram totals: the cumulative row count and value sum at each bin of each feature."""
        accumulator = HistogramAccumulator(self.bin_counts, 1, len(values))
        for block in _chunk_slices(len(values), ROWS_PER_BLOCK):
            accumulator.add(bins[:, block], values[block])
        return accumulator.totals()

    def best_splits(
        self, keys: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of nodes that meet the split criteria and the best split of each (the first on ties)."""
        batches = _chunk_slices(len(keys), math.ceil(BINS_PER_BATCH / totals[0].size))
        batch_indices, splits = zip(
            *(self._best_splits(keys[batch], totals[batch]) for batch in batches)
        )
        return np.concatenate(
            [indices + batch.start for indices, batch in zip(batch_indices, batches)]
        ), np.concatenate(splits)

    def _best_splits(
        self, keys: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left_counts = totals[:, 0]
        left_sums = totals[:, 1]
        right_counts = left_counts[:, -1:] - left_counts
        right_sums = left_sums[:, -1:] - left_sums
        scores = (
            left_sums * right_counts - right_sums * left_counts
        ) ** 2 / np.maximum(left_counts * right_counts, 1)
        is_allowed = (left_counts >= self.min_leaf_rows) & (
            right_counts >= self.min_leaf_rows
        )
        if (num_sampled := math.ceil(self.feature_fraction * len(self.bin_counts))) < (
            num_features := len(self.bin_counts)
        ):
            draws = uniform_from_keys(
                keys[:, None] * num_features + np.arange(num_features), self.seed
            )
            is_allowed &= np.repeat(
                draws < np.sort(draws)[:, [num_sampled]], self.bin_counts, axis=1
            )
        scores *= is_allowed
        best_bins = scores.argmax(axis=1)
        gains = (
            scores[np.arange(len(keys)), best_bins]
            / np.maximum(left_counts[:, -1], 1) ** 2
        )
        indices = np.flatnonzero(
            (gains > 0) & (gains >= self.min_gain) & (keys < 2**self.max_depth)
        )
        best_bins = best_bins[indices]
        feature_offsets = np.cumsum([0, *self.bin_counts])
        splits = np.empty(len(indices), SPLIT_DTYPE)
        splits["key"], splits["feature"] = (
            keys[indices],
            np.searchsorted(feature_offsets, best_bins, "right") - 1,
        )
        splits["bin"] = best_bins - feature_offsets[splits["feature"]]
        splits["rows"] = np.column_stack(
            [left_counts[indices, best_bins], right_counts[indices, best_bins]]
        )
        splits["sums"] = np.column_stack(
            [left_sums[indices, best_bins], right_sums[indices, best_bins]]
        )
        return indices, splits

    def open_children(self, splits: np.ndarray) -> np.ndarray:
        """Return a mask of the children that are within the depth limit and have enough rows to be split again."""
        return (child_keys(splits) < 2**self.max_depth) & (
            splits["rows"] >= 2 * self.min_leaf_rows
        )


def child_keys(splits: np.ndarray) -> np.ndarray:
    return 2 * splits["key"][:, None] + np.arange(2)


def find_key_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(np.append(sorted_keys, 0)[indices] == keys, indices, -1)


def exact_sum_resolution(max_magnitude: float, row_count: int) -> float:
    """Return a power of two such that ``row_count`` multiples of it, each up to ``4 * max_magnitude``, sum exactly."""
    return 2.0 ** (math.frexp(max_magnitude * row_count)[1] - 51)


def sum_arrays(arrays: RDD[np.ndarray]) -> np.ndarray:
    """Sum arrays with a tree reduction, so the driver receives a bounded number regardless of partition count."""
    return arrays.treeReduce(
        np.add, max(1, math.ceil(math.log(arrays.getNumPartitions(), 32)))
    )


def grow_by_levels(
    samples: RDD[Sample], root_totals: np.ndarray, rule: SplitRule
) -> np.ndarray:
    """Grow a tree with one job per level and without shuffling rows. Return its splits sorted by key."""

    def compute_totals(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
        existing_splits = np.concatenate(levels)

        def aggregate_partition(partition: Iterable[Sample]) -> Iterator[np.ndarray]:
            totals = np.zeros((len(keys), *root_totals.shape[1:]))
            for key, rows in _concat_by_key(
                _route_rows_to_nodes(partition, existing_splits, keys)
            ):
                totals[np.searchsorted(keys, key)] = rule.totals(*rows)[0]
            yield totals

        return sum_arrays(samples.mapPartitions(aggregate_partition))

    return _grow_level_wise(ROOT, root_totals, rule, compute_totals)


def grow_tree(
    samples: RDD[Sample],
    cuts: Cuts,
    cell_totals: np.ndarray,
    rule: SplitRule,
    max_task_rows: int,
) -> np.ndarray:
    """Grow a tree from the root's totals per cell of arbitrary ``cuts``. Return its splits sorted by key.

    No task is assigned a subtree with more than ``max_task_rows`` rows.
    """
    top_splits = _grow_top(samples, cuts, cell_totals, rule, max_task_rows)
    is_subtree_root = rule.open_children(top_splits) & (
        top_splits["rows"] <= max_task_rows
    )
    if not is_subtree_root.any():
        return top_splits
    keys = child_keys(top_splits)[is_subtree_root]
    sizes = top_splits["rows"][is_subtree_root]
    num_partitions = min(len(keys), math.ceil(sizes.sum() / max_task_rows))
    rows_by_node = samples.mapPartitions(
        lambda partition: _concat_by_key(
            _route_rows_to_nodes(partition, top_splits, keys)
        )
    )
    if needs_shuffle := max(num_partitions, samples.getNumPartitions()) > 1:
        rows_by_node = rows_by_node.partitionBy(
            num_partitions, _assign_balanced_partitions(keys, sizes, num_partitions).get
        )
    subtrees = rows_by_node.mapPartitions(
        lambda chunks: (
            _grow_subtree(key, *rows, rule) for key, rows in _concat_by_key(chunks)
        )
    )
    splits = np.concatenate([top_splits, *subtrees.collect()])
    if needs_shuffle:
        subtrees.cleanShuffleDependencies()
    return splits[np.argsort(splits["key"])]


def _grow_top(
    samples: RDD[Sample],
    cuts: Cuts,
    cell_totals: np.ndarray,
    rule: SplitRule,
    max_task_rows: int,
) -> np.ndarray:
    """Split the root and all descendants with more than ``max_task_rows`` rows."""
    feature_slices = get_feature_slices(rule.bin_counts)
    ready_nodes = [(ROOT, cuts, cell_totals)]
    node_splits = []
    estimates = {}
    while ready_nodes:
        key, cuts, cell_totals = ready_nodes.pop()
        totals = cell_totals.sum(axis=0)
        _, split = rule.best_splits(np.array([key]), totals[None])
        node_splits.append(split)
        for side in np.flatnonzero(
            rule.open_children(split) & (split["rows"] > max_task_rows)
        ).tolist():
            [(feature, split_bin)] = split[["feature", "bin"]].tolist()
            cumulative_counts = totals[0, feature_slices[feature]]
            # Cuts separated only by empty bins split the rows identically.
            if equivalent_cuts := [
                cut
                for cut in cuts.get(feature, ())
                if cumulative_counts[cut] == cumulative_counts[split_bin]
            ]:
                ready_nodes.append(
                    (
                        2 * key + side,
                        *slice_at_cut(
                            cuts, cell_totals, feature, equivalent_cuts[0], side
                        ),
                    )
                )
            else:
                estimates[2 * key + side] = split["rows"][
                    0, side
                ], _estimate_child_totals(
                    totals, feature_slices[feature], split_bin, side
                )
        if estimates and not ready_nodes:
            ready_nodes = _aggregate_cell_totals(
                samples, np.concatenate(node_splits), estimates, rule
            )
            estimates = {}
    splits = np.concatenate(node_splits)
    return splits[np.argsort(splits["key"])]


def _estimate_child_totals(
    totals: np.ndarray, feature_slice: slice, split_bin: int, side: int
) -> np.ndarray:
    """Estimate a child's totals: exact for the split feature, and copied from the parent for all other features."""
    estimate = totals.copy()
    estimate[:, feature_slice][:, split_bin:] = totals[:, feature_slice][:, [split_bin]]
    if side:
        estimate[:, feature_slice] = (
            totals[:, feature_slice] - estimate[:, feature_slice]
        )
    return estimate


def _aggregate_cell_totals(
    samples: RDD[Sample],
    existing_splits: np.ndarray,
    estimates: dict[int, tuple[float, np.ndarray]],
    rule: SplitRule,
) -> list[tuple[int, Cuts, np.ndarray]]:
    """Compute (key, candidate cuts, exact cell totals) per node in one job, given row counts and estimated totals."""
    sizes = {key: row_count for key, (row_count, _) in estimates.items()}
    num_partitions = samples.getNumPartitions()
    cells_per_row = rule.max_cells / sum(sizes.values())
    cuts = {
        key: (
            select_candidate_cuts(estimate, rule.bin_counts, row_count * cells_per_row)
            if 2 * key < 2**rule.max_depth
            else {}
        )
        for key, (row_count, estimate) in estimates.items()
    }

    def aggregate_partition(partition: Iterable[Sample]) -> Iterator[np.ndarray]:
        accumulators = {
            key: HistogramAccumulator(
                rule.bin_counts, cell_count(cuts[key]), sizes[key] / num_partitions
            )
            for key in cuts
        }
        for key, (bins, values) in _route_rows_to_nodes(
            partition, existing_splits, np.array(list(cuts))
        ):
            accumulators[key].add(bins, values, assign_cells(cuts[key], bins))
        yield np.concatenate(
            [accumulator.totals() for accumulator in accumulators.values()]
        )

    end_offsets = np.cumsum([cell_count(node_cuts) for node_cuts in cuts.values()])
    return list(
        zip(
            cuts,
            cuts.values(),
            np.split(
                sum_arrays(samples.mapPartitions(aggregate_partition)), end_offsets[:-1]
            ),
        )
    )


def _grow_level_wise(
    key: int, totals: np.ndarray, rule: SplitRule, compute_totals: Callable
) -> np.ndarray:
    """Split a node and then its descendants, level by level.

    Uses histogram subtraction: only the smaller child is aggregated, and its sibling is derived from the parent.
    """
    keys, levels = np.array([key]), []
    while True:
        node_indices, splits = rule.best_splits(keys, totals)
        levels.append(splits)
        parents, sides = np.nonzero(rule.open_children(splits))
        if not len(parents):
            return np.concatenate(levels)
        keys = 2 * splits["key"][parents] + sides
        smaller_child_keys = (2 * splits["key"] + splits["rows"].argmin(axis=1))[
            parents
        ]
        unique_keys, inverse_indices = np.unique(
            smaller_child_keys, return_inverse=True
        )
        child_totals = compute_totals(levels, unique_keys)[inverse_indices]
        for larger_index in np.flatnonzero(keys != smaller_child_keys).tolist():
            np.subtract(
                totals[node_indices[parents[larger_index]]],
                child_totals[larger_index],
                out=child_totals[larger_index],
            )
        totals = child_totals


def _grow_subtree(
    key: int, bins: np.ndarray, values: np.ndarray, rule: SplitRule
) -> np.ndarray:
    """Grow the subtree rooted at ``key`` locally from all of its rows, and return its splits."""
    node_keys, row_to_node, row_offsets = (
        np.array([key]),
        np.zeros(len(values), np.intp),
        np.arange(ROWS_PER_BLOCK),
    )
    flat_bins = bins.ravel()

    def compute_totals(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
        nonlocal node_keys
        # Rows already in a leaf are routed through a trailing sentinel split whose child keys match no real node.
        splits = np.append(levels[-1], np.array([(-1, 0, 0, 0, 0)], SPLIT_DTYPE))
        split_indices = find_key_indices(levels[-1]["key"], node_keys) % len(splits)
        feature_offsets, split_bins = splits["feature"][split_indices].astype(
            np.intp
        ) * len(values), splits["bin"][split_indices].astype(bins.dtype)
        node_keys = child_keys(splits).ravel()
        histogram_indices = find_key_indices(keys, node_keys)
        accumulator = HistogramAccumulator(
            rule.bin_counts,
            len(keys),
            splits["rows"].ravel()[histogram_indices >= 0].sum(),
        )
        for block in _chunk_slices(len(values), ROWS_PER_BLOCK):
            node_indices = row_to_node[block]
            is_greater = flat_bins[block.start :].take(
                feature_offsets.take(node_indices) + row_offsets[: len(node_indices)]
            ) > split_bins.take(node_indices)
            np.add((2 * split_indices).take(node_indices), is_greater, out=node_indices)
            row_indices = (
                np.flatnonzero((histogram_indices >= 0).take(node_indices))
                + block.start
            )
            accumulator.add(
                bins.take(row_indices, axis=1),
                values.take(row_indices),
                histogram_indices.take(row_to_node.take(row_indices)),
            )
        return accumulator.totals()

    return _grow_level_wise(key, rule.totals(bins, values), rule, compute_totals)


def _chunk_slices(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


def _route_rows_to_nodes(
    samples: Iterable[Sample], splits: np.ndarray, keys: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Route rows through ``splits`` and yield ``(key, (bins, values))`` chunks for the nodes in ``keys``."""
    conditions = {
        key: condition for key, *condition in splits[["key", "feature", "bin"]].tolist()
    }
    target_keys = set(keys.tolist())
    path_keys = {
        key >> shift for key in target_keys for shift in range(key.bit_length())
    }
    for sample in samples:
        stack = [(ROOT, *sample)]
        while stack:
            key, bins, values, mask = stack.pop()
            # Masks are cheaper than copies until few rows are left.
            if key in target_keys or 16 * np.count_nonzero(mask) < len(mask):
                row_indices = np.flatnonzero(mask)
                bins, values, mask = (
                    bins.take(row_indices, axis=1),
                    values[row_indices],
                    mask[row_indices],
                )
            if key in target_keys:
                yield key, (bins, values)
            elif len(values):
                feature, split_bin = conditions[key]
                is_greater = bins[feature] > split_bin
                children = enumerate((~is_greater, is_greater), 2 * key)
                stack += [
                    (child_key, bins, values, mask & child_mask)
                    for child_key, child_mask in children
                    if child_key in path_keys
                ]


def _concat_by_key(chunks: Iterable[tuple[int, tuple]]) -> Iterator[tuple[int, tuple]]:
    chunks_by_key = defaultdict(list)
    for key, chunk in chunks:
        chunks_by_key[key].append(chunk)
    for key in list(chunks_by_key):
        yield key, tuple(
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks_by_key.pop(key))
        )


def _assign_balanced_partitions(
    keys: np.ndarray, sizes: np.ndarray, num_partitions: int
) -> dict[int, int]:
    """Assign keys, largest first, to the least-loaded partition. Hash partitioning so few keys would cause skew."""
    load_heap = [(0.0, partition_id) for partition_id in range(num_partitions)]
    partition_by_key = {}
    for size, key in sorted(zip(sizes.tolist(), keys.tolist()), reverse=True):
        load, partition_by_key[key] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, partition_by_key[key]))
    return partition_by_key
