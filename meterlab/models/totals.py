"""Cumulative histograms of binned rows, per tree node or per grid cell defined by a node's candidate cuts.

A cumulative histogram ("totals") holds the row count and value sum up to each bin of each feature.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np

# An accumulator with this many cells fits in a CPU core's cache.
_CACHED_CELLS = 2**15

# Each cut costs a comparison per row.
_MAX_CUTS = 24

# Maps each feature to the ascending bins after which it is cut. Each combination of the resulting ranges is a cell.
Cuts = Mapping[int, Sequence[int]]


class HistogramAccumulator:
    """Accumulates ``num_histograms`` histograms block by block. ``rows`` is the estimated row count.

    The sum and count are packed into a complex number, so one addition updates both. When rows far outnumber
    bin combinations, features are grouped into joint histograms so that they also share that addition.
    """

    def __init__(self, bin_counts: Sequence[int], num_histograms: int, rows: float):
        self._bin_counts, self._groups = bin_counts, []
        max_joint_bins = max(*bin_counts, min(rows / 8, _CACHED_CELLS) / num_histograms)
        for feature in sorted(
            range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True
        ):
            eligible_groups = (
                group
                for group in self._groups
                if math.prod(self._shape([feature, *group])) <= max_joint_bins
            )
            if group := next(eligible_groups, None):
                group.insert(0, feature)
            else:
                self._groups.append([feature])
        width = max(math.prod(self._shape(group)) for group in self._groups)
        self._cells = np.zeros((len(self._groups), num_histograms, width), complex)

    def add(
        self, bins: np.ndarray, values: np.ndarray, histogram_ids: np.ndarray | int = 0
    ) -> None:
        width = self._cells.shape[2]
        weights = values + 1j
        offsets = np.multiply(histogram_ids, width, dtype=np.intp)
        index_dtype = np.min_scalar_type(width)
        for (first_feature, *other_features), cells in zip(self._groups, self._cells):
            joint_bins = bins[first_feature]
            for feature in other_features:
                joint_bins = (
                    np.multiply(
                        joint_bins, self._bin_counts[feature], dtype=index_dtype
                    )
                    + bins[feature]
                )
            np.add.at(cells.ravel(), offsets + joint_bins, weights)

    def totals(self) -> np.ndarray:
        """Return each histogram's cumulative row count and value sum at every bin of every feature."""
        slices = get_feature_slices(self._bin_counts)
        totals = np.empty((self._cells.shape[1], 2, sum(self._bin_counts)))
        for group, cells in zip(self._groups, self._cells):
            remaining = cells[:, : math.prod(self._shape(group))]
            for feature in group:
                marginal = remaining
                if feature != group[-1]:
                    joint = remaining.reshape(
                        len(remaining), self._bin_counts[feature], -1
                    )
                    marginal = joint.sum(axis=2)
                    remaining = joint.sum(axis=1)
                cumulative = marginal.cumsum(axis=1)
                totals[:, 0, slices[feature]], totals[:, 1, slices[feature]] = (
                    cumulative.imag,
                    cumulative.real,
                )
        return totals

    def _shape(self, group: Sequence[int]) -> list[int]:
        return [self._bin_counts[feature] for feature in group]


def get_feature_slices(bin_counts: Sequence[int]) -> list[slice]:
    """Return each feature's slice of a histogram's bin axis."""
    return [
        slice(end - size, end)
        for size, end in zip(bin_counts, np.cumsum(bin_counts).tolist())
    ]


def cell_count(cuts: Cuts) -> int:
    return math.prod(len(cut_bins) + 1 for cut_bins in cuts.values())


def assign_cells(cuts: Cuts, bins: np.ndarray) -> np.ndarray:
    """Return the grid cell index of each row."""
    cell_ids = np.zeros(bins.shape[1], np.min_scalar_type(cell_count(cuts)))
    for feature, cut_bins in cuts.items():
        cell_ids *= len(cut_bins) + 1
        for cut_bin in cut_bins:
            cell_ids += (bins[feature] > cut_bin).view(np.uint8)
    return cell_ids


def slice_at_cut(
    cuts: Cuts, cell_totals: np.ndarray, feature: int, cut_bin: int, side: int
) -> tuple[Cuts, np.ndarray]:
    """Return the remaining cuts and per-cell totals on one ``side`` of a cut: 0 for lower, 1 for upper."""
    cut_bins = cuts[feature]
    cut_index = cuts[feature].index(cut_bin)
    grid = cell_totals.reshape(
        *(len(feature_cuts) + 1 for feature_cuts in cuts.values()), -1
    )
    subgrid = np.split(grid, [cut_index + 1], list(cuts).index(feature))[side]
    return {
        **cuts,
        feature: cut_bins[cut_index + 1 :] if side else cut_bins[:cut_index],
    }, subgrid.reshape(-1, *cell_totals.shape[1:])


def select_candidate_cuts(
    totals: np.ndarray, bin_counts: Sequence[int], max_cells: float
) -> Cuts:
    """Greedily select cuts by gain relative to grid growth, using ``totals`` to estimate the node's histogram."""
    cuts, candidates = {}, []

    def add_candidate(feature: int, first_bin: int, cumulative: np.ndarray) -> None:
        (counts, sums), (total_count, total_sum) = cumulative, cumulative[:, -1]
        gains = (sums * total_count - total_sum * counts) ** 2 / np.maximum(
            counts * (total_count - counts) * total_count, 1
        )
        if gains[best_bin := int(gains.argmax())] > 0:
            candidates.append(
                (float(gains[best_bin]), feature, first_bin, best_bin + 1, cumulative)
            )

    def growth_factor(feature: int) -> float:
        return 1 + 1 / (len(cuts.get(feature, ())) + 1)

    for feature, feature_slice in enumerate(get_feature_slices(bin_counts)):
        add_candidate(feature, 0, totals[:, feature_slice])
    for _ in range(_MAX_CUTS):
        max_growth = max_cells / cell_count(cuts)
        candidates = sorted(
            (c for c in candidates if growth_factor(c[1]) <= max_growth),
            key=lambda c: c[0] / math.log(growth_factor(c[1])),
        )
        if not candidates:
            break
        _, feature, first_bin, num_left_bins, cumulative = candidates.pop()
        cuts[feature] = sorted([*cuts.get(feature, ()), first_bin + num_left_bins - 1])
        add_candidate(feature, first_bin, cumulative[:, :num_left_bins])
        add_candidate(
            feature,
            first_bin + num_left_bins,
            cumulative[:, num_left_bins:] - cumulative[:, [num_left_bins - 1]],
        )
    return cuts
