"""Find maximal repeats in a bounded batch of strings using an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array. These intervals nest to form a tree,
which is built in one stack-based pass over the longest common prefix (LCP) array. An interval's prefix is
always right-maximal. If its suffixes are preceded by different bytes, it is also left-maximal, and is a
*maximal repeat* that occurs at every suffix in the interval (Abouelhoda, Kurtz and Ohlebusch, "Replacing
suffix trees with enhanced suffix arrays", 2004).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from meterlab.llm.arrays import (
    BYTE_MASKS,
    run_start_mask,
    sliding_uint64_view,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

# Sentinel for the preceding byte at the start of a string, or when suffixes have different preceding bytes.
LEFT_DIVERSE = -1

# Seven prefix bytes plus a length byte fit in one 64-bit sort key.
_INITIAL_PREFIX_WIDTH = 7


class Occurrences(NamedTuple):
    """Positions, lengths and document ranges of repeats. ``name`` is a canonical position identifying the repeat."""

    position: np.ndarray
    length: np.ndarray
    name: np.ndarray
    first_doc: np.ndarray
    last_doc: np.ndarray


@dataclass(frozen=True)
class IntervalTree:
    """The LCP interval tree of ``suffixes``. Node 0 is the root; ``leaf_parent`` has one entry per suffix."""

    suffixes: np.ndarray
    leaf_parent: np.ndarray
    depth: np.ndarray
    start: np.ndarray
    end: np.ndarray
    parent: np.ndarray
    byte_before: np.ndarray
    first_doc: np.ndarray
    last_doc: np.ndarray

    def all_occurrences(self) -> Occurrences:
        """Return all occurrences of all maximal repeats."""
        nodes = np.flatnonzero(self._is_maximal())
        sizes = (self.end - self.start)[nodes]
        return self._occurrences(
            concat_ranges(self.start[nodes], sizes), np.repeat(nodes, sizes)
        )

    def longest_from_earlier(self, doc_ids: np.ndarray) -> Occurrences:
        """Return each suffix's longest repeat that also occurs in an earlier document, if that repeat is maximal.

        ``doc_ids`` holds the document id of each suffix. The result covers the same bytes as all occurrences
        of maximal repeats outside their first document, but takes only linear space.
        """
        nodes = np.arange(len(self.depth))
        ancestors = np.where(
            self.first_doc[self.parent] == self.first_doc, self.parent, nodes
        )
        while (ancestors[ancestors] != ancestors).any():
            ancestors = ancestors[ancestors]
        leaf_parents = self.leaf_parent
        nodes = np.where(
            self.first_doc[leaf_parents] < doc_ids,
            leaf_parents,
            self.parent[ancestors[leaf_parents]],
        )
        leaves = np.flatnonzero(self._is_maximal()[nodes])
        return self._occurrences(leaves, nodes[leaves])

    def _is_maximal(self) -> np.ndarray:
        return (self.byte_before == LEFT_DIVERSE) & (self.depth > 0)

    def _occurrences(self, leaves: np.ndarray, nodes: np.ndarray) -> Occurrences:
        canonical_pos = self.suffixes[self.start[nodes]]
        return Occurrences(
            self.suffixes[leaves],
            self.depth[nodes],
            canonical_pos,
            self.first_doc[nodes],
            self.last_doc[nodes],
        )


def build_interval_tree(
    data: np.ndarray,
    offsets: np.ndarray,
    first_doc: np.ndarray,
    last_doc: np.ndarray,
    min_length: int,
) -> IntervalTree:
    """Build the tree of LCP intervals with a common prefix of at least ``min_length`` bytes.

    ``first_doc`` and ``last_doc`` give the range of documents each string comes from. Subtrees whose suffixes
    all have the same preceding byte contain no maximal repeat and are pruned.
    """
    string_idx = offsets_to_row_indices(offsets)
    suffix_lengths = (offsets[1:][string_idx] - np.arange(len(data))).astype(np.int32)
    prev_bytes = np.roll(data, 1).astype(np.int16)
    prev_bytes[offsets[:-1]] = LEFT_DIVERSE
    sorter = _PrefixDoubling(data, suffix_lengths, min_length)
    sorter.refine_to(min_length)
    suffixes = _filter_left_diverse(
        sorter.tied, sorter.ranks[sorter.tied], prev_bytes[sorter.tied]
    )
    sorter.finish_only(suffixes)
    suffixes = suffixes[np.argsort(sorter.ranks[suffixes], kind="stable")]
    lcp = sorter.common_prefixes(suffixes[:-1], suffixes[1:])
    lcp_with_next = np.append(np.where(lcp >= min_length, lcp, 0), 0)[: len(suffixes)]
    return _scan_lcp_intervals(
        suffixes,
        lcp_with_next,
        prev_bytes[suffixes],
        first_doc[string_idx[suffixes]],
        last_doc[string_idx[suffixes]],
    )


class _PrefixDoubling:
    """Sorts the suffixes of multiple strings by prefix doubling. Suffixes never cross a string boundary.

    ``ranks`` orders the suffixes by their first ``width`` bytes. ``tied`` lists, in rank order, the suffixes
    that are at least ``width`` bytes long and share that prefix with another suffix.
    """

    def __init__(self, data: np.ndarray, remaining: np.ndarray, min_length: int):
        self.data, self.remaining = data, remaining
        self.ranks = np.zeros(len(data), np.int32)
        self.tied = np.arange(len(data))
        self.levels = []
        width = min(_INITIAL_PREFIX_WIDTH, min_length)
        prefix_lengths = np.minimum(remaining, width)
        self._sort_ties(
            (sliding_uint64_view(data)[:-1] & BYTE_MASKS[prefix_lengths]).byteswap()
            | prefix_lengths.astype(np.uint64),
            width,
        )

    def refine_to(self, width: int) -> None:
        while self.width < width and len(self.tied):
            step = min(self.width, width - self.width)
            next_ranks = (self.ranks.take(self.tied + step, mode="clip") + 1) * (
                self.remaining[self.tied] > step
            )
            self._sort_ties(
                self.ranks[self.tied].astype(np.int64) << 32 | next_ranks,
                self.width + step,
            )

    def finish_only(self, suffixes: np.ndarray) -> None:
        """Fully sort ``suffixes``, refining only them and the suffixes that start a multiple of ``width`` later."""
        suffix_ends = np.zeros((len(self.data) // self.width + 1, self.width), np.int64)
        suffix_ends.flat[suffixes] = suffixes + self.remaining[suffixes]
        self.tied = self.tied[
            np.maximum.accumulate(suffix_ends).ravel()[self.tied] > self.tied
        ]
        self.refine_to(self.width << 32)

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of fully sorted suffixes, comparing ranks at decreasing widths."""
        max_lcp = np.minimum(self.remaining[left], self.remaining[right])
        lcp = np.zeros(len(left), np.int64)
        for width, ranks in [
            *reversed(self.levels),
            *[(1, self.data)] * (_INITIAL_PREFIX_WIDTH - 1),
        ]:
            lcp += width * (
                ranks.take(left + lcp, mode="clip")
                == ranks.take(right + lcp, mode="clip")
            )
        return np.minimum(lcp, max_lcp)

    def _sort_ties(self, keys: np.ndarray, width: int) -> None:
        order = np.argsort(keys)
        old_ranks = self.ranks[self.tied]
        tied = self.tied[order]
        is_run_start = run_start_mask(keys[order])
        indices = np.arange(len(tied), dtype=np.int32)
        self.ranks = self.ranks.copy()
        self.ranks[tied] = (
            old_ranks
            + np.maximum.accumulate(indices * is_run_start)
            - np.maximum.accumulate(indices * run_start_mask(old_ranks))
        )
        self.tied = tied[
            ~(is_run_start & np.roll(is_run_start, -1))
            & (self.remaining[tied] >= width)
        ]
        self.width = width
        self.levels.append((width, self.ranks))


def _filter_left_diverse(
    suffixes: np.ndarray, group_ids: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    offsets = find_run_offsets(group_ids)
    min_byte, max_byte = (
        ufunc.reduceat(prev_bytes, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    return suffixes[
        np.repeat((min_byte != max_byte) | (min_byte == LEFT_DIVERSE), np.diff(offsets))
    ]


def _scan_lcp_intervals(
    suffixes: np.ndarray,
    lcp_with_next: np.ndarray,
    prev_bytes: np.ndarray,
    first_doc: np.ndarray,
    last_doc: np.ndarray,
) -> IntervalTree:
    """Traverse the LCP intervals bottom-up, merging each child's preceding byte and document range into its parent."""
    limits = np.iinfo(np.int64)
    depths = [0]
    starts = [0]
    ends = [len(suffixes)]
    parents = [0]
    node_prev_bytes = [LEFT_DIVERSE]
    first_docs = [limits.min]
    last_docs = [limits.max]
    leaf_parents, stack = [], [0]
    leaves = zip(
        lcp_with_next.tolist(),
        prev_bytes.tolist(),
        first_doc.tolist(),
        last_doc.tolist(),
    )
    for leaf, (depth, prev_byte, first, last) in enumerate(leaves):
        child, start = None, leaf
        while True:
            node = stack[-1]
            if depth > depths[node]:
                node = len(depths)
                stack.append(node)
                for values, value in zip(
                    (
                        depths,
                        starts,
                        ends,
                        parents,
                        node_prev_bytes,
                        first_docs,
                        last_docs,
                    ),
                    (depth, start, 0, 0, prev_byte, first, last),
                ):
                    values.append(value)
            else:
                if prev_byte != node_prev_bytes[node]:
                    node_prev_bytes[node] = LEFT_DIVERSE
                if first < first_docs[node]:
                    first_docs[node] = first
                if last > last_docs[node]:
                    last_docs[node] = last
            if child is None:
                leaf_parents.append(node)
            else:
                parents[child] = node
            if depth == depths[node]:
                break
            child = stack.pop()
            ends[child] = leaf + 1
            start = starts[child]
            prev_byte = node_prev_bytes[child]
            first = first_docs[child]
            last = last_docs[child]
    columns = (
        leaf_parents,
        depths,
        starts,
        ends,
        parents,
        node_prev_bytes,
        first_docs,
        last_docs,
    )
    return IntervalTree(suffixes, *(np.array(column, np.int64) for column in columns))
