"""Partition the repeated passages of a corpus into small buckets so that equal strings are co-located.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* is the half-window
within it whose prefix has the smallest hash, so equal windows have equal anchors, and adjacent
windows usually share one (winnowing: Schleimer, Wilkerson and Aiken, 2003).

The first pass shuffles only anchor fingerprints. An anchor found in just one document rules out all its
windows, which prunes most of the text. Every other anchor is bucketed by the position of its first occurrence.
Consecutive anchors of a duplicated passage therefore share a bucket and are shuffled as one *excerpt*.
Fingerprint collisions only produce extra excerpts; they do not affect correctness.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    run_start_mask,
    sliding_uint64_view,
    to_list_array,
    from_list_array,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    chunk_row_ranges,
    find_run_offsets,
)
from meterlab.llm.corpus import sort_block
from meterlab.llm.parcels import MESSAGE_SCHEMA, Topic, map_messages_by_target

# A bucket covers one page of the text where its anchors first occur. To keep its size near BUCKET_BYTES, it
# covers only one line for more frequent anchors, and a single anchor for the most frequent.
BUCKET_BYTES = 1 << 19
_PAGE_BYTES = 1 << 14
_LINE_BYTES = 1 << 10

_WINDOWS_PER_BATCH = 1 << 16
_NO_ANCHOR = -1

_ANCHORS = Topic("anchors", mark="u4", line="u2", count="u2", is_shared="?")
_BUCKETS = Topic("buckets", mark="u4", bucket="i8")
_EXCERPT_BASE_SCHEMA = (
    "bytes binary, block long, starts array<long>, first_doc long, last_doc long"
)


class _AnchorRuns(NamedTuple):
    """Runs of windows in a block that share an anchor. ``key`` packs the anchor's shard and 32-bit fingerprint."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


def find_shared_excerpts(
    blocks: DataFrame, num_shards: int, window_size: int
) -> DataFrame:
    """Return excerpts covering every window found in multiple documents. Equal windows get the same ``bucket``.

    Equal excerpts within a ``block`` are merged into one row, with their ``starts`` in the block's concatenated
    texts and the ``first_doc`` and ``last_doc`` that contain them.
    """

    def emit_anchors(key: tuple, docs: pa.Table) -> pa.Table:
        docs = sort_block(docs)
        data, offsets = from_binary_array(docs["text"])
        runs = _find_anchor_runs(
            data, offsets, docs["doc_id"].is_valid().to_numpy(), window_size, num_shards
        )
        order = np.argsort(runs.key)
        group_offsets = find_run_offsets(runs.key[order])
        first, last = (
            ufunc.reduceat(order, group_offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        # Align each text to a page boundary so that short texts are never split across pages.
        page_starts = (
            lengths_to_offsets(-(-np.diff(offsets) // _PAGE_BYTES)) * _PAGE_BYTES
        )
        return _ANCHORS.pack(
            key[0].as_py(),
            runs.key[first] >> 32,
            mark=runs.key[first].astype(np.uint32),
            line=(
                ((page_starts - offsets)[runs.row[first]] + runs.start[first])
                // _LINE_BYTES
            ).astype(np.uint16),
            count=np.minimum(np.diff(group_offsets), np.iinfo(np.uint16).max),
            is_shared=runs.row[first] != runs.row[last],
        )

    def extract_excerpts(key: tuple, docs: pa.Table, inbox: pa.Table) -> pa.Table:
        docs = sort_block(docs)
        data, offsets = from_binary_array(docs["text"])
        runs = _find_anchor_runs(
            data, offsets, docs["doc_id"].is_valid().to_numpy(), window_size, num_shards
        )
        assignments, shard_ids = _BUCKETS.unpack(inbox)
        shared_keys = np.append(
            shard_ids << 32 | assignments["mark"], np.iinfo(np.int64).max
        )
        index = np.searchsorted(shared_keys, runs.key)
        hit = shared_keys[index] == runs.key
        start, end, row, bucket = (
            runs.start[hit],
            runs.end[hit],
            runs.row[hit],
            assignments["bucket"][index[hit]],
        )
        is_start = (
            run_start_mask(bucket) | run_start_mask(row) | (start != np.roll(end, 1))
        )
        start, end = start[is_start], end[np.roll(is_start, -1)] + window_size - 1
        text = data.tobytes()
        excerpts = pa.array(
            [text[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()
        ).dictionary_encode()
        order = np.argsort(excerpts.indices.to_numpy(), kind="stable")
        group_offsets = find_run_offsets(excerpts.indices.to_numpy()[order])
        doc_ids = docs["doc_id"].fill_null(0).to_numpy()[row[is_start][order]]
        return pa.table(
            {
                "bucket": bucket[is_start][order[group_offsets[:-1]]],
                "bytes": excerpts.dictionary,
                "block": np.full(len(group_offsets) - 1, key[0].as_py(), np.int64),
                "starts": to_list_array(start[order], group_offsets),
                "first_doc": doc_ids[group_offsets[:-1]],
                "last_doc": doc_ids[group_offsets[1:] - 1],
            }
        )

    buckets = map_messages_by_target(
        _assign_buckets,
        blocks.groupBy("block").applyInArrow(emit_anchors, MESSAGE_SCHEMA),
    )
    cogrouped = blocks.groupBy("block").cogroup(buckets.groupBy("target"))
    return cogrouped.applyInArrow(
        extract_excerpts, f"bucket long, {_EXCERPT_BASE_SCHEMA}"
    )


def split_into_windows(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Split excerpts into single windows, each with its own bucket, and pre-aggregate equal windows within a block."""

    def split_batch(batch: pa.RecordBatch) -> pa.Table:
        data, offsets = from_binary_array(batch["bytes"])
        window_counts = np.diff(offsets) - window_size + 1
        source_rows = np.repeat(np.arange(len(batch)), window_counts)
        shifts = concat_ranges(0, window_counts)
        window_bytes = sliding_window_view(data, window_size)[
            offsets[source_rows] + shifts
        ]
        windows = to_binary_array(
            window_bytes.ravel(), np.arange(len(window_bytes) + 1) * window_size
        ).dictionary_encode()
        starts, list_offsets = from_list_array(batch["starts"].take(source_rows))
        window_ids = offsets_to_row_indices(list_offsets)
        locations = {
            name: batch[name].take(source_rows[window_ids])
            for name in ("block", "first_doc", "last_doc")
        }
        merged = (
            pa.table(
                {
                    **locations,
                    "window": windows.indices.take(window_ids),
                    "start": starts + shifts[window_ids],
                }
            )
            .group_by(["window", "block"], use_threads=False)
            .aggregate([("start", "list"), ("first_doc", "min"), ("last_doc", "max")])
            .rename_columns(
                {
                    "start_list": "starts",
                    "first_doc_min": "first_doc",
                    "last_doc_max": "last_doc",
                }
            )
        )
        return merged.set_column(0, "bytes", windows.dictionary.take(merged["window"]))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(from_binary_array(batch["bytes"])[1]) * np.diff(
                from_list_array(batch["starts"])[1]
            )
            for start, end in chunk_row_ranges(sizes, BUCKET_BYTES):
                yield from split_batch(batch[start:end]).to_batches()

    return excerpts.mapInArrow(split_batches, _EXCERPT_BASE_SCHEMA).withColumn(
        "bucket", F.xxhash64(F.lit(window_size), "bytes")
    )


def _assign_buckets(shard: int, inbox: pa.Table) -> Iterator[pa.Table]:
    """Send each block the bucket assignments for its anchors that occur in more than one document."""
    anchors, block_ids = _ANCHORS.unpack(inbox)
    keys = np.sort(
        anchors["mark"].astype(np.uint64) << 32
        | np.arange(len(anchors), dtype=np.uint64)
    )
    order = keys.astype(np.uint32)
    group_offsets = find_run_offsets(keys >> 32)
    first = order[group_offsets[:-1]]
    block_counts = np.diff(group_offsets)
    counts = np.add.reduceat(
        anchors["count"][order].astype(np.int64), group_offsets[:-1]
    )
    line = block_ids[first] << 16 | anchors["line"][first]
    # The two lowest bits encode the bucket type (page, line or anchor) so that their ids cannot collide.
    buckets = np.select(
        [counts <= BUCKET_BYTES // _PAGE_BYTES, counts <= BUCKET_BYTES // _LINE_BYTES],
        [line // (_PAGE_BYTES // _LINE_BYTES) << 2, line << 2 | 1],
        (shard << 32 | anchors["mark"][first].astype(np.int64)) << 2 | 2,
    )
    is_shared = (block_counts > 1) | anchors["is_shared"][first]
    shared_rows = order[np.repeat(is_shared, block_counts)]
    yield _BUCKETS.pack(
        shard,
        block_ids[shared_rows],
        mark=anchors["mark"][shared_rows],
        bucket=buckets.repeat(block_counts * is_shared),
    )


def _find_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    is_eligible: np.ndarray,
    window_size: int,
    num_shards: int,
) -> _AnchorRuns:
    anchor_size = (window_size + 1) // 2
    num_candidates = window_size - anchor_size + 1
    sizes = np.diff(offsets)
    window_counts = np.maximum(sizes - window_size + 1, 0) * is_eligible
    is_excluded = np.repeat(
        np.tile([False, True], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )
    uint64_view = sliding_uint64_view(np.append(data, np.zeros(window_size, np.uint8)))

    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int32)]
    for low in range(0, len(data), _WINDOWS_PER_BATCH):
        high = min(low + _WINDOWS_PER_BATCH, len(data))
        # Pack the hash into the high 32 bits and the position into the low 32, so the minimum also gives the argmin.
        keys = (
            uint64_view[low : high + num_candidates - 1]
            | ~BYTE_MASKS[min(anchor_size, 8)]
        ) * GOLDEN_GAMMA
        keys &= ~BYTE_MASKS[4]
        keys |= np.arange(low, high + num_candidates - 1, dtype=np.uint64)
        anchor_positions = _sliding_minimum(keys, num_candidates).astype(np.int32)
        anchor_positions[is_excluded[low:high]] = _NO_ANCHOR
        run_starts = np.flatnonzero(run_start_mask(anchor_positions))
        starts.append(run_starts + low)
        anchors.append(anchor_positions[run_starts])

    start = np.concatenate([*starts, [len(data)]])
    anchor = np.concatenate(anchors)
    valid_runs = np.flatnonzero(anchor != _NO_ANCHOR)
    anchor = anchor[valid_runs].astype(np.int64)
    hashes = np.zeros(len(valid_runs), np.uint64)
    for byte_offset in range(0, anchor_size, 8):
        hashes = mix64(
            hashes
            + (
                uint64_view[anchor + byte_offset]
                & BYTE_MASKS[min(anchor_size - byte_offset, 8)]
            )
        )
    key = ((hashes >> 32) % num_shards << 32 | hashes & BYTE_MASKS[4]).view(np.int64)
    return _AnchorRuns(
        start[valid_runs],
        start[valid_runs + 1],
        np.searchsorted(offsets, anchor, "right") - 1,
        key,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
