"""Exact substring deduplication across documents using suffix arrays.

``find_shared_excerpts`` partitions all candidate text into small buckets. Spark deduplicates identical
excerpts, and each bucket gets an enhanced suffix array whose interval tree yields the maximal repeats.
The repeats are then joined back to every occurrence of their excerpts. Oversized buckets, such as one for
a boilerplate phrase that appears in many contexts, are split into windows and rebucketed, so the input
per task does not grow with the corpus.

Texts are processed as UTF-8 bytes, with null treated as empty. Repeats are matched byte for byte and never
cross a text boundary. Rows that share an id count as one document, and rows with a null id are excluded
from matching.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlab.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    run_start_mask,
    to_list_array,
    from_list_array,
    map_groups,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
)
from meterlab.llm.corpus import select_id_and_text, sort_block, assign_blocks
from meterlab.llm.excerpts import BUCKET_BYTES, find_shared_excerpts, split_into_windows
from meterlab.llm.joins import join_skewed_groups
from meterlab.llm.suffix_array import Occurrences, build_interval_tree
from meterlab.llm.workspace import Workspace
from meterlab.storage.scratch import materialize

BLOCK_BYTES = 6 << 20
MAX_BUCKET_BYTES = 2 * BUCKET_BYTES

_REPEAT_FIELDS = ("offsets", "lengths", "groups", "first_docs")
_REPEAT_SCHEMA = "bucket long, digest long, " + ", ".join(
    f"{name} array<long>" for name in _REPEAT_FIELDS
)
_REMOVAL_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_GROUP_SCHEMA = "group_id long, length long, first_doc_id long, doc_id long, start long"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove substrings that also occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the merged ``removed`` spans (``start``, ``end``)
    and the ``kept`` bytes. A byte is removed if it is part of a ``min_length``-byte substring that also occurs
    in the original text of a document with a smaller id. ``kept`` is binary because a span boundary may split
    a multi-byte character.

    Nothing is removed from null, empty or short texts, or from rows with a null id. Duplicate rows are not
    deduplicated against each other. Long texts are not truncated, other columns are ignored, and empty input
    gives empty output. ``block_bytes`` and ``max_bucket_bytes`` bound task memory and do not affect the result.
    """
    return _map_blocks_with_repeats(
        docs,
        min_length,
        block_bytes,
        max_bucket_bytes,
        False,
        _remove_block_repeats,
        _REMOVAL_SCHEMA,
    )


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes shared by two or more documents.

    Each row has the repeat's ``group_id``, ``length`` and ``first_doc_id``, and the ``doc_id`` and ``start`` of
    one occurrence. Edge cases are handled as in ``remove_repeats``. A repeat may be reported as overlapping
    parts if a substring in its middle also occurs elsewhere.
    """
    partial_repeats = _map_blocks_with_repeats(
        docs,
        min_length,
        block_bytes,
        max_bucket_bytes,
        True,
        _list_block_repeats,
        _GROUP_SCHEMA,
    )
    return _merge_partial_repeats(materialize(partial_repeats.distinct()))


def _merge_partial_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge repeats split across buckets: adjacent or overlapping groups with the same documents and relative offsets."""
    origin = F.min(F.struct("doc_id", "start"))["start"].alias("origin")
    origins = materialize(
        occurrences.groupBy("group_id").agg(origin, F.count("*").alias("size"))
    )
    pattern_hash = F.bit_xor(
        F.xxhash64("doc_id", F.col("start") - F.col("origin"))
    ).alias("pattern")
    partial_repeats = (
        join_skewed_groups(occurrences, origins, "group_id", "size")
        .groupBy(*origins.columns, "length")
        .agg(pattern_hash)
    )
    # All parts of a pattern are in one document, so its length bounds the size of the window partition.
    pattern_window = Window.partitionBy("pattern").orderBy("origin", "group_id")
    end = F.col("origin") + F.col("length")
    starts_new_run = F.max(end).over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    ) < F.col("origin")
    runs = partial_repeats.withColumn("is_apart", starts_new_run).withColumn(
        "run", F.count_if("is_apart").over(pattern_window)
    )
    merged = runs.groupBy("pattern", "run", "size").agg(
        F.min_by("group_id", "origin").alias("group_id"),
        (F.max(end) - F.min("origin")).alias("length"),
    )
    return join_skewed_groups(
        occurrences.drop("length"), materialize(merged), "group_id", "size"
    ).select(occurrences.columns)


def _map_blocks_with_repeats(
    docs: DataFrame,
    min_length: int,
    block_bytes: int,
    max_bucket_bytes: int,
    all_repeats: bool,
    block_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``block_func`` to each block's documents, cogrouped with the repeats found in its excerpts."""
    if min_length < 1:
        raise ValueError("a repeat needs at least one byte")
    blocks, shards = assign_blocks(select_id_and_text(docs), block_bytes)
    with Workspace(docs.sparkSession) as workspace:
        excerpts = workspace.store(
            find_shared_excerpts(blocks, shards, min_length),
            options={"compression": "zstd"},
        )
        excerpts = _split_large_buckets(
            workspace, excerpts, min_length, max_bucket_bytes
        )
        distinct_excerpts = excerpts.groupBy("bucket", "digest", "bytes").agg(
            F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc")
        )
        repeats = map_groups(
            distinct_excerpts,
            "bucket",
            partial(_find_repeats, min_length, all_repeats),
            _REPEAT_SCHEMA,
            1 << 17,
        )
        locations = excerpts.select("bucket", "digest", "block", "starts")
        block_repeats = materialize(
            locations.join(repeats, ["bucket", "digest"]).drop("bucket", "digest")
        )
    return (
        blocks.groupBy("block")
        .cogroup(block_repeats.groupBy("block"))
        .applyInArrow(block_func, schema)
    )


def _split_large_buckets(
    workspace: Workspace, excerpts: DataFrame, window_size: int, max_bucket_bytes: int
) -> DataFrame:
    """Split the excerpts of oversized buckets into windows, and add a ``digest`` column to all rows.

    A bucket is oversized if its distinct excerpts total more than ``max_bucket_bytes``.
    """
    sizes = excerpts.select(
        "bucket", F.xxhash64("bytes"), F.length("bytes").alias("size")
    ).distinct()
    large_buckets = workspace.store(
        sizes.groupBy("bucket")
        .agg(F.sum("size").alias("load"))
        .filter(F.col("load") > max_bucket_bytes)
    )
    with_load = join_skewed_groups(excerpts, large_buckets, "bucket", "load", "left")
    windows = split_into_windows(with_load.filter(F.isnotnull("load")), window_size)
    return (
        with_load.filter(F.isnull("load"))
        .drop("load")
        .unionByName(windows)
        .withColumn("digest", F.xxhash64("bytes"))
    )


def _find_repeats(min_length: int, all_repeats: bool, excerpts: pa.Table) -> pa.Table:
    """Find the maximal repeats of each excerpt in a batch of complete buckets.

    If ``all_repeats`` is false, return only the repeats needed to determine which bytes to remove.
    """
    excerpts = excerpts.sort_by([("bucket", "ascending"), ("digest", "ascending")])
    data, offsets = from_binary_array(excerpts["bytes"])
    first_doc, last_doc, digest = (
        excerpts[name].to_numpy() for name in ("first_doc", "last_doc", "digest")
    )
    tree = build_interval_tree(data, offsets, first_doc, last_doc, min_length)

    def find_excerpt_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(offsets, positions, "right") - 1

    # An excerpt that was deduplicated across multiple documents is itself a repeat.
    is_repeat = first_doc < last_doc
    suffix_excerpt_idx = find_excerpt_indices(tree.suffixes)
    if all_repeats:
        tree_repeats = tree.all_occurrences()
        is_repeat[
            suffix_excerpt_idx[
                tree.depth[tree.leaf_parent] == np.diff(offsets)[suffix_excerpt_idx]
            ]
        ] = False
    else:
        tree_repeats = tree.longest_from_earlier(first_doc[suffix_excerpt_idx])
    full_excerpts = Occurrences(
        offsets[:-1], np.diff(offsets), offsets[:-1], first_doc, last_doc
    )
    is_cross_doc = tree_repeats.first_doc < tree_repeats.last_doc
    occurrences = Occurrences(
        *(
            np.append(a[is_cross_doc], b[is_repeat])
            for a, b in zip(tree_repeats, full_excerpts)
        )
    )
    order = np.argsort(occurrences.position)
    position, length, canonical_pos, repeat_first_doc, _ = (
        field[order] for field in occurrences
    )
    excerpt_idx = find_excerpt_indices(position)
    canonical_idx = find_excerpt_indices(canonical_pos)
    group_id = mix64(
        digest[canonical_idx].view(np.uint64)
        + ((canonical_pos - offsets[canonical_idx]) << 32 | length).view(np.uint64)
        * GOLDEN_GAMMA
    )
    fields = (
        position - offsets[excerpt_idx],
        length,
        group_id.view(np.int64) * all_repeats,
        repeat_first_doc,
    )
    list_offsets = np.searchsorted(position, offsets)
    list_columns = {
        name: to_list_array(values, list_offsets)
        for name, values in zip(_REPEAT_FIELDS, fields)
    }
    return pa.table(
        {"bucket": excerpts["bucket"], "digest": digest, **list_columns}
    ).filter(np.diff(list_offsets) > 0)


def _occurrences(
    found: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block-relative start, length, group id and first document of each repeat at each excerpt location."""
    starts, start_offsets = from_list_array(found["starts"])
    excerpt_idx = offsets_to_row_indices(start_offsets)
    list_offsets = from_list_array(found["offsets"])[1]
    counts = np.diff(list_offsets)[excerpt_idx]
    repeat_idx = concat_ranges(list_offsets[excerpt_idx], counts)
    offset, length, group_id, first_doc = (
        from_list_array(found[name])[0][repeat_idx] for name in _REPEAT_FIELDS
    )
    return np.repeat(starts, counts) + offset, length, group_id, first_doc


def _list_block_repeats(docs: pa.Table, found: pa.Table) -> pa.Table:
    docs = sort_block(docs)
    offsets = from_binary_array(docs["text"])[1]
    start, length, group_id, first_doc = _occurrences(found)
    row_idx = np.searchsorted(offsets, start, "right") - 1
    location_columns = {
        "doc_id": docs["doc_id"].take(row_idx),
        "start": start - offsets[row_idx],
    }
    return pa.table(
        {
            "group_id": group_id,
            "length": length,
            "first_doc_id": first_doc,
            **location_columns,
        }
    )


def _remove_block_repeats(docs: pa.Table, found: pa.Table) -> pa.Table:
    docs = sort_block(docs)
    data, offsets = from_binary_array(docs["text"])
    start, length, _, first_doc = _occurrences(found)
    row_idx = np.searchsorted(offsets, start, "right") - 1
    duplicate_idx = np.flatnonzero(
        first_doc < docs["doc_id"].fill_null(0).to_numpy()[row_idx]
    )
    duplicate_idx = duplicate_idx[np.argsort(start[duplicate_idx])]
    start, row_idx, max_end = (
        start[duplicate_idx],
        row_idx[duplicate_idx],
        np.maximum.accumulate((start + length)[duplicate_idx]),
    )
    is_span_start = run_start_mask(row_idx) | (start > np.roll(max_end, 1))
    start = start[is_span_start]
    end = max_end[np.roll(is_span_start, -1)]

    boundaries = np.concatenate(
        [[0], np.column_stack([start, end]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(start, offsets)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays(
                    [
                        start - offsets[row_idx[is_span_start]],
                        end - offsets[row_idx[is_span_start]],
                    ],
                    ["start", "end"],
                ),
                span_offsets,
            ),
            "kept": to_binary_array(
                data[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
            ),
        }
    )
