"""Near-duplicate detection using a chosen-path similarity join on word shingles.

1. Documents with the same shingles are collapsed into one *node*, so exact duplicates are never compared.
2. ``ChosenPath`` splits the nodes into buckets, which are searched by brute force on 64-byte sketches.
3. Similar nodes are grouped into *chunks*. Each pair of chunks that shares a candidate pair is verified
   exactly with one matrix product. A text is therefore shuffled once per paired chunk rather
   than once per candidate, and a link found by multiple runs is counted once.
4. Clusters are the connected components of the verified links.

Large buckets and groups are split into tiles of bounded size. Tiles emit counts and spanning links, so pairs within
a group are never materialized as rows. There are no false positives; a link is missed with probability <= 1 - recall.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.arrays import (
    to_binary_array,
    from_binary_array,
    map_groups,
    matrix_to_list_array,
    mix64,
    offsets_to_row_indices,
    find_run_offsets,
    split_text_batches,
)
from meterlab.llm.chosen_path import SIGNATURE_SIZE, ChosenPath
from meterlab.llm.components import connected_components
from meterlab.llm.corpus import row_key, text_or_empty
from meterlab.llm.joins import (
    join_sparse,
    join_skewed_groups,
    to_keyed_rows,
    anti_join_by_key,
)
from meterlab.llm.words import CACHED_BYTES, hash_shingles
from meterlab.llm.workspace import Workspace
from meterlab.storage.scratch import materialize

CHUNK_SHINGLES = 1 << 18

_SKETCH_BITS = 4
_MATRIX_CELLS = 1 << 22
_FINGERPRINT_SCHEMA = "key struct<doc_id: long, text_hash: long>, node long, shingles long, signature array<int>, sketch binary"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` for every row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold of
    ``search``. ``n_links`` counts the other rows linked to a row, including exact duplicates. A cluster is a
    connected component; its row with the smallest id is ``kept`` and provides the ``class_id``.

    A text with too few words is a single shingle, so it matches only the same words, and null, empty and
    blank texts form one cluster. Long texts are compared in full. Null ids sort last in their cluster. Identical
    rows are linked and get the same result. Other columns are ignored, and empty input gives empty output.
    """
    return _cluster_near_duplicates(docs, shingle_words, search).select(
        "key.doc_id", "class_id", "class_size", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, even among identical rows, with columns unchanged."""
    key_counts = (
        _cluster_near_duplicates(docs, shingle_words, search)
        .filter("class_size > 1")
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    unique_docs = anti_join_by_key(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_sparse(to_keyed_rows(docs), repeated_keys, "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, search: ChosenPath
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.store(
            texts.mapInArrow(
                partial(_compute_fingerprints, shingle_words, search.seed),
                _FINGERPRINT_SCHEMA,
            )
        )
        min_key = F.min(F.struct(F.isnull("key.doc_id"), "key")).alias("first")
        node_columns = [
            F.first(name).alias(name) for name in ("shingles", "signature", "sketch")
        ]
        nodes = workspace.store(
            fingerprints.groupBy("node").agg(
                min_key, F.count("*").alias("copies"), *node_columns
            )
        )

        buckets = search.buckets(workspace, nodes)
        chunks = _assign_candidate_chunks(workspace, buckets, nodes, search)
        links = workspace.store(
            _verify_candidates(workspace, texts, buckets, chunks, shingle_words, search)
        )
        roots = connected_components(workspace, links.select("node", "root"))

        node_stats = nodes.select("node", "first", "copies").join(
            links.groupBy("node").sum("links").toDF("node", "links"), "node", "left"
        )
        members = workspace.store(
            node_stats.filter("copies > 1 OR links > 0")
            .join(roots, "node", "left")
            .withColumns(
                {
                    "root": F.coalesce("root", "node"),
                    "links": F.col("copies") - 1 + F.zeroifnull("links"),
                }
            )
        )
        clusters = workspace.store(
            members.groupBy("root").agg(
                F.min("first").alias("leader"), F.sum("copies").alias("size")
            )
        )
        members = workspace.store(
            join_skewed_groups(members, clusters, "root", "size").drop("root", "first")
        )
        canonical_key = F.coalesce("leader.key", "key")
        return materialize(
            join_skewed_groups(
                fingerprints.select("key", "node"), members, "node", "copies", "left"
            ).select(
                "key",
                canonical_key["doc_id"].alias("class_id"),
                F.coalesce("size", F.lit(1)).alias("class_size"),
                F.zeroifnull("links").alias("n_links"),
                (canonical_key == F.col("key")).alias("kept"),
            )
        )


def _compute_fingerprints(
    shingle_words: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's node id (a digest of its shingles), MinHash signature and b-bit MinHash sketch."""
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 64, size=SIGNATURE_SIZE, dtype=np.uint64
        )
        | 1
    )
    for batch in split_text_batches(batches, 2 * CACHED_BYTES):
        shingles, offsets = hash_shingles(batch["text"], shingle_words)
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(shingles * factor, offsets[:-1])
                for factor in multipliers
            ]
        )
        signatures = mix64(min_hashes).astype(np.int32)
        sketches = np.hstack(
            [np.packbits(signatures >> bit & 1, axis=1) for bit in range(_SKETCH_BITS)]
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "node": np.add.reduceat(shingles, offsets[:-1]).view(np.int64),
                "shingles": np.diff(offsets),
                "signature": matrix_to_list_array(signatures),
                "sketch": to_binary_array(
                    sketches.ravel(), np.arange(len(batch) + 1) * sketches.shape[1]
                ),
            }
        )


def _split_buckets_into_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Split each bucket into parts of about ``part_size`` members and create a ``tile`` for every pair of parts."""
    num_parts = F.ceil(F.col("size") / part_size)
    part = F.pmod(F.xxhash64("node", "path"), num_parts)
    other_part = F.col("other")
    tile = F.xxhash64("path", F.least(part, other_part), F.greatest(part, other_part))
    tiled = members.withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    return tiled.withColumns(
        {"tile": tile, "side": F.sign(part - other_part).cast("byte")}
    ).drop("path", "size", "other")


def _iter_tile_sides(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile. Rows with ``side`` 0 belong to both sides."""
    side = table["side"].to_numpy()
    rows = np.arange(len(table))
    for start, end in pairwise(find_run_offsets(table["tile"].to_numpy()).tolist()):
        left = right = rows[start:end]
        if side[start]:
            left = left[side[start:end] < 0]
            right = right[side[start:end] > 0]
        if len(left) and len(right):
            yield left, right


def _find_sketch_matches(
    min_agreement: int, table: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's left rows, right rows and a mask of the pairs whose sketches reach ``min_agreement``."""
    words = from_binary_array(table["sketch"])[0].copy().view(np.uint64)
    bit_planes = words.reshape(len(table), _SKETCH_BITS, -1).transpose(1, 2, 0).copy()
    for left, right in _iter_tile_sides(table):
        mismatches = 0
        for left_bits, right_bits in zip(
            bit_planes.take(left, axis=2), bit_planes.take(right, axis=2)
        ):
            mismatches = mismatches | (left_bits[:, :, None] ^ right_bits[:, None, :])
        yield left, right, np.bitwise_count(mismatches).sum(
            axis=0, dtype=np.uint8
        ) <= SIGNATURE_SIZE - min_agreement


def _assign_candidate_chunks(
    workspace: Workspace, buckets: DataFrame, nodes: DataFrame, search: ChosenPath
) -> DataFrame:
    """Assign a ``chunk`` to each node with candidates, grouping by smallest candidate and splitting large groups."""
    min_agreement = search.min_agreement()
    sentinel = np.iinfo(np.int64).max

    def find_min_candidates(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        min_candidate = np.full(len(node), sentinel)
        for left, right, is_match in _find_sketch_matches(min_agreement, table):
            is_match &= node[left, None] != node[right]
            min_candidate[left] = np.where(is_match, node[right], sentinel).min(axis=1)
            min_candidate[right] = np.where(is_match, node[left, None], sentinel).min(
                axis=0
            )
        return pa.table({"node": node, "home": np.minimum(node, min_candidate)}).filter(
            min_candidate != sentinel
        )

    tiles = _split_buckets_into_tiles(
        buckets.join(nodes.select("node", "sketch"), "node"), search.bucket_limit
    )
    min_candidates = map_groups(
        tiles, "tile", find_min_candidates, "node long, home long"
    )
    load = F.greatest("shingles", F.lit(CHUNK_SHINGLES // search.bucket_limit)).alias(
        "load"
    )
    details = nodes.select("node", "first.key", "copies", "sketch", load)
    candidates = workspace.store(
        min_candidates.groupBy("node")
        .agg(F.min("home").alias("home"))
        .join(details, "node")
    )
    chunk_counts = workspace.store(
        candidates.groupBy("home").agg(
            F.ceil(F.sum("load") / CHUNK_SHINGLES).alias("parts")
        )
    )
    chunk = F.xxhash64("home", F.pmod("node", "parts")).alias("chunk")
    return workspace.store(
        join_skewed_groups(candidates, chunk_counts, "home", "parts").select(
            "node", "key", "copies", "sketch", chunk
        )
    )


def _verify_candidates(
    workspace: Workspace,
    texts: DataFrame,
    buckets: DataFrame,
    chunks: DataFrame,
    shingle_words: int,
    search: ChosenPath,
) -> DataFrame:
    """Check exact Jaccard similarity within each chunk and between chunks that share a candidate pair."""
    min_agreement = search.min_agreement()

    def find_chunk_pairs(table: pa.Table) -> pa.Table:
        chunk_ids, chunk_index = np.unique(
            table["chunk"].to_numpy(), return_inverse=True
        )
        pairs = [np.zeros(0, np.int64)]
        for left, right, is_match in _find_sketch_matches(min_agreement, table):
            src, dst = np.nonzero(
                is_match & (chunk_index[left, None] != chunk_index[right])
            )
            if len(src):
                pairs.append(
                    np.unique(
                        chunk_index[left[src]] * len(chunk_ids)
                        + chunk_index[right[dst]]
                    )
                )
        src, dst = np.divmod(np.unique(np.concatenate(pairs)), len(chunk_ids))
        return pa.table(
            {
                "chunk": chunk_ids[np.append(src, dst)],
                "other": chunk_ids[np.append(dst, src)],
            }
        )

    tiles = _split_buckets_into_tiles(
        buckets.join(chunks.select("node", "sketch", "chunk"), "node"),
        search.bucket_limit,
    )
    chunk_pairs = map_groups(tiles, "tile", find_chunk_pairs, "chunk long, other long")
    chunk_pairs = workspace.store(
        chunk_pairs.union(chunks.select("chunk", "chunk")).distinct()
    )
    chunk = F.col("chunk")
    other_chunk = F.col("other")
    candidates = (
        join_sparse(texts, chunks.drop("sketch"), "inner").drop("key").distinct()
    )
    tiled = candidates.join(chunk_pairs, "chunk").select(
        F.xxhash64(F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)).alias(
            "tile"
        ),
        ((chunk > other_chunk).cast("byte") - (chunk < other_chunk).cast("byte")).alias(
            "side"
        ),
        *("node", "copies", "text"),
    )
    verify = partial(_compute_exact_links, shingle_words, search.threshold)
    return map_groups(tiled, "tile", verify, "node long, links long, root long")


def _compute_exact_links(
    shingle_words: int, threshold: float, table: pa.Table
) -> pa.Table:
    """For each linked node in a tile, return its linked row count and its smallest connected node in that tile."""
    shingles, offsets = hash_shingles(table["text"], shingle_words)
    shingle_sets = [
        np.sort(shingles[start:end]) for start, end in pairwise(offsets.tolist())
    ]
    shingle_sets = [tokens[find_run_offsets(tokens)[:-1]] for tokens in shingle_sets]
    sizes = np.array([len(tokens) for tokens in shingle_sets])
    node = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    link_counts = np.zeros(len(node), np.int64)
    root = node.copy()
    for left, right in _iter_tile_sides(table):
        overlap = _intersection_sizes(
            [shingle_sets[row] for row in left],
            None if left is right else [shingle_sets[row] for row in right],
        )
        is_linked = (
            overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
        ) & (left[:, None] != right)
        link_counts[left], link_counts[right] = (
            is_linked @ copies[right],
            copies[left] @ is_linked,
        )
        src, dst = np.nonzero(is_linked)
        src, dst = left[src], right[dst]
        while (root[src] != root[dst]).any():
            np.minimum.at(root, src, root[dst])
            np.minimum.at(root, dst, root[src])
    return pa.table({"node": node, "links": link_counts, "root": root}).filter(
        link_counts > 0
    )


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray] | None
) -> np.ndarray:
    """Return pairwise intersection sizes between ``left`` and ``right``, or within ``left`` if ``right`` is None."""
    sets = left + (right or [])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    doc_freq = np.diff(find_run_offsets(tokens[order]))
    # A token that occurs in only one set contributes to no intersection, so it needs no column.
    rows = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])[order][
        np.repeat(doc_freq > 1, doc_freq)
    ]
    columns = offsets_to_row_indices(np.append(0, np.cumsum(doc_freq[doc_freq > 1])))
    overlap = np.zeros((len(left), len(right or left)))
    max_columns = max(1, _MATRIX_CELLS // len(sets))
    for start, end in pairwise(find_run_offsets(columns // max_columns).tolist()):
        matrix = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        matrix[rows[start:end], columns[start:end] - columns[start]] = 1
        overlap += matrix[: len(left)] @ matrix[-overlap.shape[1] :].T
    return overlap
