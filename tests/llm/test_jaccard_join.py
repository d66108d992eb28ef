import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlab.llm.chosen_path import SIGNATURE_SIZE, ChosenPath
from meterlab.llm.components import connected_components
from meterlab.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from meterlab.llm.queries import near_duplicates
from meterlab.llm.words import hash_words
from meterlab.llm.workspace import Workspace
from tests.helpers import settings, collect_tuples
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_ROWS,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_document_rows,
    split_words,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in (split_words(text) for _, text in rows)
    ]
    adjacency = [[] for _ in rows]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
                if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                    adjacency[i].append(j)
                    adjacency[j].append(i)
    result = []
    for i, (doc_id, _) in enumerate(rows):
        members, frontier = set(), {i}
        while frontier:
            members |= frontier
            frontier = {j for member in frontier for j in adjacency[member]} - members
        canonical_id = min(
            (rows[j][0] for j in members), key=lambda value: (value is None, value)
        )
        result.append(
            (
                doc_id,
                canonical_id,
                len(members),
                len(adjacency[i]),
                canonical_id == doc_id,
            )
        )
    return sort_rows(result)


def test_clusters_and_edges_match_brute_force_with_tiled_buckets(spark, documents):
    rng = random.Random(2)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(120)),
    ]
    texts += [f"{shared_prefix} {generate_text(rng, 40)}" for _ in range(150)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    with settings(spark, NO_BROADCAST_CONF):
        actual = collect_tuples(
            find_near_duplicates(documents(rows), search=ChosenPath(bucket_limit=40))
        )
    assert actual == brute_force_clusters(rows)


def test_dedup_keeps_one_row_per_cluster_with_inclusive_threshold(documents):
    rng = random.Random(3)
    words = [f"n{i}" for i in range(104)]
    long_text = generate_text(rng, 150_000)
    other_words = [word.replace("n", "m") for word in words]
    docs = documents(
        [
            *((1, " ".join(words)), (2, "\n".join(words[:84]).upper())),
            *((3, " ".join(other_words)), (4, " ".join(other_words[:83]))),
            *(
                (5, long_text),
                (6, apply_random_edits(rng, long_text, 100)),
                (7, long_text[: len(long_text) // 2] + generate_text(rng, 75_000)),
            ),
            *((8, "too short"), (9, "Too  short"), (10, "short too"), *EDGE_CASE_ROWS),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_tuples(deduplicated_df, "doc_id")] == [
        None,
        -9005,
        1,
        3,
        4,
        5,
        7,
        8,
        10,
        9001,
        9004,
    ]


def test_near_duplicates_matches_brute_force_on_sample_data(spark, sample_data):
    assert collect_tuples(near_duplicates(spark, sample_data)) == brute_force_clusters(
        read_document_rows(sample_data)
    )


def test_handles_empty_input(documents):
    assert drop_near_duplicates(documents([])).count() == 0


def test_search_repeats_until_target_recall_for_pairs_at_threshold(spark, table):
    rng = np.random.default_rng(4)
    left_signatures, random_signatures = rng.integers(
        1 << 31, size=(2, 1_000, SIGNATURE_SIZE)
    )
    right_signatures = np.where(
        rng.random(left_signatures.shape) < 0.8, left_signatures, random_signatures
    )
    signatures_df = table(
        "node long, signature array<int>",
        enumerate(np.vstack([left_signatures, right_signatures]).tolist()),
    )
    with Workspace(spark) as workspace:
        for target_recall, max_recall in ((0.5, 0.97), (0.999, 1)):
            matched_count = (
                ChosenPath(recall=target_recall, seed=1)
                .buckets(workspace, signatures_df)
                .select("node")
                .distinct()
                .count()
            )
            assert target_recall <= matched_count / 2_000 <= max_recall


def test_finds_connected_components_of_long_chains(spark):
    def to_node_id(position):
        return position * 37 % 101

    edges = (
        spark.range(100)
        .filter("id != 59")
        .select(
            to_node_id(F.col("id")).alias("node"),
            to_node_id(F.col("id") + 1).alias("root"),
        )
    )
    with Workspace(spark) as workspace:
        roots = dict(connected_components(workspace, edges).collect())
    components = [
        [to_node_id(position) for position in positions]
        for positions in (range(60), range(60, 101))
    ]
    assert roots == {
        member: min(component)
        for component in components
        for member in component
        if member != min(component)
    }


@given(st.lists(st.text("aB\0é \n", max_size=40), max_size=6))
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_oversized_buckets_do_not_scan_unrelated_signatures(spark, monkeypatch):
    signature_expr = (
        f"array_repeat(if(id < 20, 0, int(id)), {SIGNATURE_SIZE}) AS signature"
    )
    original_sparse_buckets = ChosenPath._sparse_buckets
    scanned_files = set()

    def record_input_files(search, members):
        scanned_files.update(members.inputFiles())
        return original_sparse_buckets(search, members)

    monkeypatch.setattr(ChosenPath, "_sparse_buckets", record_input_files)
    with Workspace(spark) as workspace:
        signatures_df = workspace.store(
            spark.range(200).selectExpr("id AS node", signature_expr)
        )
        buckets = ChosenPath(bucket_limit=8).buckets(workspace, signatures_df)
        assert {node for (node,) in collect_tuples(buckets, "node")} == set(range(20))
        assert scanned_files and scanned_files.isdisjoint(signatures_df.inputFiles())
