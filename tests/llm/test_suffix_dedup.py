import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from meterlab.llm.arrays import from_binary_array
from meterlab.llm.queries import repeated_passages
from meterlab.llm.suffix_array import build_interval_tree
from meterlab.llm.suffix_dedup import remove_repeats, find_repeat_groups
from tests.helpers import settings, collect_tuples
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    EDGE_CASE_ROWS,
    apply_random_edits,
    sort_rows,
    generate_text,
    read_document_rows,
)


def brute_force_substring_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = sort_rows((doc_id, (text or "").encode()) for doc_id, text in rows)
    first_doc_by_window = {}
    result = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(text[start : start + min_length], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        removed_spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result.append(
            (
                doc_id,
                len(text),
                removed_spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sort_rows(result)


@hypothesis_settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "ab" * 4]), min_size=1, max_size=9),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 12),
)
def test_interval_tree_contains_all_occurrences_of_maximal_repeats(parts, min_length):
    strings = ["".join(part) for part in parts]
    data, offsets = from_binary_array(pa.array(strings))
    occurrences_by_substring = defaultdict(list)
    for text, offset in zip(strings, offsets.tolist()):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:end]].append(
                    (
                        offset + start,
                        text[:start][-1:] or offset,
                        text[end:][:1] or offset,
                    )
                )
    expected = [
        (len(substring), [occurrence[0] for occurrence in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[1] for occurrence in occurrences}) > 1
        and len({occurrence[2] for occurrence in occurrences}) > 1
    ]
    doc_ids = np.arange(len(strings))
    groups = defaultdict(list)
    for position, length, group_id, _, _ in zip(
        *build_interval_tree(
            data, offsets, doc_ids, doc_ids, min_length
        ).all_occurrences()
    ):
        groups[length, group_id].append(position)
    assert sorted(
        (length, sorted(positions)) for (length, _), positions in groups.items()
    ) == sorted(expected)


@pytest.mark.parametrize(
    "length, max_bucket_bytes, conf",
    [(50, 1 << 20, {}), (50, 600, NO_BROADCAST_CONF), (9, 1 << 20, {})],
)
def test_remove_repeats_matches_brute_force(
    spark, documents, length, max_bucket_bytes, conf
):
    rng = random.Random(7)
    article = generate_text(rng, 150)
    phrase = generate_text(rng, 14)
    long_text = generate_text(rng, 12_000)
    texts = [apply_random_edits(rng, article, rng.randrange(5)) for _ in range(50)]
    texts += [
        f"{generate_text(rng, 3, 9)} {phrase}é{generate_text(rng, 3, 9)}"
        for _ in range(600)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 9),
        "ab" * 900,
        "ba" * 700,
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "y" * 30,
        "y" * 30,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, article),
        (9006, EDGE_CASE_ROWS[3][1]),
    ]
    with settings(spark, conf):
        actual = collect_tuples(
            remove_repeats(documents(rows), length, 400_000, max_bucket_bytes)
        )
    assert actual == brute_force_substring_dedup(rows, length)


def test_groups_list_all_occurrences_of_nested_repeats(documents):
    rng = random.Random(8)
    inner, suffix, single_doc_text = (generate_text(rng, 40) for _ in range(3))
    rows = [
        (1, f"A{inner}B"),
        (2, f"CC{inner}-{suffix}D"),
        (3, f"{inner}-{suffix}E{inner}"),
        (4, f"{single_doc_text}!{single_doc_text}"),
    ]
    groups = defaultdict(list)
    for group_id, length, first_doc, doc_id, start in collect_tuples(
        find_repeat_groups(documents(rows))
    ):
        groups[length, first_doc, group_id].append((doc_id, start))
    outer_length = len(inner) + 1 + len(suffix)
    assert [(*key[:2], occurrences) for key, occurrences in sorted(groups.items())] == [
        (len(inner), 1, [(1, 1), (2, 2), (3, 0), (3, outer_length + 1)]),
        (outer_length, 2, [(2, 2), (3, 0)]),
    ]


def test_handles_empty_input_and_null_text(documents):
    assert remove_repeats(documents([])).count() == 0
    assert collect_tuples(remove_repeats(documents([(1, None)]))) == [(1, 0, [], b"")]


def test_repeated_passages_matches_brute_force(spark, tiny_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, removed_spans, deduplicated in brute_force_substring_dedup(
            read_document_rows(tiny_data), 50
        )
    ]
    assert collect_tuples(repeated_passages(spark, tiny_data)) == expected
