"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from meterlab.llm.trigrams import Query, search, build_trigram_query
from tests.helpers import executed_plan, settings

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query: Query | str | None, text: str) -> bool:
    if not isinstance(query, Query):
        return query is None or query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [r"[0-9a-f]{24,}", r"abc|d", r"(abc)*", r"\p{Alpha}abc", r"[a[bc]]def", r"[^a]bc"],
)
def test_patterns_without_required_trigram_have_no_query(pattern):
    assert build_trigram_query(pattern) is None


@pytest.mark.parametrize(
    "pattern",
    [
        r"AKIA[A-Z]{2,}",
        r"gh[pousr]_x+",
        r"(ab|cd)e?fg(hij)+k",
        r"a[b-d]c.*(xyz|uvw{2})",
        r"\bfoo?d\b",
    ],
)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    query = build_trigram_query(pattern)
    assert query and matches_query(
        query, data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    )
