"""A trigram inverted index, and Boolean trigram queries derived from regular expressions.

Every match of ``AKIA[A-Z0-9]+`` contains "aki" and "kia" once lowercased, so only documents in both posting
lists can match (Cox, "Regular Expression Matching with a Trigram Index", 2012). The index is built and
searched using only DataFrame functions. Posting lists are split into bitmaps of 64 consecutive ids, so even
the most frequent trigram is distributed across the cluster, and AND and OR are single bitwise operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.bloom import shift_left
from meterlab.llm.corpus import text_or_empty

# A subpattern that matches more strings than this is no longer tracked as an exact set.
MAX_EXACT_STRINGS = 16

# Nested and intersected character classes, which Java and Python parse differently.
_JAVA_CLASS_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)")


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of terms. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of documents that satisfy the query, given a map from trigram to bitmap."""
        bitmaps = (
            (
                F.coalesce(postings[t], F.lit(0))
                if isinstance(t, str)
                else t.bitmap(postings)
            )
            for t in self.terms
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Build a query satisfied by every text that matches ``pattern``, or return None if no trigram is required."""
    if _JAVA_CLASS_SYNTAX.search(pattern):
        return None
    try:
        parsed = regex_parser.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return None
    return _to_query(_analyze_sequence(parsed))


def index_key() -> Column:
    """Return the key under which a document is indexed. Key collisions can only add false positive candidates."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build the inverted index of ``docs``, with columns ``trigram``, ``block`` and ``bitmap``.

    A trigram is three bytes of the lowercased text. Bit *i* represents the id ``64 * block + i``. Materialize
    the index to search it repeatedly. Otherwise, Catalyst pushes the trigram filter below the aggregation,
    and only the postings for the queried trigrams are built.
    """
    lowercased = docs.select(
        index_key().alias("key"), F.lower(text_or_empty()).cast("binary").alias("bytes")
    )
    starts = F.when(F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2))
    return (
        lowercased.select("key", "bytes", F.explode(starts).alias("start"))
        .groupBy(
            F.substring("bytes", F.col("start"), 3).alias("trigram"),
            F.shiftright("key", 6).alias("block"),
        )
        .agg(
            F.bit_or(shift_left(F.lit(1), F.col("key").bitwiseAND(63))).alias("bitmap")
        )
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the ``key`` of each document that satisfies any query, with the ``names`` of the matching queries."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    trigram = F.col("trigram").cast("string")
    # A block has at most one posting per queried trigram, which bounds the size of this map.
    postings = F.map_from_entries(F.collect_list(F.struct(trigram, "bitmap")))
    blocks = (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )
    bitmaps = F.array(*(query.bitmap(F.col("postings")) for query in queries.values()))
    bits = blocks.select("block", bitmaps.alias("bitmaps")).withColumn(
        "bit", F.explode(F.lit(list(range(64))))
    )
    names = F.filter(
        F.lit(list(queries)),
        lambda _, i: F.bit_get(F.col("bitmaps")[i], F.col("bit")) == 1,
    )
    candidates = bits.select(
        (F.shiftleft("block", 6) + F.col("bit")).alias("key"), names.alias("names")
    )
    return candidates.filter(F.size("names") > 0)


# Analysis result for a subpattern: the exact set of strings it matches (lowercased), a query, or None if unknown.
_MatchInfo = frozenset[str] | Query | None
_EMPTY = frozenset({""})


def _all_of(terms: Iterable[Query | str | None]) -> Query | None:
    required_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return Query(True, required_terms) if required_terms else None


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else Query(False, alternatives)


def _to_query(known: _MatchInfo) -> Query | None:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_sequence(items: Iterable[tuple]) -> _MatchInfo:
    """Analyze a concatenation: take the cross product of consecutive small exact sets and AND the resulting parts."""
    parts, exact_strings = [], _EMPTY
    for opcode, value in items:
        info = _analyze_item(opcode, value)
        if not isinstance(info, frozenset):
            parts += [exact_strings, info]
            exact_strings = _EMPTY
        elif len(exact_strings) * len(info) > MAX_EXACT_STRINGS:
            parts.append(exact_strings)
            exact_strings = info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info
            )
    return _all_of(map(_to_query, [*parts, exact_strings])) if parts else exact_strings


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(alternative, frozenset) for alternative in alternatives):
        exact_strings = frozenset().union(*alternatives)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_to_query, alternatives))


def _analyze_item(opcode, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if " " <= chr(value) <= "~":
            return frozenset({chr(value).lower()})
        case syntax.RANGE if value[1] - value[0] < MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_item(syntax.LITERAL, code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_item(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if min_count > 0:
                return _to_query(_analyze_sequence(body))
            return (
                _analyze_alternation([_EMPTY, _analyze_sequence(body)])
                if max_count == 1
                else None
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
    return None
