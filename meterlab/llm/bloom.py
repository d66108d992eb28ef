"""Blocked Bloom filters, built and probed using only DataFrame functions.

Each key hashes to one block (a *cell*) and to three of that cell's fifteen counters. During the build, a cell
is a long holding fifteen 4-bit counters, so inserting keys is a ``sum`` with map-side partial aggregation.
The final filter stores one bit per counter and interleaves four cells in each *word*. Word indices wrap
modulo ``max_words``, which bounds the broadcast size at the cost of a higher false positive rate.
There are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.storage.scratch import materialize

MAX_WORDS = 1 << 21

_COUNTERS = 15
_COUNTER_BITS = 4
_NUM_HASHES = 3
_CELLS_PER_KEY = 2
_COUNTER_LOW_BITS_MASK = sum(
    1 << _COUNTER_BITS * counter for counter in range(_COUNTERS)
)


def shift_left(value: Column, num_bits: Column) -> Column:
    """Compute ``value << num_bits`` with a per-row shift amount."""
    return F.call_function("shiftleft", value.cast("long"), num_bits.cast("int"))


@dataclass(frozen=True)
class _FilterLayout:
    """Maps the ``key`` column to its cell, word and bit positions in a filter."""

    cells: int
    max_words: int

    @classmethod
    def sized_for(cls, df: DataFrame, max_words: int) -> _FilterLayout:
        return cls(max(1, _CELLS_PER_KEY * df.count()), max_words)

    def cell(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.cells))

    def counters(self) -> Column:
        indices = (
            F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(_COUNTERS))
            for seed in range(_NUM_HASHES)
        )
        return reduce(
            lambda a, b: a.bitwiseOR(b),
            (shift_left(F.lit(1), i * _COUNTER_BITS) for i in indices),
        )

    def word(self, cell: Column) -> Column:
        return F.shiftright(cell, 2) % self.max_words

    def bits(self, cell: Column, counters: Column) -> Column:
        return shift_left(counters, cell % _COUNTER_BITS)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the ``key`` column, stored as a table of at most ``max_words`` non-zero words."""

    layout: _FilterLayout
    words: DataFrame

    @classmethod
    def of_keys(cls, df: DataFrame, max_words: int = MAX_WORDS) -> BloomFilter:
        """Build a filter containing every key in ``df``."""
        layout = _FilterLayout.sized_for(df, max_words)
        return cls._of_cells(
            layout,
            df.select(layout.cell().alias("cell"), layout.counters().alias("counters")),
        )

    @classmethod
    def of_repeated_keys(cls, df: DataFrame, max_words: int = MAX_WORDS) -> BloomFilter:
        """Build a filter containing every duplicate key in ``df``, from the counters incremented at least twice."""
        layout = _FilterLayout.sized_for(df, max_words)
        counts = F.try_sum(layout.counters())
        above_one = reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.shiftright(counts, bit) for bit in range(1, _COUNTER_BITS)),
        )
        cannot_overflow = F.count("*") < 1 << _COUNTER_BITS
        mask = F.when(
            cannot_overflow, above_one.bitwiseAND(_COUNTER_LOW_BITS_MASK)
        ).otherwise(_COUNTER_LOW_BITS_MASK)
        cells_df = df.groupBy(layout.cell().alias("cell")).agg(mask.alias("counters"))
        return cls._of_cells(layout, cells_df.filter(F.col("counters") != 0))

    @classmethod
    def _of_cells(cls, layout: _FilterLayout, cells_df: DataFrame) -> BloomFilter:
        cell = F.col("cell")
        bits = F.bit_or(layout.bits(cell, F.col("counters"))).alias("bloom_bits")
        return cls(
            layout,
            materialize(
                cells_df.groupBy(layout.word(cell).alias("bloom_word")).agg(bits)
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        cell = self.layout.cell()
        key_mask = self.layout.bits(cell, self.layout.counters())
        joined_df = df.join(
            F.broadcast(self.words),
            self.layout.word(cell) == F.col("bloom_word"),
            "left",
        )
        might_contain = (
            F.coalesce("bloom_bits", F.lit(0)).bitwiseAND(key_mask).eqNullSafe(key_mask)
        )
        return joined_df.filter(might_contain).select(df.columns), joined_df.filter(
            ~might_contain
        ).select(df.columns)
