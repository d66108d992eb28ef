"""A double-array trie (Aoe, 1989) with vectorized lookup from many start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

NO_VALUE = -1


class DoubleArrayTrie(NamedTuple):
    """State *s* has a child for byte *b* at ``t = base[s] + b`` if ``check[t] == s``. State 0 is the root."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie breadth first, giving each state the lowest base at which all its children fit."""
        base, check, value = {}, {}, {}
        # Bit i is set if cell ``min_cell + i`` is occupied. Cells below ``min_cell`` are no longer considered.
        occupied, min_cell = 0, 256
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte, conflicts = min(children), 0
            for byte in children:
                conflicts |= occupied >> (byte - min_byte)
            free_offset = (~conflicts & (conflicts + 1)).bit_length() - 1
            base[state] = min_cell + free_offset - min_byte
            for byte, group in children.items():
                occupied |= 1 << (free_offset + byte - min_byte)
                check[base[state] + byte] = state
                queue.append((base[state] + byte, depth + 1, group))
            num_filled = (~occupied & (occupied + 1)).bit_length() - 1
            occupied = occupied >> num_filled
            min_cell = min_cell + num_filled

        def to_array(cells: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(max(base.values(), default=0) + 256, fill_value, np.int32)
            array[list(cells)] = list(cells.values())
            return array

        return cls(to_array(base, 0), to_array(check, -1), to_array(value, NO_VALUE))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, the ``starts`` where a key of that length matches within ``limits``, and the values."""
        states = np.zeros(len(starts), np.int32)
        length = 0
        while len(starts):
            children = self.base[states] + data[starts + length]
            has_transition = self.check[children] == states
            length += 1
            values = self.value[children]
            matched = np.flatnonzero(has_transition & (values != NO_VALUE))
            yield length, starts[matched], values[matched]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = children[active]
