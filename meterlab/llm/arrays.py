"""NumPy idioms for ragged data, and running functions over bounded Arrow tables inside tasks.

A ragged array is a flat array with *bounds*: row *i* spans ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Entry n keeps the first n bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_A
    values ^= values >> 27
    values *= _MIX_B
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every element of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` of every row, concatenated."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks the first element of every run of equal values."""
    marks = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=marks[1:])
    return marks


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``np.unique`` with its inverse for non-negative 64-bit integers, at about half the cost of its argsort."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits < 64:
        # Small values leave room for their positions, so a plain sort carries those along.
        keys = values.view(np.int64) << bits
        keys |= np.arange(len(values))
        keys.sort()
        opens = run_start_mask(keys >> bits)
        keys &= (1 << bits) - 1
        places = np.empty(len(values), np.int32)
        places[keys] = np.cumsum(opens, dtype=np.int32)
        return values[keys[opens]], places - np.int64(1)
    hashed = pa.array(np.ascontiguousarray(values)).dictionary_encode()
    uniques, places = np.unique(hashed.dictionary.to_numpy(), return_inverse=True)
    return uniques, places.take(hashed.indices.to_numpy())


def stable_argsort(small_numbers: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers, which is a radix sort if they fit 16 bits."""
    return np.argsort(
        small_numbers.astype(np.min_scalar_type(small_numbers.max(initial=0))),
        kind="stable",
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose element *i* is the bytes ``data[i:i + 8]`` as a little-endian word, padded with zeros."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def from_binary_array(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the bounds of a string or binary column without nulls."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    bounds = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
        strings.offset :
    ][: len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], (
        bounds - bounds[0]
    ).astype(np.int64)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``byte_rows``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and the bounds of a list column. A null list counts as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``list_rows``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def chunk_row_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows whose sizes sum to less than ``limit`` without the last row of each."""
    return pairwise(find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Batches cut down to about ``limit`` bytes of text, so that the arrays derived from one stay small."""
    for batch in batches:
        for start, end in chunk_row_ranges(
            np.asarray(pc.binary_length(batch[column])), limit
        ):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
    table_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``function`` to tables of whole groups, sorted by an integer ``key``.

    Unlike ``applyInArrow`` it hands over many small groups at once, about ``table_bytes`` of them.
    The caller must have bounded the size of each group.
    """

    def over_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches, key):
            groups = find_run_offsets(table[key].to_numpy())
            sizes = np.full(len(table), 8 * table.num_columns)
            for column in table.columns:
                if column.type in (pa.binary(), pa.string()):
                    sizes += pc.binary_length(column).to_numpy()
            for start, end in chunk_row_ranges(
                np.add.reduceat(sizes, groups[:-1]), table_bytes
            ):
                yield from function(table[groups[start] : groups[end]]).to_batches()

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(over_partition, schema)
    )


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that none ends within a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = int(find_run_offsets(batch[key].to_numpy())[-2])
        if last_start or (held and held[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if held:
        yield pa.Table.from_batches(held)
