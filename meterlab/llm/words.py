"""Vectorized tokenization of texts into 64-bit hashes of words and word n-grams.

A word is a run of characters other than ASCII whitespace, with A to Z lower-cased.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlab.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary_array,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    chunk_row_ranges,
)
from meterlab.llm.corpus import WHITESPACE

# Hash texts in chunks of this many bytes so the working arrays fit in the CPU cache.
CACHED_BYTES = 1 << 18


def hash_words(
    texts: pa.Array | pa.ChunkedArray, split_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets. With ``split_punctuation``, punctuation runs are separate words."""
    char_class_table = np.ones(256, np.uint8)
    char_class_table[list(WHITESPACE.encode())] = 0
    char_class_table[list(string.punctuation.encode())] += split_punctuation
    data, offsets = from_binary_array(pc.ascii_lower(texts))
    hashes = [np.zeros(0, np.uint64)]
    word_counts = [np.zeros(0, np.int64)]
    for start_row, end_row in chunk_row_ranges(np.diff(offsets), CACHED_BYTES):
        chunk = data[offsets[start_row] : offsets[end_row]]
        chunk_offsets = offsets[start_row : end_row + 1] - offsets[start_row]
        char_classes = np.frombuffer(
            chunk.tobytes().translate(char_class_table.tobytes()), np.uint8
        )
        in_word = char_classes > 0
        is_continuation = np.zeros(len(chunk) + 1, bool)
        is_continuation[1:-1] = char_classes[1:] == char_classes[:-1]
        is_continuation[chunk_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        hashes.append(_hash_slices(chunk, starts, ends - starts))
        word_counts.append(np.diff(np.searchsorted(starts, chunk_offsets)))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(word_counts))


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. Texts with fewer than ``n`` words produce no n-grams."""
    num_windows = max(len(word_hashes) - n + 1, 0)
    ngrams = word_hashes[:num_windows]
    for shift in range(1, n):
        ngrams = ngrams * GOLDEN_GAMMA + word_hashes[shift : shift + num_windows]
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix64(ngrams[concat_ranges(offsets[:-1], ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_ngrams``, but pad texts with fewer than ``n`` words, including empty ones, to one shingle."""
    word_hashes, offsets = hash_words(texts)
    pad_counts = np.maximum(n - np.diff(offsets), 0)
    return hash_ngrams(
        np.insert(word_hashes, np.repeat(offsets[1:], pad_counts), GOLDEN_GAMMA),
        offsets + lengths_to_offsets(pad_counts),
        n,
    )


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each full slice by summing the hashes of its 8-byte chunks, each salted with its offset."""
    uint64_view = sliding_uint64_view(data)
    sums = mix64(uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[slice_indices] + offsets]
        & BYTE_MASKS[np.minimum(lengths[slice_indices] - offsets, 8)]
    )
    np.add.at(
        sums, slice_indices, mix64(chunks ^ (offsets.view(np.uint64) * GOLDEN_GAMMA))
    )
    return mix64(sums + lengths.view(np.uint64))
