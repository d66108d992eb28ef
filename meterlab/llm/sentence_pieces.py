"""SentencePiece encoding (unigram Viterbi search) and decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log score (Kudo,
"Subword regularization", 2018). A character with no piece of its own falls back to its UTF-8 bytes.
The vocabulary's whitespace marker is matched and decoded as a space, so a literal marker in the input
falls back to bytes. Text is not normalised, so encoding and decoding round-trip losslessly.

Neither operation requires a shuffle. Each task splits its texts at boundaries that no piece can span, which
mostly yields words, and runs a vectorized search over the distinct words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    to_list_array,
    from_list_array,
    offsets_to_row_indices,
    chunk_row_ranges,
    find_run_offsets,
    stable_argsort,
    split_text_batches,
)
from meterlab.llm.corpus import select_id_and_text
from meterlab.llm.double_array import NO_VALUE, DoubleArrayTrie

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL = "piece_bpe_32k.model"

# A byte-fallback character scores this much below the lowest-scoring piece, as in SentencePiece.
FALLBACK_PENALTY = 10.0

_ENCODE_BATCH_BYTES = 2 << 20
_DECODE_BATCH_IDS = 1 << 20


@dataclass(frozen=True)
class UnigramTokenizer:
    """Unigram tokenizer with its vocabulary stored as flat arrays. ``surfaces`` maps each id to its decoded bytes."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    fallback_score: float
    joinable: np.ndarray

    @classmethod
    def from_pieces(
        cls, pieces: Sequence[tuple[str | None, float]]
    ) -> UnigramTokenizer:
        """Build from one (piece, log score) pair per id. Control ids have no piece; bytes are written as ``<0x0A>``."""
        piece_to_id = {
            piece: token_id for token_id, (piece, _) in enumerate(pieces) if piece
        }
        byte_ids = [piece_to_id.pop(f"<0x{byte:02X}>", None) for byte in range(256)]
        if None in byte_ids:
            raise ValueError("the vocabulary needs a piece for each of the 256 bytes")
        entries = {
            piece.replace(WHITESPACE_MARKER, " ").encode(): token_id
            for piece, token_id in piece_to_id.items()
        }
        surfaces = {token_id: key for key, token_id in entries.items()}
        surfaces |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
        # Two bytes are joinable if they are adjacent in some piece, or the second is a UTF-8 continuation byte.
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {pair for key in entries for pair in pairwise(key)}:
            joinable[pair] = True
        scores = np.array([score for _, score in pieces], np.float64)
        return cls(
            DoubleArrayTrie.build(entries),
            scores,
            pa.array(
                [surfaces.get(token_id, b"") for token_id in range(len(pieces))],
                pa.binary(),
            ),
            np.array(byte_ids, np.int32),
            scores[list(entries.values())].min(initial=0) - FALLBACK_PENALTY,
            joinable.ravel(),
        )

    @classmethod
    def load(cls, path: str | None = None) -> UnigramTokenizer:
        """Load a SentencePiece model with byte fallback. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls.from_pieces(
            read_pieces(
                path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = from_binary_array(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = from_list_array(
            to_list_array(*self._viterbi(*from_binary_array(words.dictionary))).take(
                words.indices
            )
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to text. Out-of-vocabulary ids and invalid UTF-8 decode to U+FFFD."""
        surfaces = pa.concat_arrays(
            [self.surfaces, pa.array(["\N{REPLACEMENT CHARACTER}".encode()])]
        )
        in_vocab = (ids >= 0) & (ids < len(self.surfaces))
        data, piece_offsets = from_binary_array(
            surfaces.take(np.where(in_vocab, ids, len(self.surfaces)))
        )
        texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _lattice(self, data: np.ndarray, word_ends: np.ndarray) -> list[np.ndarray]:
        """Return the start, length, id and score of each lattice edge: all matching pieces plus byte fallbacks."""
        is_char_start = (data & 0xC0) != 0x80
        char_starts = np.flatnonzero(is_char_start)
        char_indices = np.cumsum(is_char_start) - 1
        char_widths = np.diff(char_starts, append=len(data))[char_indices]
        has_piece = np.zeros(len(char_starts), bool)
        edges = []
        for length, match_starts, ids in self.trie.matches(
            data, char_starts, word_ends[char_starts]
        ):
            has_piece[
                char_indices[match_starts[char_widths[match_starts] == length]]
            ] = True
            edges.append(
                (
                    match_starts,
                    np.full(len(match_starts), length, np.int32),
                    ids,
                    self.scores[ids],
                )
            )
        fallback_pos = np.flatnonzero(~has_piece[char_indices])
        scores = is_char_start[fallback_pos] * self.fallback_score
        edges.append(
            (
                fallback_pos,
                np.ones(len(fallback_pos), np.int32),
                self.byte_ids[data[fallback_pos]],
                scores,
            )
        )
        return [np.concatenate(column) for column in zip(*edges)]

    def _viterbi(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best-path token ids and per-word offsets. Vectorized across words, one byte position per step."""
        word_indices = offsets_to_row_indices(offsets)
        starts, lengths, ids, scores = self._lattice(data, offsets[1:][word_indices])
        relative_starts = starts - offsets[word_indices[starts]]
        order = stable_argsort(relative_starts)
        starts, ends, ids, scores = (
            starts[order],
            (starts + lengths)[order],
            ids[order],
            scores[order],
        )
        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for low, high in pairwise(find_run_offsets(relative_starts[order]).tolist()):
            # Start each word from a score of 0, since its first cell also holds the previous word's final score.
            path_scores = scores[low:high] + (
                best_scores[starts[low:high]] if low else 0
            )
            better = np.flatnonzero(path_scores > best_scores[ends[low:high]])
            best_scores[ends[low + better]], backpointers[ends[low + better]] = (
                path_scores[better],
                low + better,
            )

        best_ids = np.full(len(data), NO_VALUE, np.int32)
        positions = offsets[1:]
        word_starts = offsets[:-1]
        while len(positions):
            edges = backpointers[positions]
            best_ids[starts[edges]] = ids[edges]
            has_previous = starts[edges] > word_starts
            positions = starts[edges][has_previous]
            word_starts = word_starts[has_previous]
        token_starts = np.flatnonzero(best_ids != NO_VALUE)
        return best_ids[token_starts], np.searchsorted(token_starts, offsets)


def read_pieces(path: str) -> list[tuple[str | None, float]]:
    """Read the piece and log score of each token id from a SentencePiece model file.

    A BPE model stores integer merge ranks where a unigram model has log probabilities. Since ids are
    ordered by frequency, BPE pieces are assigned log probabilities from Zipf's law instead.
    """
    # Import locally: the tokenizer is serialized with its code and module references, and executors may lack this one.
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = list(range(model.get_piece_size()))
    scores = np.array(model.get_score(ids))
    if (scores == np.round(scores)).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum()).astype(np.float32)
    text_mask = ~(
        np.array(model.is_control(ids)) | model.is_unknown(ids) | model.is_unused(ids)
    )
    return [
        (piece if is_text else None, float(score))
        for piece, is_text, score in zip(model.id_to_piece(ids), text_mask, scores)
    ]


def encode_documents(
    docs: DataFrame,
    tokenizer: UnigramTokenizer,
    verify: bool = False,
    order: Column | None = None,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``n_byte_tokens``.

    If ``verify`` is set, the ids are decoded in the same pass and ``round_trip`` flags whether the text matches.
    An integer ``order`` column, such as the row's position in a mix, is passed through as ``position``.

    Null or empty text produces no tokens, and long text is not truncated. Invalid UTF-8 is treated as
    U+FFFD. Ties between paths go to the one with the longer last piece. Null ids and duplicate rows are
    encoded normally. Other columns are ignored, and empty input produces an empty result.
    """
    is_byte = np.isin(np.arange(len(tokenizer.scores)), tokenizer.byte_ids)
    texts = (
        select_id_and_text(docs)
        if order is None
        else select_id_and_text(docs, order.cast("long").alias("position"))
    )
    passthrough_cols = texts.columns[2:]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _ENCODE_BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": to_list_array(ids, offsets),
                "n_tokens": np.diff(offsets),
                "n_byte_tokens": np.diff(
                    np.searchsorted(np.flatnonzero(is_byte[ids]), offsets)
                ),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    tokenizer.decode(ids, offsets), batch["text"]
                )
            yield pa.record_batch(
                columns | {name: batch[name] for name in passthrough_cols}
            )

    schema = (
        "doc_id long, token_ids array<int>, n_tokens long, n_byte_tokens long"
        + ", round_trip boolean" * verify
    )
    schema += "".join(f", {name} long" for name in passthrough_cols)
    return texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Decode rows of ``doc_id`` and ``token_ids`` into ``doc_id`` and ``text``.

    Null arrays, null token ids and control ids produce no text. Out-of-vocabulary ids, and byte pieces that
    do not form valid UTF-8, decode to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_row_ranges(
                np.diff(from_list_array(batch["ids"])[1]), _DECODE_BATCH_IDS
            ):
                chunk = batch[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": tokenizer.decode(*from_list_array(chunk["ids"])),
                    }
                )

    tokens = encoded.select(
        F.col("doc_id").cast("long"), F.array_compact("token_ids").alias("ids")
    )
    return tokens.mapInArrow(decode_batches, "doc_id long, text string")
