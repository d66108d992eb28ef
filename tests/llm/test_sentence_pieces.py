import math
import os
import pickle
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from meterlab.llm.double_array import DoubleArrayTrie
from meterlab.llm.queries import encoded_documents
from meterlab.llm.sentence_pieces import (
    DEFAULT_MODEL,
    UnigramTokenizer,
    decode_documents,
    encode_documents,
    read_pieces,
)
from tests.helpers import executed_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, read_document_rows

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


@pytest.fixture(scope="module")
def tokenizer() -> UnigramTokenizer:
    return UnigramTokenizer.load()


def build_reference_unigram(
    pieces: list[tuple],
) -> sentencepiece.SentencePieceProcessor:
    """Serialize the pieces as a unigram model protobuf and load it with the SentencePiece library."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    model = b""
    for piece_id, (piece, score) in enumerate(pieces):
        piece_type = (
            (3 if piece_id else 2)
            if piece is None
            else 6 if (piece, 0.0) in BYTE_PIECES else 1
        )
        model += encode_field(
            1,
            encode_field(1, (piece or f"<{piece_id}>").encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
    byte_fallback_spec = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_whitespace_spec = encode_field(3, b"\x18\x01\x20\x00")
    return sentencepiece.SentencePieceProcessor(
        model_proto=model + byte_fallback_spec + keep_whitespace_spec
    )


@given(
    st.sets(st.binary(min_size=1, max_size=4), min_size=1, max_size=40),
    st.binary(max_size=20),
)
def test_trie_matches_brute_force_search(keys, noise):
    entries = {key: index for index, key in enumerate(keys)}
    text = b"".join(keys) + noise
    starts = np.arange(len(text))
    matches = DoubleArrayTrie.build(entries).matches(
        np.frombuffer(text, np.uint8), starts, np.full(len(text), len(text))
    )
    actual = {
        (start, length, value)
        for length, offsets, values in matches
        for start, value in zip(offsets, values)
    }
    assert actual == {
        (i, len(key), entries[key])
        for key in keys
        for i in starts
        if text.startswith(key, i)
    }


@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3), st.floats(-9, -1), max_size=12
    ),
    st.text("abé 🙂", max_size=14),
)
def test_encode_finds_highest_scoring_segmentation(scores, text):
    small_tokenizer = UnigramTokenizer.from_pieces([*BYTE_PIECES, *scores.items()])
    normalized = f" {text}".replace(" ", "▁") if text else ""
    best_scores = [0.0]
    for end in range(1, len(normalized) + 1):
        fallback_scores = [-math.inf] * (end - 1) + [small_tokenizer.fallback_score]
        best_scores.append(
            max(
                best_scores[start]
                + scores.get(normalized[start:end], fallback_scores[start])
                for start in range(end)
            )
        )
    ids, offsets = small_tokenizer.encode(pa.array([text]))
    num_fallback_chars = len(bytes(ids[ids < 256].tolist()).decode())
    assert small_tokenizer.scores[
        ids
    ].sum() + num_fallback_chars * small_tokenizer.fallback_score == pytest.approx(
        best_scores[-1]
    )
    assert small_tokenizer.decode(ids, offsets).to_pylist() == [text]


def test_word_token_ids_match_sentencepiece(tokenizer, tiny_data):
    reference = build_reference_unigram(
        read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    words = sorted(
        {word for _, text in read_document_rows(tiny_data) for word in text.split(" ")}
        | {"ꙮ🙂\n日本語"}
    )
    ids, offsets = tokenizer.encode(pa.array(words))
    for actual, expected in zip(np.split(ids, offsets[1:-1]), reference.encode(words)):
        assert actual.tolist() == expected or tokenizer.scores[
            actual
        ].sum() == pytest.approx(tokenizer.scores[expected].sum())


def test_edge_case_rows_round_trip(documents, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  two  spaces "),
        (2, "<s> <0x41>"),
        (3, "a" * 20_000),
        (4, "many words " * 300_000),
    ]
    encoded_df = encode_documents(documents(rows), tokenizer)
    assert collect_tuples(decode_documents(encoded_df, tokenizer)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert (
        decode_documents(encode_documents(documents([]), tokenizer), tokenizer).count()
        == 0
    )


def test_decode_handles_null_special_and_invalid_token_ids(table, tokenizer):
    letter_id, lead_byte_id = (int(tokenizer.byte_ids[byte]) for byte in (0x41, 0xC3))
    encoded_df = table(
        "doc_id long, token_ids array<int>",
        [(1, None), (2, [1, letter_id, None, 2]), (3, [lead_byte_id, -1, 10**6])],
    )
    assert collect_tuples(decode_documents(encoded_df, tokenizer)) == [
        (1, ""),
        (2, "A"),
        (3, "�" * 3),
    ]


def test_stored_documents_round_trip_without_a_shuffle(spark, tiny_data):
    encoded_df = encoded_documents(spark, tiny_data)
    assert "Exchange" not in executed_plan(encoded_df)
    assert encoded_df.filter(
        "round_trip AND n_tokens = size(token_ids)"
    ).count() == len(read_document_rows(tiny_data))


def test_pickled_tokenizer_works_without_sentencepiece_installed(
    tokenizer, monkeypatch
):
    serialized = cloudpickle.dumps(tokenizer)
    monkeypatch.setitem(sys.modules, "sentencepiece", None)
    deserialized = pickle.loads(serialized)
    assert deserialized.decode(
        *deserialized.encode(pa.array(["two words"]))
    ).to_pylist() == ["two words"]
