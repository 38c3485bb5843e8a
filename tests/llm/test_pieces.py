"""Tests for the Viterbi encoder and the decoder against the SentencePiece library."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from salestrata.llm import memo
from salestrata.llm.piece_model import PieceModel
from salestrata.llm.pieces import (
    PieceEncoder,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\n",
    "▁",
    "<s>",
    "<0x41>",
    "=",
    "-",
    ".",
    "a",
    "in",
    "the",
    "é",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map(
    "".join
)


def retyped(path, tmp_path, model_type):
    """Copy a model file, append a field that overrides its model type, and return the new path."""
    copy_path = tmp_path / "retyped.model"
    copy_path.write_bytes(Path(path).read_bytes() + bytes([0x12, 2, 0x18, model_type]))
    return str(copy_path)


@pytest.fixture(scope="module")
def path(tokenizer_file):
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_edge_case_rows_match_sentencepiece_and_round_trip(docs, rows, model, library):
    expected = [
        (n, tuple(library.encode(text or "")), text or "") for n, text, _ in rows
    ]
    two_step_df = decode_pieces(encode_pieces(docs, model), model)
    for df in (encode_and_decode(docs, model), two_step_df):
        assert_same_rows(
            [(r.doc_id, tuple(r.ids), r.decoded) for r in df.collect()], expected
        )


@settings(max_examples=30, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=30))
def test_encoding_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    assert PieceEncoder(model)(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_matches_sentencepiece_on_piece_sequences(model, library):
    rng = random.Random(0)
    texts = library.decode(
        [rng.choices(range(259, 32_000), k=4) for _ in range(20_000)]
    )
    texts += [character * size for character in " =-.*a0" for size in range(1, 70)]
    assert PieceEncoder(model)(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("memo_bytes", [0, 1 << 20])
def test_word_cache_does_not_change_encoding(model, library, monkeypatch, memo_bytes):
    monkeypatch.setattr(memo, "_MEMO_BYTES", memo_bytes)
    encode = PieceEncoder(model)
    for texts in ([prose(1)], [""], [prose(2), prose(1)], [prose(1)]):
        assert encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_finds_best_scoring_segmentation(path, tmp_path):
    unigram_path = retyped(path, tmp_path, 1)
    library = SentencePieceProcessor(model_file=unigram_path)
    texts = [*EDGE_CASE_TEXTS[1:], *prose(0, 300).split()]

    encode = PieceEncoder(PieceModel.load(unigram_path))
    for text, ids in zip(texts, encode(pa.array(texts)).to_pylist()):
        assert library.decode(ids) == text
        assert sum(map(library.get_score, ids)) >= sum(
            map(library.get_score, library.encode(text))
        )


def test_custom_unigram_model_handles_unknown_characters(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        body = bytes([0x0A, len(piece.encode())]) + piece.encode()
        body += b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return bytes([0x0A, len(body)]) + body

    rng = random.Random(0)
    ngrams = [
        "".join(letters) for size in (2, 3) for letters in product("▁abé", repeat=size)
    ]
    pieces = (
        serialize_piece(piece, -rng.uniform(1, 9))
        for piece in [*"▁ab", *rng.sample(ngrams, 30)]
    )
    path = tmp_path / "tiny.model"
    path.write_bytes(serialize_piece("<unk>", 0, piece_type=2) + b"".join(pieces))

    texts = [
        "".join(rng.choices("aabbé ?漢", k=rng.randint(0, 12))) for _ in range(500)
    ]
    encoded = PieceEncoder(PieceModel.load(path))(pa.array(texts)).to_pylist()
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    # Ignore order: segmentations with the same pieces tie, and only float rounding breaks the tie.
    assert list(map(sorted, encoded)) == list(map(sorted, expected))


def test_rejects_unsupported_model_type(path, tmp_path):
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceModel.load(retyped(path, tmp_path, 3))


def test_decodes_special_and_invalid_ids(spark, model, library):
    word, space, invalid_byte = library.piece_to_id(["▁the", "<0x20>", "<0xFF>"])
    in_vocab_ids = [
        [],
        [1, word, word, 2],
        [0, word],
        [word, invalid_byte],
        [1, 2],
        [space, word],
    ]
    expected = [*map(library.decode, in_vocab_ids), "", library.decode([0, 0, 0])]
    rows = list(enumerate([*in_vocab_ids, None, [-1, None, 32_000]]))
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "n int, ids array<int>"), model
    )
    assert_same_rows(decoded_df.select("n", "decoded"), enumerate(expected))
