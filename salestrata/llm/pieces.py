"""SentencePiece encoding and decoding with a vectorised Viterbi search.

Words of equal length are processed together, one character at a time. Substrings ending at each
position are looked up in the model's hash index, and each word's best candidate is stored as a
backpointer. Unigram models use only the piece scores. BPE models also reject adjacent pieces that
the merge order could never produce, so the best path matches the standard BPE encoding. The
``sentencepiece`` library is used only for text normalisation.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from salestrata.llm import batches
from salestrata.llm.batches import get_list_offsets, to_list_array, sizes_to_offsets
from salestrata.llm.memo import WordTokenCache
from salestrata.llm.piece_model import (
    HASH_BASE,
    SPACE_MARK,
    MergeOrder,
    PieceModel,
    search_sorted_keys,
)

_CACHE_BITS = 20


class _MergeOrderCache:
    """A fixed-size, direct-mapped cache of ``MergeOrder.allows`` results."""

    def __init__(self, order: MergeOrder) -> None:
        self._order = order
        self._pairs = np.full(1 << _CACHE_BITS, -1)
        self._allowed = np.zeros(1 << _CACHE_BITS, bool)

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        slots = (pairs.view(np.uint64) * HASH_BASE >> 64 - _CACHE_BITS).view(np.int64)
        allowed = self._allowed[slots]
        misses = np.flatnonzero(self._pairs[slots] != pairs)
        if len(misses):
            allowed[misses] = self._order.allows(left[misses], right[misses])
            self._pairs[slots[misses]], self._allowed[slots[misses]] = (
                pairs[misses],
                allowed[misses],
            )
        return allowed


def _compute_backpointers(
    model: PieceModel, rules: _MergeOrderCache | None, code_points: np.ndarray
) -> np.ndarray:
    """Return the last piece id on the best path to each character. ``code_points`` has one column per word."""
    length, n_words = code_points.shape
    best_scores = np.zeros((length + 1, n_words))
    backpointers = np.full((length + 1, n_words), model.unknown)
    all_word_indices = np.arange(n_words)
    word_indices = all_word_indices[:0]
    hashes = np.zeros(0, np.uint64)
    for end, characters in enumerate(code_points, 1):
        word_indices = np.concatenate([word_indices, all_word_indices])
        hashes = (
            np.append(hashes, np.ones(n_words, np.uint64)) * HASH_BASE
            + characters[word_indices]
        )
        key_indices, found = search_sorted_keys(model.keys.hashes, hashes)
        found &= model.keys.last_points[key_indices] == characters[word_indices]
        piece_ids = np.where(found, model.keys.pieces[key_indices], -1)
        single_char_ids = piece_ids[-n_words:]
        single_char_ids[single_char_ids < 0] = model.unknown

        candidate_words = word_indices[piece_ids >= 0]
        piece_ids = piece_ids[piece_ids >= 0]
        piece_lengths = model.lengths[piece_ids]
        scores = (
            best_scores[end - piece_lengths, candidate_words] + model.scores[piece_ids]
        )
        if rules:
            scores[
                ~rules.allowed(
                    backpointers[end - piece_lengths, candidate_words], piece_ids
                )
            ] = -np.inf
        # Put the longest piece in the first row so that argmax prefers it on ties.
        score_table = np.full((piece_lengths.max(), n_words), -np.inf)
        piece_table = np.full(score_table.shape, model.unknown, np.int32)
        (
            score_table[-piece_lengths, candidate_words],
            piece_table[-piece_lengths, candidate_words],
        ) = (scores, piece_ids)
        best_indices = score_table.argmax(axis=0), all_word_indices
        best_scores[end], backpointers[end] = (
            score_table[best_indices],
            piece_table[best_indices],
        )
        word_indices = word_indices[found]
        hashes = hashes[found]
    return backpointers[1:]


def _backtrack_best_paths(model: PieceModel, backpointers: np.ndarray) -> np.ndarray:
    """Return each best-path piece id at the position of its last character, and -1 elsewhere."""
    path_ids = np.full(backpointers.shape, -1, np.int32)
    word_indices = np.arange(backpointers.shape[1])
    ends = np.full(backpointers.shape[1], len(backpointers) - 1)
    while len(word_indices):
        path_ids[ends, word_indices] = backpointers[ends, word_indices]
        ends = ends - model.lengths[backpointers[ends, word_indices]]
        word_indices = word_indices[ends >= 0]
        ends = ends[ends >= 0]
    return path_ids


def _encode_words(
    model: PieceModel, rules: _MergeOrderCache | None, words: pa.Array
) -> pa.ListArray:
    code_points, offsets = batches.to_code_points(words)
    word_lengths = np.diff(offsets)
    path_ids = np.empty(len(code_points), np.int32)
    for length in np.unique(word_lengths):
        char_indices = offsets[:-1][word_lengths == length] + np.arange(length)[:, None]
        path_ids[char_indices] = _backtrack_best_paths(
            model, _compute_backpointers(model, rules, code_points[char_indices])
        )

    data, byte_offsets = batches.to_bytes(words)
    is_leading_byte = data & 0xC0 != 0x80
    ids = path_ids[np.cumsum(is_leading_byte) - 1]
    emit_mask = is_leading_byte & (ids >= 0)
    if model.byte_ids is not None:
        needs_fallback = ids == model.unknown
        ids = np.where(needs_fallback, model.byte_ids[data], ids)
        emit_mask = emit_mask | needs_fallback
    return to_list_array(ids[emit_mask], sizes_to_offsets(emit_mask)[byte_offsets])


def _collapse_repeated_unknowns(
    model: PieceModel, encoded: pa.ListArray
) -> pa.ListArray:
    ids = encoded.flatten().to_numpy()
    offsets = get_list_offsets(encoded)
    is_unknown = ids == model.unknown
    keep_mask = ~(
        is_unknown & np.roll(is_unknown, -1) & batches.valid_window_mask(offsets, 2)
    )
    return to_list_array(ids[keep_mask], sizes_to_offsets(keep_mask)[offsets])


class PieceEncoder:
    """A per-task text encoder. Splits text into words at byte pairs that never occur inside a piece."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normaliser = sentencepiece.SentencePieceProcessor(
            model_proto=model.serialized
        )
        rules = model.merge_order and _MergeOrderCache(model.merge_order)
        self._memo = WordTokenCache()
        self._search = partial(_encode_words, model, rules)

    def __reduce__(self):
        """Pickle only the model. Each task rebuilds its own caches."""
        return PieceEncoder, (self._model,)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalised = pa.array(
            self._normaliser.normalize(texts.to_pylist()), pa.large_string()
        )
        data, offsets = batches.to_bytes(
            pc.replace_substring(normalised, SPACE_MARK, " ")
        )
        is_joinable = self._model.joinable[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        encoded = self._memo.encode(
            data, offsets, ~is_joinable & (data & 0xC0 != 0x80), self._search
        )
        if self._model.byte_ids is None:
            return _collapse_repeated_unknowns(self._model, encoded)
        return encoded


def _decode_ids(model: PieceModel, encoded: pa.ListArray) -> pa.Array:
    """Decode each list of ids to bytes."""
    ids = encoded.flatten().fill_null(-1).to_numpy()
    offsets = get_list_offsets(encoded)
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
    data, id_offsets = batches.to_bytes(model.surfaces.take(ids))
    texts = batches.from_bytes(data, id_offsets[offsets]).cast(pa.large_binary())
    if not (model.adds_leading_space and len(ids)):
        return texts.cast(pa.binary())
    first_nonempty = (
        np.searchsorted(id_offsets[:-1], id_offsets[offsets[:-1]], "right") - 1
    )
    trimmed = pc.binary_replace_slice(texts, 0, 1, b"")
    return pc.if_else(model.opens_with_mark[ids[first_nonempty]], trimmed, texts).cast(
        pa.binary()
    )


def _cast_decoded_to_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each full text into an ``ids`` column, replacing any existing one.

    Preserves all rows and requires no shuffle. Null and empty texts produce an empty array.
    """
    encoder = PieceEncoder(model)
    return batches.add_text_metrics(
        docs, lambda texts: {"ids": encoder(texts)}, "ids array<int>"
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing one.

    Rows without ids decode to an empty string. Control ids are skipped, null or out-of-vocabulary
    ids decode to the unknown marker, and invalid UTF-8 becomes the replacement character.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(model, ids)

    return _cast_decoded_to_text(
        encoded.withColumn("decoded", arrow_udf(decode, "binary")("ids"))
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one pass, to inspect a model's input.

    With byte fallback, ``decoded`` is the normalised text, except that a literal ▁ becomes a space.
    """
    encoder = PieceEncoder(model)

    def round_trip(texts):
        ids = encoder(texts)
        return {"ids": ids, "decoded": _decode_ids(model, ids)}

    return _cast_decoded_to_text(
        batches.add_text_metrics(docs, round_trip, "ids array<int>, decoded binary")
    )
