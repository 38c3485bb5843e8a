"""Load a SentencePiece model file into arrays for vectorised search."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

SPACE_MARK = "▁"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Piece type and model type enum values from the SentencePiece protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


class _ProtobufMessage:
    """A parsed protobuf message, with values keyed by field number."""

    def __init__(self, data: bytes) -> None:
        self.fields, offset = defaultdict(list), 0
        while offset < len(data):
            tag, offset = _read_varint(data, offset)
            if tag & 7 == 0:
                value, offset = _read_varint(data, offset)
            else:
                size, offset = (
                    _read_varint(data, offset)
                    if tag & 7 == 2
                    else ({1: 8, 5: 4}[tag & 7], offset)
                )
                value = data[offset : offset + size]
                offset = offset + size
            self.fields[tag >> 3].append(value)

    def get(self, field_number: int, default=None):
        return self.fields[field_number][-1] if self.fields[field_number] else default

    def part(self, field_number: int) -> _ProtobufMessage:
        return _ProtobufMessage(b"".join(self.fields[field_number]))


def search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted keys, returning an index per query and a mask of exact matches."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


@dataclass(frozen=True)
class PieceHashIndex:
    """Sorted hashes of all pieces and their prefixes. Prefixes that are not pieces have id -1.

    A substring is looked up only if it extends a known prefix, so matching both its hash and its
    last character rules out a collision.
    """

    hashes: np.ndarray
    last_points: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, vocab: dict[str, int]) -> PieceHashIndex:
        hashes, base = {}, int(HASH_BASE)
        for piece in vocab:
            prefix_hash = 1
            for end, character in enumerate(piece, 1):
                prefix_hash = hashes[piece[:end]] = (
                    prefix_hash * base + ord(character)
                ) % 2**64
        if len(set(hashes.values())) < len(hashes):
            raise ValueError("two pieces of this model have the same hash")
        prefixes = sorted(hashes, key=hashes.get)
        return cls(
            np.array([hashes[prefix] for prefix in prefixes], np.uint64),
            np.array([ord(prefix[-1]) for prefix in prefixes], np.uint32),
            np.array([vocab.get(prefix, -1) for prefix in prefixes], np.int32),
        )


@dataclass(frozen=True)
class MergeOrder:
    """Determines which pieces can be adjacent in a BPE encoding.

    BPE produces the unique segmentation in which every adjacent pair, encoded on its own, yields
    that same pair. ``scores``, ``firsts`` and ``lasts`` record each piece's merge history: the
    score of each merge in order, and the first and last symbols just before that merge.
    """

    pair_keys: np.ndarray
    pair_scores: np.ndarray
    replay_starts: np.ndarray
    scores: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(
        cls, vocab: dict[str, int], scores: list[float], unknown_id: int
    ) -> MergeOrder:
        score_by_piece = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
        score_by_pair = {-1: -np.inf} | {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: score
            for piece, score in score_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        history_starts = np.full(len(scores), -1)
        history = [(-np.inf, unknown_id, unknown_id)]
        history_starts[unknown_id] = 0
        for piece, piece_id in vocab.items():
            symbols, start = list(piece), len(history)
            while True:
                merge_scores = [
                    score_by_piece.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-np.inf)
                history.append(
                    (
                        best_score,
                        vocab.get(symbols[0], unknown_id),
                        vocab.get(symbols[-1], unknown_id),
                    )
                )
                if best_score == -np.inf:
                    break
                index = merge_scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            history_starts[piece_id] = start if len(symbols) == 1 else -1
        pair_keys, pair_scores = map(np.array, zip(*sorted(score_by_pair.items())))
        return cls(
            pair_keys, pair_scores, history_starts, *map(np.array, zip(*history))
        )

    def forms(self, piece_id: int) -> bool:
        return self.replay_starts[piece_id] >= 0

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose pieces both fully merge before any merge across their boundary."""
        encoded_pairs = pa.array(
            left.astype(np.int64) << 32 | right
        ).dictionary_encode()
        left, right = self.replay_starts[
            list(np.divmod(encoded_pairs.dictionary.to_numpy(), 1 << 32))
        ]
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            indices, found = search_sorted_keys(
                self.pair_keys, self.lasts[left] << 32 | self.firsts[right]
            )
            boundary_scores, left_scores, right_scores = (
                self.pair_scores[indices],
                *self.scores[[left, right]],
            )
            # Ties are broken in favour of the leftmost merge.
            crosses_boundary = (
                found
                & (boundary_scores > left_scores)
                & (boundary_scores >= right_scores)
            )
            allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return allowed[encoded_pairs.indices.to_numpy()]


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Within it a plain space stands for the space mark.

    ``surfaces`` has the bytes that each id decodes to, ``byte_ids`` the id of each byte if the
    model spells out unknown characters, and ``joinable`` the pairs of bytes found inside a piece.
    """

    serialized: bytes
    keys: PieceHashIndex
    merge_order: MergeOrder | None
    scores: np.ndarray
    lengths: np.ndarray
    unknown: int
    byte_ids: np.ndarray | None
    surfaces: pa.Array
    opens_with_mark: np.ndarray
    joinable: np.ndarray
    adds_leading_space: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file on the driver. Executors do not need access to the file."""
        serialized = Path(path).read_bytes()
        model_proto = _ProtobufMessage(serialized)
        entries = [_ProtobufMessage(entry) for entry in model_proto.fields[1]]
        pieces = [entry.get(1).decode().replace(SPACE_MARK, " ") for entry in entries]
        scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        kinds = [entry.get(3, _NORMAL) for entry in entries]
        model_type = model_proto.part(2).get(3, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or set(kinds) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                f"{path} is not a unigram or BPE model without user-defined pieces"
            )

        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if kinds[piece_id] == _NORMAL
        }
        unknown_id = kinds.index(_UNKNOWN)
        scores[unknown_id] = (
            min(scores[piece_id] for piece_id in vocab.values()) - _UNKNOWN_PENALTY
        )
        merge_order = (
            MergeOrder.of(vocab, scores, unknown_id) if model_type == _BPE else None
        )
        reachable_vocab = {
            piece: piece_id
            for piece, piece_id in vocab.items()
            if not merge_order or merge_order.forms(piece_id)
        }
        surfaces = list(map(_get_surface_bytes, pieces, kinds))
        byte_ids = [piece_id for piece_id, kind in enumerate(kinds) if kind == _BYTE]
        byte_ids.sort(key=surfaces.__getitem__)
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                a << 8 | b
                for piece in reachable_vocab
                for a, b in pairwise(piece.encode())
            ]
        ] = True
        return cls(
            serialized=serialized,
            keys=PieceHashIndex.of(reachable_vocab),
            merge_order=merge_order,
            scores=np.array(scores),
            lengths=np.array([len(piece) if piece in vocab else 1 for piece in pieces]),
            unknown=unknown_id,
            byte_ids=np.array(byte_ids, np.int32) if byte_ids else None,
            surfaces=pa.array(surfaces, pa.large_binary()),
            opens_with_mark=np.array([piece.startswith(" ") for piece in pieces]),
            joinable=joinable,
            adds_leading_space=bool(model_proto.part(3).get(3, True)),
        )


def _get_surface_bytes(name: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(name[1:-1], 16)])
    return {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}.get(kind, name).encode()
