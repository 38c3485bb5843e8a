"""Directly addressable codes (DACs): integer compression with random access.

Each value is split into chunks, least significant bits first. Level one stores every first chunk,
level two the second chunks of the values that need one, and so on. Each level has a continuation
bitmap, and a value's rank (the number of set bits before it) is its index in the next level
(Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes", 2013).

The serialised format uses little-endian 64-bit words: the number of levels, then each level's
chunk width, value count and packed chunks. Every level but the last also stores its bitmap and a
rank directory with the number of set bits before each 512-bit block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")

_VALUE_BITS = 32
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_BITMAP_COST = 1 + 64 / _BLOCK_BITS


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size of the values."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    plans = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        plans[low] = min(
            (
                counts[low] * (high - low + _BITMAP_COST * (high < max_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in plans.items()
        )
    return plans[0][1]


def _count_blocks(count: int) -> int:
    """Return the block count, reserving a spare slot so the end position supports rank queries."""
    return count // _BLOCK_BITS + 1


def _pad_to_blocks(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, _count_blocks(len(values)) * _BLOCK_BITS - len(values)))


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 64 chunks into exactly ``width`` words."""
    columns = np.ascontiguousarray(_pad_to_blocks(chunks).reshape(-1, 64).T)
    words = np.zeros((width, columns.shape[1]), WORD_DTYPE)
    for index, column in enumerate(columns):
        word, shift = divmod(index * width, 64)
        words[word] |= column.astype(WORD_DTYPE) << shift
        if shift + width > 64:
            words[word + 1] |= column >> (64 - shift)
    return words.T.ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned 32-bit values in the serialised DAC format."""
    if len(values) and not 0 <= values.min() <= values.max() < 1 << _VALUE_BITS:
        raise ValueError("only unsigned 32-bit values can be stored")
    values = values.astype(np.uint32)
    widths = find_optimal_widths(values)
    parts = [[len(widths)]]
    for level, width in enumerate(widths, 1):
        parts += [[width, len(values)], _pack_chunks(values & (2**width - 1), width)]
        if level < len(widths):
            has_next = values >= 1 << width
            bitmap = np.packbits(_pad_to_blocks(has_next), bitorder="little").view(
                WORD_DTYPE
            )
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            parts += [bitmap, np.cumsum(popcounts) - popcounts]
            values = values.compress(has_next) >> width
    return np.concatenate([np.asarray(part, WORD_DTYPE) for part in parts])


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    packed: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            self.packed.nbytes - 7, WORD_DTYPE, self.packed, strides=1
        )
        bit_offsets = indices * self.width
        byte_offsets = np.minimum(bit_offsets >> 3, len(unaligned_words) - 1)
        chunks = unaligned_words[byte_offsets] >> (bit_offsets - 8 * byte_offsets).view(
            np.uint64
        )
        return chunks.astype(np.uint32) & (2**self.width - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the values before each index that continue into the next level."""
        blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        masks = np.array([2**bits - 1 for bits in range(65)], WORD_DTYPE)[prefix_bits]
        popcounts = np.bitwise_count(
            self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] & masks
        )
        return (self.directory[blocks] + popcounts.sum(axis=1)).astype(np.int64)


class AddressableCodes:
    """Zero-copy reader for encoded words, which may be backed by a memory-mapped file."""

    def __init__(self, words: np.ndarray) -> None:
        self._levels = []
        n_levels = int(words[0])
        words = words[1:]
        for level in range(1, n_levels + 1):
            width, count = map(int, words[:2])
            n_rank_blocks = _count_blocks(count) if level < n_levels else 0
            sizes = [
                _count_blocks(count) * _BLOCK_WORDS * width,
                n_rank_blocks * _BLOCK_WORDS,
                n_rank_blocks,
            ]
            *sections, words = np.split(words[2:], np.cumsum(sizes))
            self._levels.append(_Level(width, count, *sections))

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, indices) -> np.ndarray:
        """Decode the values at the given indices. Any lookup reads only a few words per level."""
        return self._read(np.asarray(indices, np.int64), consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)`` using only one rank query per level."""
        return self._read(np.arange(start, stop, dtype=np.int64), consecutive=True)

    def _read(
        self, indices: np.ndarray, consecutive: bool, depth: int = 0
    ) -> np.ndarray:
        level = self._levels[depth]
        if len(indices) and not 0 <= indices.min() <= indices.max() < level.count:
            raise IndexError(f"there are only {level.count} values")
        values = level.chunks(indices)
        if depth + 1 < len(self._levels):
            continued = np.flatnonzero(level.goes_on(indices))
            if consecutive:
                next_indices = level.rank(indices[continued[:1]]) + np.arange(
                    len(continued)
                )
            else:
                next_indices = level.rank(indices[continued])
            values[continued] |= (
                self._read(next_indices, consecutive, depth + 1) << level.width
            )
        return values
