"""Helpers for processing Arrow text batches as flat numpy arrays of bytes, chars, words or lines.

Each flat array has ``offsets``: segment ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from salestrata.llm.corpus import WORD_PATTERN, text_or_empty

# Processing a slice uses tens of times its size in memory.
SLICE_BYTES = 4 << 20

# Maps each character kind to its Unicode general categories.
CHARACTER_KINDS = {
    "capital": ("Lu", "Lt"),
    "small": ("Ll", "Lm", "Lo", "M"),
    "digit": ("N",),
    "punctuation": ("P",),
    "symbol": ("S", "C", "Z"),
}


def to_valid_utf8() -> Column:
    """Sanitise ``text`` for Arrow by converting invalid UTF-8 to the replacement character."""
    return make_valid_utf8(text_or_empty()).alias("text")


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices of about ``max_bytes`` of text. A single text is never split."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], max_bytes)
    )


def add_text_metrics(
    docs_df: DataFrame,
    metrics_fn: Callable[[pa.Array], dict[str, object]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``metrics_fn`` computes from slices of the text column.

    Only the text is sent to Python workers, so other columns may have any name and type.
    """
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, max_bytes):
                columns = metrics_fn(texts[row_slice])
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in names], names
                )

    result = arrow_udf(compute_metrics, return_type)(to_valid_utf8())
    return docs_df.withColumns({name: result[name] for name in names})


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sum_dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), sum_dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sum_dtype)
    return sums


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions where a window of ``width`` fits within its segment."""
    mask = np.ones(offsets[-1], bool)
    for distance in range(1, width):
        mask[offsets[offsets >= distance] - distance] = False
    return mask


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        to_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(strings).to_numpy())


def count_character_kinds(strings: pa.Array) -> dict[str, np.ndarray]:
    """Count the characters of each kind in every string."""
    code_points, offsets = to_code_points(strings)
    frequencies = np.bincount(code_points)
    kind_lookup = np.zeros(len(frequencies), np.uint8)
    for code_point in np.flatnonzero(frequencies):
        category = unicodedata.category(chr(code_point))
        kind_lookup[code_point] = list(
            map(category.startswith, CHARACTER_KINDS.values())
        ).index(True)
    flat_indices = kind_lookup[code_points].astype(np.int64) * len(
        strings
    ) + get_segment_ids(offsets)
    counts = np.bincount(flat_indices, minlength=len(CHARACTER_KINDS) * len(strings))
    return dict(
        zip(CHARACTER_KINDS, counts.reshape(len(CHARACTER_KINDS), len(strings)))
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each bit affects all others."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty string, stable across processes."""
    data, offsets = to_bytes(strings)
    positions = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
    return splitmix64(
        np.add.reduceat(
            splitmix64((positions << 8 | data).view(np.uint64)), offsets[:-1]
        )
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, stable across processes, and each text's offsets.

    Words are read in place, eight bytes at a time, avoiding per-word string copies and lookups.
    """
    data, offsets = to_bytes(texts)
    # A space before each text separates words; eight trailing spaces prevent out-of-bounds reads.
    padded = np.insert(data, np.append(offsets, [len(data)] * 7), ord(" "))
    is_whitespace = (padded == ord(" ")) | (
        (padded >= ord("\t")) & (padded <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(n_chunks)
    bytes_left = np.repeat(
        ends - starts + 8 * chunk_offsets[:-1], n_chunks
    ) - np.arange(0, 8 * chunk_offsets[-1], 8)
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[
        np.repeat(ends, n_chunks) - bytes_left
    ]
    chunks <<= np.maximum(64 - 8 * bytes_left, 0).view(np.uint64)
    chunks += bytes_left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = np.diff(
        sizes_to_offsets(splitmix64(chunks).view(np.int64))[chunk_offsets]
    ).view(np.uint64)
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _filter_lists(lists: pa.ListArray, mask: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return (
        lists.flatten().filter(mask),
        sizes_to_offsets(to_numpy_mask(mask))[get_list_offsets(lists)],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    return _filter_lists(words, pc.not_equal(pc.binary_length(words.flatten()), 0))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on line feeds only, dropping blank lines."""
    lines = pc.split_pattern(texts, "\n")
    return _filter_lists(lines, pc.match_substring_regex(lines.flatten(), WORD_PATTERN))


@dataclass(frozen=True)
class EncodedTerms:
    """Dictionary-encoded words or lines, so that each distinct term is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, offsets: np.ndarray) -> EncodedTerms:
        encoded = terms.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the term values in each text, given one value per distinct term."""
        return sum_segments(values[self.codes], self.offsets)

    def seen_before(self) -> np.ndarray:
        """Return a mask of the terms that occurred earlier in the same text."""
        text_term_keys = pa.array(
            get_segment_ids(self.offsets) * len(self.distinct) + self.codes
        )
        running_max = np.maximum.accumulate(
            text_term_keys.dictionary_encode().indices.to_numpy()
        )
        return np.diff(running_max, prepend=-1) == 0
