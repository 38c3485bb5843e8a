"""A per-task cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from salestrata.llm.batches import from_bytes, get_list_offsets, to_list_array

_MEMO_BYTES = 48 << 20


class WordTokenCache:
    """Caches token IDs by word, up to a fixed size in bytes. Entries are never evicted."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        encode_words: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Encode text bytes as token IDs. ``split_mask`` marks bytes where a token must start."""
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, from_bytes(data, bounds)]
        ).dictionary_encode()
        token_ids = pa.concat_arrays(
            [self._ids, encode_words(encoded.dictionary[n_cached:])]
        )
        if encoded.dictionary.nbytes + token_ids.nbytes <= _MEMO_BYTES:
            self._words, self._ids = encoded.dictionary, token_ids
        ids_by_word = token_ids.take(encoded.indices[n_cached:])
        return to_list_array(
            ids_by_word.flatten(),
            get_list_offsets(ids_by_word)[np.searchsorted(bounds, offsets)],
        )
