"""A fixed-size, per-worker cache from words to token ids, with vectorized lookups over blocks of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import concat_ranges
from halfstar.llm.blocks import strings_from_buffers

SLOT_BITS = 21

_KEY_BYTES = 24
_IDS_PER_SLOT = 4
# A cache key is the word's bytes padded with 0xFF, which never occurs in valid UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.int64
)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class WordCache:
    """Direct-mapped cache: each word hashes to one slot, and a colliding word evicts the existing entry.

    Keys are compared in full, so hash collisions never return the wrong ids. Each slot stores a key and the location
    of its ids in a shared pool. The entire cache is cleared when the pool is full.
    """

    def __init__(self, slot_bits: int = SLOT_BITS):
        self._slot_bits = slot_bits
        self._slots = np.zeros((1 << slot_bits, 4), np.int64)
        self._pool = np.empty(_IDS_PER_SLOT << slot_bits, np.uint32)
        self._n_pooled = 0

    def encode(
        self,
        data: np.ndarray,
        split_points: np.ndarray,
        encode_misses: Callable[[pa.Array], pa.ListArray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split ``data`` into words at ``split_points`` and return their token ids and per-word token counts."""
        if self._n_pooled >= _IDS_PER_SLOT << self._slot_bits:
            self._slots[:], self._n_pooled = 0, 0
        lengths = np.diff(split_points)
        keys = _keys(data, split_points[:-1], lengths)
        slot_indices = self._homes(keys)
        slots = self._slots.take(slot_indices, axis=0)
        spans = slots[:, 3].copy()
        key_mismatch = (
            (slots[:, 0] != keys[:, 0])
            | (slots[:, 1] != keys[:, 1])
            | (slots[:, 2] != keys[:, 2])
        )

        misses = np.flatnonzero(key_mismatch | (lengths >= _KEY_BYTES))
        uncached_words = (
            strings_from_buffers(data, split_points).take(misses).dictionary_encode()
        )
        spans[misses] = self._add_to_pool(
            encode_misses(uncached_words.dictionary)
        ).take(uncached_words.indices)
        to_insert = misses[lengths[misses] < _KEY_BYTES]
        to_insert = to_insert[np.unique(slot_indices[to_insert], return_index=True)[1]]
        self._slots[slot_indices[to_insert]] = np.column_stack(
            [keys[to_insert], spans[to_insert]]
        )

        n_ids = spans & 0xFFFFFFFF
        return self._pool.take(concat_ranges(spans >> 32, n_ids)), n_ids

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.view(np.uint64).T:
            hashes = (hashes ^ hashes >> 32 ^ key_part) * _HASH_MULTIPLIER
        return (hashes >> 64 - self._slot_bits).view(np.int64)

    def _add_to_pool(self, encoded: pa.ListArray) -> np.ndarray:
        """Append id lists to the pool and return their spans: offset in the high 32 bits, length in the low 32."""
        offsets = self._n_pooled + encoded.offsets.to_numpy().astype(np.int64)
        if (extra_capacity := offsets[-1] - len(self._pool)) > 0:
            self._pool = np.pad(self._pool, (0, extra_capacity))
        self._pool[self._n_pooled : offsets[-1]] = encoded.values
        self._n_pooled = offsets[-1]
        return offsets[:-1] << 32 | np.diff(offsets)


def _keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sliding_windows = np.ndarray(
        len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
    )
    keys = sliding_windows[starts].view(np.int64).reshape(-1, 3)
    keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
    return keys
