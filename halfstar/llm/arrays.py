"""NumPy helpers for ragged arrays, shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[positions] == query_keys, positions, -1)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is several times faster than hashing in ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]


def iter_slices(length: int, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``batch_size`` that cover ``length`` items."""
    return (
        slice(start, min(start + batch_size, length))
        for start in range(0, length, batch_size)
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert an Arrow list array to a matrix, right-padding shorter lists with zeros."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(lists)
    return matrix
