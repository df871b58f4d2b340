"""Split a batch of texts into similarly sized blocks so that working memory doesn't scale with the longest text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import lengths_to_offsets

BLOCK_BYTES = 4 << 20

_SEARCH_BYTES = 4096
_UTF8_CONTINUATION_PREFIX = 0b10
_MULTIBYTE_SPACES = [
    character.encode()
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]
_IS_MULTIBYTE_SPACE_SUFFIX = np.zeros((256, 256), bool)
_IS_MULTIBYTE_SPACE_SUFFIX[
    [space[-2] for space in _MULTIBYTE_SPACES],
    [space[-1] for space in _MULTIBYTE_SPACES],
] = True


@dataclass(frozen=True)
class TextBlock:
    """The UTF-8 bytes of consecutive ``rows`` in a batch, or of one chunk of a long row."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> pa.Array:
        return strings_from_buffers(self.data, self.offsets)


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from data and offset buffers."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of ASCII whitespace preceded by a character that is not Unicode whitespace."""
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    last_idx = np.flatnonzero(is_space[2:] & (data[1:-1] > ord(" "))) + 1
    multibyte = np.flatnonzero(data[last_idx] >= 0x80)
    return (
        np.delete(
            last_idx,
            multibyte[
                _IS_MULTIBYTE_SPACE_SUFFIX[
                    data[last_idx[multibyte] - 1], data[last_idx[multibyte]]
                ]
            ],
        )
        + 1
    )


def row_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole rows totalling at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, split_words: bool = False
) -> Iterator[TextBlock]:
    """Yield ``texts`` as ordered blocks, treating nulls as empty. Oversized texts are split at word boundaries.

    With ``split_words``, a run of non-whitespace that is itself longer than a block is split at a character boundary.
    """
    for rows in row_slices(texts, block_bytes):
        data, offsets = strings_to_buffers(texts[rows])
        if len(data) <= block_bytes:
            yield TextBlock(rows, data, offsets)
            continue
        while len(data):
            end = _next_word_end(
                data[: 2 * block_bytes] if split_words else data, block_bytes
            )
            while end < len(data) and data[end] >> 6 == _UTF8_CONTINUATION_PREFIX:
                end += 1
            yield TextBlock(rows, data[:end], np.array([0, end]))
            data = data[end:]


def _next_word_end(data: np.ndarray, min_offset: int) -> int:
    for start in range(min_offset, len(data), _SEARCH_BYTES):
        if len(ends := find_word_ends(data[start : start + _SEARCH_BYTES])):
            return start + int(ends[0])
    return len(data)
