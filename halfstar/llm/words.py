"""Tokenization of text blocks into words and character n-grams, encoded as integer arrays for both classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import lengths_to_offsets, concat_ranges
from halfstar.llm.blocks import (
    BLOCK_BYTES,
    strings_to_buffers,
    strings_from_buffers,
    text_blocks,
)

# A sliding window packs five symbols of a word, the latest in the lowest bits. It is zero-padded at the word's start.
ORDER = 5
SYMBOL_BITS = 12
# An n-gram has level n; whole words use the level above the longest n-gram.
WORD_LEVEL = ORDER + 1
# A model key is an n-gram or a word hash, with its level in the high bits.
LEVEL_SHIFT = ORDER * SYMBOL_BITS
WORD_END = ord(" ")
# Longer runs of letters are split into several words, regardless of text size, to bound the cost per word.
MAX_LETTERS = 64
WORD_BLOCK_BYTES = BLOCK_BYTES // 2

# Latin, Greek, Cyrillic, Hebrew and Arabic letters keep their code points. All others share the upper half of the range.
_N_DIRECT_SYMBOLS = 1 << (SYMBOL_BITS - 1)
_NON_ASCII_SEPARATOR = r"[^\p{L}\p{M}\x00-\x7F]"
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else WORD_END for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_blocks(
    texts: pa.Array, block_bytes: int = WORD_BLOCK_BYTES
) -> Iterator[Words]:
    """Tokenize ``texts`` one block at a time. A word that spans a block boundary is carried over to the next block."""
    carryover = b""
    for block, next_block in pairwise(
        chain(text_blocks(texts, block_bytes, split_words=True), [None])
    ):
        data, offsets = strings_to_buffers(
            pc.utf8_lower(
                pc.replace_substring_regex(block.texts, _NON_ASCII_SEPARATOR, " ")
            )
        )
        normalized = carryover + data.tobytes().translate(_ASCII_NORMALIZATION_TABLE)
        carryover = b""
        if next_block and next_block.rows == block.rows:
            last_token = normalized[normalized.rfind(WORD_END) + 1 :].decode()
            carryover = last_token[
                len(last_token) // MAX_LETTERS * MAX_LETTERS :
            ].encode()
        offsets[-1] = len(normalized) - len(carryover)
        yield Words.of(block.rows, strings_from_buffers(normalized, offsets))


def last_symbols(windows: np.ndarray, n_symbols: int | np.ndarray) -> np.ndarray:
    return windows & ((1 << SYMBOL_BITS * n_symbols) - 1)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words (lowercase runs of letters and marks) from the given ``rows`` of a batch.

    For each occurrence, ``text_of`` holds the index of its text and ``word_of`` its index into the distinct
    ``spellings``. ``lengths`` holds each distinct word's symbol count, including the end marker. For each of those
    symbols, ``window_of`` holds an index into the distinct ``windows``.
    """

    rows: slice
    text_of: np.ndarray
    word_of: np.ndarray
    spellings: pa.Array
    lengths: np.ndarray
    window_of: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, rows: slice, normalized_texts: pa.Array) -> Words:
        """Tokenize texts that contain only letters, marks and spaces."""
        tokens = pc.ascii_split_whitespace(normalized_texts)
        text_indices = pc.list_parent_indices(tokens).to_numpy()
        if (
            is_long := pc.greater(pc.binary_length(tokens.values), MAX_LETTERS)
        ).true_count:
            split_tokens = pc.replace_substring_regex(
                tokens.values.filter(is_long), f"(.{{{MAX_LETTERS}}})", r"\1 "
            )
            tokens = pc.ascii_split_whitespace(
                pc.replace_with_mask(tokens.values, is_long, split_tokens)
            )
            text_indices = text_indices[pc.list_parent_indices(tokens).to_numpy()]
        # Splitting produces empty strings, so assign them dictionary index 0 and then filter them out.
        encoded = pa.chunked_array(
            [pa.array([""], pa.large_string()), tokens.values]
        ).dictionary_encode()
        word_indices = (
            np.concatenate([chunk.indices for chunk in encoded.chunks])[1:] - 1
        )
        vocabulary = encoded.chunks[-1].dictionary[1:]
        lengths, windows = _build_symbol_windows(vocabulary)
        text_indices = text_indices[word_indices >= 0]
        word_indices = word_indices[word_indices >= 0]
        return cls(
            rows,
            text_indices,
            word_indices,
            vocabulary,
            lengths,
            np.array(windows.indices),
            np.array(windows.dictionary),
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each distinct word in ``window_of``."""
        return lengths_to_offsets(self.lengths)[:-1]

    @cached_property
    def keys(self) -> np.ndarray:
        """The model key of each distinct word."""
        mixed = self.windows.view(np.uint64) * _HASH_MULTIPLIER
        hashes = self.sum_by_word((mixed ^ mixed >> 29) * _HASH_MULTIPLIER >> 4).view(
            np.int64
        )
        return WORD_LEVEL << LEVEL_SHIFT | last_symbols(hashes, ORDER)

    def sum_by_word(self, window_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(window_values.take(self.window_of, axis=0), self.starts)

    def count_windows(self, word_counts: np.ndarray) -> np.ndarray:
        """Count the occurrences of each window, given the count of each distinct word."""
        return np.bincount(self.window_of, np.repeat(word_counts, self.lengths)).astype(
            np.int64
        )

    def add_by_text(self, totals: np.ndarray, word_values: np.ndarray) -> None:
        """Sum the word values of each text and add them to its entry in the batch's ``totals``, in place."""
        totals[self.rows] += np.bincount(
            self.text_of, word_values.take(self.word_of), len(totals[self.rows])
        )


def _build_symbol_windows(words: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        strings_to_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    symbols = np.where(
        code_points < _N_DIRECT_SYMBOLS,
        code_points,
        _N_DIRECT_SYMBOLS | code_points & (_N_DIRECT_SYMBOLS - 1),
    )
    symbols = np.insert(symbols, lengths_to_offsets(lengths)[1:], WORD_END).astype(
        np.int64
    )
    windows = symbols.copy()
    for lag in range(1, ORDER):
        windows[lag:] |= symbols[:-lag] << SYMBOL_BITS * lag
    window_lengths = np.minimum(
        concat_ranges(np.ones_like(lengths), lengths + 1), ORDER
    )
    return (
        lengths + 1,
        pa.array(last_symbols(windows, window_lengths)).dictionary_encode(),
    )
