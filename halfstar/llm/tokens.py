"""Token ids from the tokenizers library, which is asked only about the words that a worker hasn't met."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.blocks import TextBlock, row_slices, text_blocks, find_word_ends
from halfstar.llm.transducer import BYTE_ALPHABET, splits_into_lower_case_words
from halfstar.llm.word_cache import SLOT_BITS, WordCache

ID_TYPE = np.dtype("<u4")

# Letters that no normal form changes, perhaps after a space: one word to either kind of tokenizer.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_PUNCTUATION = "!\"#$%&'()*+,-./"
# Small enough for a block's arrays to stay in the processor's cache.
_BLOCK_BYTES = 256 << 10
_LIBRARY_CALL_BYTES = 16 << 10
_ID_LIST_TYPE = pa.list_(pa.uint32())


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """The JSON definition of a tokenizer. ``folder`` defaults to the environment variable ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The ids between consecutive offsets as binary values, each id a little-endian unsigned 32-bit integer."""
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, without added special tokens, truncation or padding.

    A tokenizer that is known to split at word ends encodes a text as it encodes its words, so the ids of words are
    kept in a cache of bounded size. Any other tokenizer is given the whole texts.
    """

    def __init__(
        self,
        definition: str,
        slot_bits: int = SLOT_BITS,
        block_bytes: int = _BLOCK_BYTES,
    ):
        self._definition = definition
        self._slot_bits = slot_bits
        self._block_bytes = block_bytes
        settings = json.loads(definition)
        self._by_word = _splits_at_word_ends(settings)
        self._lower_case = splits_into_lower_case_words(settings)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, with ``end_id`` after each, and the number that each has. Null is empty."""
        if self._by_word:
            parts = [np.zeros(0, ID_TYPE)]
            lengths = np.zeros(len(texts), np.int64)
            for block in text_blocks(texts, self._block_bytes):
                cuts = _find_split_points(block)
                block_ids, per_word = self._cache.encode(
                    block.data, cuts, self._encode_words
                )
                parts.append(block_ids)
                lengths[block.rows] += np.diff(
                    lengths_to_offsets(per_word)[np.searchsorted(cuts, block.offsets)]
                )
            ids = np.concatenate(parts)
        else:
            encoded = self._ask_library(texts.fill_null(""))
            ids = encoded.values.to_numpy()
            lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        return np.insert(ids, lengths_to_offsets(lengths)[1:], end_id), lengths + 1

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = self._ask_model(words.filter(is_plain))
        others = self._ask_library(words.filter(~is_plain))
        places = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([plain, others]).take(places)

    def _ask_model(self, plain_words: pa.Array) -> pa.Array:
        """Going straight to the library's model takes a third of the time of going through its splitting."""
        text = "\0".join(plain_words.to_pylist())
        if self._lower_case:
            text = text.lower().replace(" ", "")
        spelt = text.encode().decode("latin-1").translate(BYTE_ALPHABET)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in spelt.split(BYTE_ALPHABET[0])[: len(plain_words)]:
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, ID_TYPE))

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], _ID_LIST_TYPE)]
        for rows in row_slices(texts, _LIBRARY_CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._slot_bits)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_split_points(block: TextBlock) -> np.ndarray:
    """The ends of texts and of words, of a lone line break, and of a lower-case ASCII letter before a sign."""
    data = block.data
    ends = find_word_ends(block.data)
    breaks = ends[data[ends] == ord("\n")]
    before_letter = _in_byte_range(
        data.take(breaks + 1, mode="clip") | np.uint8(0x20), "a", "z"
    )
    signs = (
        np.flatnonzero(
            _in_byte_range(data[1:], _PUNCTUATION[0], _PUNCTUATION[-1])
            & _in_byte_range(data[:-1], "a", "z")
        )
        + 1
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[np.concatenate([block.offsets, ends, breaks[before_letter] + 1, signs])] = (
        True
    )
    return np.flatnonzero(is_cut)


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _splits_at_word_ends(settings: dict) -> bool:
    for token in settings["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & {*whitespace, *_PUNCTUATION}
        ):
            return False
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    is_byte_level = (
        not settings["normalizer"]
        and byte_level.items() <= (settings["pre_tokenizer"] or {}).items()
    )
    return is_byte_level or splits_into_lower_case_words(settings)
