"""A word-level BPE tokenizer implemented as a deterministic transducer from bytes to token counts.

The transducer composes two state machines. The pre-tokenizer splits text into words and tracks only the type of the
current word. The encoder tokenizes a single word. A token sequence is the canonical encoding of its text if and only
if every adjacent pair is (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024), so the
encoder tracks only partially matched tokens. Both state spaces are finite but too large to enumerate up front:
``step`` computes single transitions, and :mod:`halfstar.llm.state_scan` lazily compiles them into a table.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import count

import numpy as np
from tokenizers import Tokenizer, normalizers

# Sentinel bytes for a special token and for end of text. Neither occurs in valid UTF-8.
SPECIAL_TOKEN, TEXT_END = b"\xfe", b"\xff"

# Byte-level vocabulary mapping: visible Latin-1 characters map to themselves, other bytes to U+0100 and up.
_PLACEHOLDER_CHARS = map(chr, count(256))
BYTE_ALPHABET = [
    char if char.isprintable() and char != " " else next(_PLACEHOLDER_CHARS)
    for char in map(chr, range(256))
]

# The tokenizer configuration that the state machines implement.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

_SPACE = "space"
_LETTER = "letter"
_DIGIT = "digit"
_SIGN = "sign"
_WORD_END = "\0"
_NO_MERGE_RANK = 1 << 30

# Flattened pairs of (candidate id, number of tokens counted but not yet emitted).
type WordState = tuple[int, ...]
# (bytes of an incomplete UTF-8 character, word type or contraction prefix, encoder state)
type State = tuple[bytes, str, WordState]


def splits_into_lower_case_words(config: dict) -> bool:
    return (config["normalizer"], config["pre_tokenizer"]) == (
        WORD_NORMALIZER,
        WORD_PRE_TOKENIZER,
    )


def check_supported(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer uses features that the transducer doesn't implement."""
    config = json.loads(definition)
    model = config["model"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (
        any(options)
        or not model.get("end_of_word_suffix")
        or not splits_into_lower_case_words(config)
    ):
        raise ValueError(
            "Only a plain BPE tokenizer over lower-case words with an end-of-word suffix is supported"
        )


class TokenTransducer:
    """Consumes the bytes returned by :meth:`prepare` and emits the same number of tokens as the tokenizer."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._words = _WordEncoder(config["model"])
        self._characters = cache(self._characters)
        self.start: State = (b"", _SPACE, self._words.start)

    def prepare(self, text: bytes) -> bytes:
        """Mark special tokens and apply NFC normalization, which can't be done with finite lookahead."""
        parts = (
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in self._special.split(text.decode(errors="replace"))
        )
        return SPECIAL_TOKEN.join(part.encode().lower() for part in parts) + TEXT_END

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Consume one byte and return the next state and the number of tokens it finalizes."""
        pending_bytes, mode, word_state = state
        if byte in SPECIAL_TOKEN + TEXT_END:
            return self.start, self._read(mode, word_state, " ", _SPACE)[2] + (
                byte in SPECIAL_TOKEN
            )
        pending_bytes += bytes([byte])
        if len(pending_bytes) < 1 + sum(
            pending_bytes[0] >= lead for lead in (0xC0, 0xE0, 0xF0)
        ):
            return (pending_bytes, mode, word_state), 0
        total = 0
        for char, char_class in self._characters(pending_bytes):
            mode, word_state, n_emitted = self._read(mode, word_state, char, char_class)
            total += n_emitted
        return (b"", mode, word_state), total

    def _read(
        self, mode: str, word_state: WordState, char: str, char_class: str
    ) -> tuple[str, WordState, int]:
        mode, parts = _pre_tokenize_step(mode, char, char_class)
        total = 0
        for i, part in enumerate(parts):
            if i:
                word_state, total = self._words.start, total + self._words.finish(
                    word_state
                )
            for byte in part.encode():
                word_state, n_emitted = self._words.step(word_state, byte)
                total += n_emitted
        return mode, word_state, total

    def _characters(self, encoded: bytes) -> list[tuple[str, str]]:
        """Normalize a character to ``(char, class)`` pairs, using the tokenizer itself to match its Unicode tables."""
        # A speculative scan may start in the middle of a multi-byte character.
        normalized = self._normalizer.normalize_str(encoded.decode(errors="ignore"))
        return [(char, self._kind(char)) for char in normalized]

    def _kind(self, char: str) -> str:
        n_words = len(self._pre_tokenizer.pre_tokenize_str(f"a{char}{char}a"))
        return {1: _LETTER, 2: _SPACE, 3: _SIGN, 4: _DIGIT}[n_words]


def _pre_tokenize_step(
    mode: str, char: str, char_class: str
) -> tuple[str, Sequence[str]]:
    """Advance the pre-tokenizer by one character. Return its next mode and its output, split at word boundaries."""
    if mode.startswith("'"):
        prefix, buffered = mode + char, mode[1:]
        if prefix in _CONTRACTIONS:
            return _SPACE, [buffered + char, ""]
        if any(contraction.startswith(prefix) for contraction in _CONTRACTIONS):
            return prefix, []
        if not buffered:
            return _pre_tokenize_step(_SIGN, char, char_class)
        mode, (first, *rest) = _pre_tokenize_step(_LETTER, char, char_class)
        return mode, ["", buffered + first, *rest]
    if char_class == _SPACE:
        return _SPACE, ["", ""]
    if char_class == _DIGIT:
        return _SPACE, ["", char, ""]
    if char_class == mode:
        return mode, [char]
    return char if char == "'" else char_class, ["", char]


class _WordEncoder:
    """Counts the tokens in a single word, one byte at a time.

    A candidate is a partially matched token: the prefix read so far, plus the set of tokens that start with that prefix
    and may follow the previous token. The set is stored as a bitmask over a contiguous range of the sorted vocabulary.
    """

    def __init__(self, model: dict):
        marked_tokens = {
            token: _mark_word_end(token, model["end_of_word_suffix"])
            for token in model["vocab"]
        }
        self._tokens = sorted(marked_tokens.values())
        token_index = {token: i for i, token in enumerate(self._tokens)}
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        marked_merges = (
            (marked_tokens[left], marked_tokens[right]) for left, right in merges
        )
        self._order = _MergeOrder(
            [len(token.removesuffix(_WORD_END)) == 1 for token in self._tokens],
            [
                (token_index[left], token_index[right], token_index[left + right])
                for left, right in marked_merges
            ],
        )
        self._candidates: list[tuple[str, int, int]] = []
        self._number, self._after, self._advance = (
            cache(self._number),
            cache(self._after),
            cache(self._advance),
        )
        self.start: WordState = (self._after(None), 0)

    def step(self, state: WordState, byte: int) -> tuple[WordState, int]:
        next_state = []
        for candidate, n_tokens in zip(state[::2], state[1::2]):
            extended, completed = self._advance(candidate, BYTE_ALPHABET[byte])
            if extended is not None:
                next_state += extended, n_tokens
            if completed is not None:
                new_entry = self._after(completed), n_tokens + 1
        # The input so far has a unique encoding, so exactly one candidate has completed.
        next_state += new_entry
        n_emitted = min(next_state[1::2])
        next_state[1::2] = [n_tokens - n_emitted for n_tokens in next_state[1::2]]
        return tuple(next_state), n_emitted

    def finish(self, state: WordState) -> int:
        """Return the number of tokens left to emit if the word ends here."""
        for candidate, n_tokens in zip(state[::2], state[1::2]):
            if self._advance(candidate, _WORD_END)[1] is not None:
                return n_tokens + 1
        return 0

    def _advance(self, candidate: int, symbol: str) -> tuple[int | None, int | None]:
        """Consume ``symbol`` and return the extended candidate and the completed token. Either may be ``None``."""
        prefix, range_start, allowed_mask = self._candidates[candidate]
        prefix += symbol
        low = bisect_left(self._tokens, prefix, range_start)
        high = bisect_left(self._tokens, prefix + chr(sys.maxunicode), low)
        allowed_mask = (allowed_mask >> (low - range_start)) & ((1 << (high - low)) - 1)
        completed = None
        if allowed_mask & 1 and self._tokens[low] == prefix:
            completed, allowed_mask = low, allowed_mask - 1
        return (
            self._number(prefix, low, allowed_mask) if allowed_mask else None
        ), completed

    def _after(self, token: int | None) -> int:
        allowed_mask = np.packbits(self._order.may_follow(token), bitorder="little")
        return self._number("", 0, int.from_bytes(allowed_mask.tobytes(), "little"))

    def _number(self, *candidate: str | int) -> int:
        self._candidates.append(candidate)
        return len(self._candidates) - 1


class _MergeOrder:
    """Determines which tokens can be adjacent: no merge may apply across their boundary while they are being built."""

    def __init__(
        self, is_single_byte: Sequence[bool], merges: Sequence[tuple[int, int, int]]
    ):
        self._parts: dict[int, tuple[int, int, int]] = {}
        self._ranks: dict[int, dict[int, int]] = defaultdict(dict)
        self._occurs = np.array(is_single_byte)
        for rank, (left, right, token) in enumerate(merges):
            if token in self._parts or not all(
                is_single_byte[part] or part in self._parts for part in (left, right)
            ):
                raise ValueError(
                    "Each token must come from one merge, listed after those of its parts"
                )
            self._occurs[token] = (
                self._occurs[left]
                and self._occurs[right]
                and not self._interfere(left, right)
            )
            self._parts[token] = left, right, rank
            self._ranks[left][right] = rank
        left_edges = [
            (token, *edge)
            for token in range(len(self._occurs))
            for edge in self._edge(token, 0)
        ]
        self._owners, self._starts, self._lifetimes = np.array(left_edges).T.copy()

    def may_follow(self, token: int | None) -> np.ndarray:
        """Return a boolean mask of the tokens that can follow ``token``, or start a word if ``token`` is ``None``."""
        allowed_mask = self._occurs.copy()
        if token is not None:
            min_ranks = np.full(len(allowed_mask), _NO_MERGE_RANK + 1)
            for suffix, parent_rank in self._edge(token, 1):
                ranks = self._ranks[suffix]
                prefixes, merge_ranks = (
                    np.fromiter(column, np.int64, len(ranks))
                    for column in (ranks, ranks.values())
                )
                np.minimum.at(
                    min_ranks,
                    prefixes[merge_ranks < parent_rank],
                    merge_ranks[merge_ranks < parent_rank],
                )
            allowed_mask[self._owners[min_ranks[self._starts] <= self._lifetimes]] = (
                False
            )
        return allowed_mask

    def _interfere(self, left: int, right: int) -> bool:
        # When overlapping merges tie on rank, the leftmost applies, so only one of the comparisons is strict.
        return any(
            (rank := self._ranks[suffix].get(prefix, _NO_MERGE_RANK))
            < suffix_parent_rank
            and rank <= prefix_parent_rank
            for suffix, suffix_parent_rank in self._edge(left, 1)
            for prefix, prefix_parent_rank in self._edge(right, 0)
        )

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """Yield ``(subtoken, parent merge rank)`` down the left (0) or right (1) spine of the token's merge tree."""
        yield token, _NO_MERGE_RANK
        while parts := self._parts.get(token):
            token = parts[side]
            yield token, parts[2]


def _mark_word_end(token: str, suffix: str) -> str:
    return token.removesuffix(suffix) + _WORD_END if token.endswith(suffix) else token
