"""Re-Pair compression of token id sequences (Larsson and Moffat, "Off-Line Dictionary-Based Compression", 2000).

The most frequent adjacent pairs are repeatedly replaced with new symbols. Each sweep over the sequence replaces
thousands of pairs at once. When two pairs overlap, the more frequent takes priority, as in the sequential algorithm.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.tokens import ID_TYPE

PAIRS_PER_SWEEP = 16_384
# Storing a rule costs two symbols and a length, so its pair must occur often enough to outweigh that overhead.
MIN_PAIR_COUNT = 5

_MIN_SAVING_RATIO = 0.02
_OVERLAP_ROUNDS = 3
_SLOT_BITS = 19
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MAGIC = b"RPG1"
_HEADER = struct.Struct("<4sIQQQ")


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar whose ``sequence`` of symbols encodes the token ids.

    Symbols are numbered with the ``terminals`` (token ids) first, followed by the ``rules``. Each rule is a pair of
    lower-numbered symbols, and ``rule_lengths`` holds the number of token ids it expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Grammar:
        """Compress token ids, stopping when the symbol space is exhausted or a sweep yields negligible savings."""
        is_present = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(is_present).astype(ID_TYPE)
        symbol_type = np.dtype(
            "<u2" if len(terminals) + PAIRS_PER_SWEEP <= 1 << 16 else "<u4"
        )
        sequence = (np.cumsum(is_present) - 1).astype(symbol_type).take(token_ids)
        rules = np.zeros((0, 2), symbol_type)
        lengths = np.ones(len(terminals), ID_TYPE)
        while max_new_rules := min(
            PAIRS_PER_SWEEP, np.iinfo(symbol_type).max + 1 - len(lengths)
        ):
            previous_length = len(sequence)
            sequence, new_rules = _replace_frequent_pairs(
                sequence, len(lengths), max_new_rules
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=ID_TYPE)]
            )
            if len(sequence) >= (1 - _MIN_SAVING_RATIO) * previous_length:
                break
        return cls(terminals, rules, lengths[len(terminals) :], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, using the rule lengths to skip symbols outside the range."""
        if start == stop:
            return np.zeros(0, ID_TYPE)
        first = np.searchsorted(self._positions, start, "right") - 1
        last = np.searchsorted(self._positions, stop)
        symbols = self.sequence[first:last]
        offsets = self._positions[first:last] - start
        expanded = np.zeros(stop - start, self.sequence.dtype)
        is_partial = stop - start < self._positions[-1]
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(expanded)) & (
                    offsets + self._lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # A nonterminal written here is later overwritten by the first terminal of its expansion.
            expanded.put(offsets, symbols, mode="clip")
            nonterminal_indices = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - len(self.terminals), axis=0
            ).T
            offsets = offsets.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            offsets = np.concatenate([offsets, offsets + self._lengths.take(left)])
        return self.terminals.take(expanded)

    def to_bytes(self) -> bytes:
        """Serialize a header (magic, symbol size, three counts), then terminals, rule lengths, rules and sequence."""
        header = _HEADER.pack(
            _MAGIC,
            self.sequence.itemsize,
            len(self.terminals),
            len(self.rules),
            len(self.sequence),
        )
        arrays = self.terminals, self.rule_lengths, self.rules, self.sequence
        return b"".join([header, *(array.tobytes() for array in arrays)])

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        magic, symbol_bytes, n_terminals, n_rules, n_symbols = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("This is not a compressed token shard")
        ids_and_lengths = np.frombuffer(
            data, ID_TYPE, n_terminals + n_rules, _HEADER.size
        )
        symbols = np.frombuffer(
            data,
            f"<u{symbol_bytes}",
            2 * n_rules + n_symbols,
            _HEADER.size + ids_and_lengths.nbytes,
        )
        rules, sequence = np.split(symbols, [2 * n_rules])
        return cls(
            ids_and_lengths[:n_terminals],
            rules.reshape(-1, 2),
            ids_and_lengths[n_terminals:],
            sequence,
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )

    @cached_property
    def _positions(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths.take(self.sequence))


def _replace_frequent_pairs(
    sequence: np.ndarray, next_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement sweep and return the shortened sequence and the new rules."""
    bits = 8 * sequence.itemsize
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    top_pairs = _most_frequent_pairs(pairs, max_pairs)
    ranks = _lookup_pair_ranks(pairs, top_pairs)
    positions = _resolve_overlaps(ranks)
    pair_indices = ranks.take(positions) - 1

    meets_min_count = (
        np.bincount(pair_indices, minlength=len(top_pairs)) >= MIN_PAIR_COUNT
    )
    eligible = np.flatnonzero(meets_min_count.take(pair_indices))
    positions = positions.take(eligible)
    pair_indices = pair_indices.take(eligible)
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = (
        (next_symbol - 1 + np.cumsum(meets_min_count))
        .astype(sequence.dtype)
        .take(pair_indices)
    )
    keep_mask[positions + 1] = False
    rules = np.stack(
        [top_pairs[meets_min_count] >> bits, top_pairs[meets_min_count]], axis=1
    ).astype(sequence.dtype)
    return replaced.take(np.flatnonzero(keep_mask)), rules


def _most_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Return the top ``max_pairs`` pairs that occur at least ``MIN_PAIR_COUNT`` times, in ascending frequency order."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[MIN_PAIR_COUNT - 1 :]
    candidates, excess_counts = np.unique(
        shifted[shifted == sorted_pairs[: len(shifted)]], return_counts=True
    )
    return candidates[np.argsort(excess_counts, kind="stable")[-max_pairs:]]


def _lookup_pair_ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based position in ``top_pairs``, or 0 if it is absent.

    On a hash collision, the less frequent pair also gets 0 and is deferred to a later sweep.
    """
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(_GOLDEN_RATIO >> (64 - bits) | 1)
    hash_table = np.zeros(1 << _SLOT_BITS, np.uint16)
    np.maximum.at(
        hash_table,
        top_pairs * multiplier >> (bits - _SLOT_BITS),
        np.arange(1, len(top_pairs) + 1, dtype=np.uint16),
    )
    ranks = hash_table.take(pairs * multiplier >> (bits - _SLOT_BITS))
    return ranks * (np.pad(top_pairs, (1, 0)).take(ranks) == pairs)


def _resolve_overlaps(ranks: np.ndarray) -> np.ndarray:
    """Return non-overlapping positions to replace, selecting pairs that outrank their still-eligible neighbours."""
    priorities = np.pad(2 * ranks, 1)
    # Adjacent pairs of equal rank come from a run of one symbol. Break ties by parity to replace every other pair.
    priorities[1::2] += priorities[1::2] > 0
    is_selected = np.zeros(len(priorities), bool)
    for _ in range(_OVERLAP_ROUNDS):
        is_selected[1:-1] |= (priorities[1:-1] > priorities[:-2]) & (
            priorities[1:-1] > priorities[2:]
        )
        priorities[1:-1] *= ~(is_selected[:-2] | is_selected[2:])
    return np.flatnonzero(is_selected[1:-1])
