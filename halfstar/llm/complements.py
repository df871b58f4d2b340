"""Bin packing for one bounded group of lengths: exact fills first, then best-fit decreasing for the remainder."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets

MAX_PARTNERS = 3


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Equal lengths are placed in input order."""
    exact_bins, remaining = _find_exact_fills(
        np.bincount(lengths, minlength=capacity + 1), capacity
    )
    bins = _pack_remaining(
        exact_bins, remaining, capacity, n_ideal=-(-int(lengths.sum()) // capacity)
    )
    items_per_bin = np.array([len(items) for items in bins], np.int64)
    slot_lengths = np.array([length for items in bins for length in items], np.int64)
    starts = lengths_to_offsets(slot_lengths)[:-1]
    offsets = starts - np.repeat(
        starts[lengths_to_offsets(items_per_bin)[:-1]], items_per_bin
    )

    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return (
        np.repeat(np.arange(len(bins)), items_per_bin)[slot_indices],
        offsets[slot_indices],
    )


class SubsetSumIndex:
    """Track how many combinations of one, two or three available lengths sum to each total.

    The counts are the coefficients of a generating function: the product, over lengths n, of
    1 + y x^n + (y x^n)^2 + (y x^n)^3, with each factor truncated if fewer items remain. Updating an item count
    therefore divides out the old factor and multiplies in the new one.
    """

    def __init__(self, length_counts: np.ndarray):
        self.stock = np.zeros_like(length_counts)
        self.ways = np.zeros((MAX_PARTNERS + 1, len(length_counts)), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(length_counts).tolist():
            self.add(length, length_counts[length])

    def add(self, length: int, n_items: int) -> None:
        """Add ``n_items`` of the given length. A negative count removes items."""
        old_degree = min(self.stock[length], MAX_PARTNERS)
        self.stock[length] += n_items
        new_degree = min(self.stock[length], MAX_PARTNERS)
        if old_degree != new_degree:
            for size in range(1, MAX_PARTNERS + 1):
                for target, term in self._terms(size, length, old_degree):
                    target -= term
            for size in range(MAX_PARTNERS, 0, -1):
                for target, term in self._terms(size, length, new_degree):
                    target += term

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available lengths, at most three, that sum to ``gap``, or None if there is no match."""
        sizes = np.flatnonzero(self.ways[:, gap])
        return self._combination(int(sizes[0]), gap) if len(sizes) else None

    def _combination(self, size: int, total: int) -> list[int] | None:
        if not self.ways[size, total]:
            return None
        if size <= 1:
            return [total] * size
        # Maximize the shortest length in the combination to save short items, which are the easiest to place.
        candidates = np.arange(total // size, 0, -1)
        for length in candidates[
            (self.stock[candidates] > 0) & (self.ways[size - 1, total - candidates] > 0)
        ].tolist():
            self.add(length, -1)
            rest = self._combination(size - 1, total - length)
            self.add(length, 1)
            if rest is not None:
                return [*rest, length]
        return None

    def _terms(
        self, size: int, length: int, degree: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_totals = len(self.stock)
        for n_used in range(1, min(degree, size) + 1):
            if (shift := n_used * length) < n_totals:
                yield self.ways[size, shift:], self.ways[
                    size - n_used, : n_totals - shift
                ]


def _find_exact_fills(
    length_counts: np.ndarray, capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the exactly filled bins and the unpacked lengths.

    Each bin starts with the longest available item, and each exact fill is repeated until its items run out.
    """
    index = SubsetSumIndex(length_counts)
    bins, remaining = [], []
    for longest in np.flatnonzero(length_counts)[::-1].tolist():
        while n_available := index.stock[longest]:
            index.add(longest, -1)
            complement = index.complement(capacity - longest)
            index.add(longest, 1)
            if complement is None:
                remaining += [longest] * n_available
                index.add(longest, -n_available)
                break
            required_counts = Counter([longest, *complement])
            n_bins = min(
                index.stock[length] // n_needed
                for length, n_needed in required_counts.items()
            )
            bins += [[longest, *complement]] * n_bins
            for length, n_needed in required_counts.items():
                index.add(length, -n_needed * n_bins)
    return bins, remaining


def _pack_remaining(
    exact_bins: list[list[int]], remaining: list[int], capacity: int, n_ideal: int
) -> list[list[int]]:
    """Pack the remaining lengths and return all bins.

    Exact fills may have used up the short items, so some are repacked if that reduces the total number of bins.
    """
    exact_bins = sorted(exact_bins, key=len, reverse=True)
    best_bins = [*exact_bins, *_best_fit_decreasing(remaining, capacity)]
    n_repacked = 1
    while len(best_bins) > n_ideal and n_repacked < len(exact_bins):
        repacked_bins = _best_fit_decreasing(
            chain(remaining, *exact_bins[:n_repacked]), capacity
        )
        best_bins = min(best_bins, [*exact_bins[n_repacked:], *repacked_bins], key=len)
        n_repacked *= 2
    return best_bins


def _best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Place each item, longest first, in the bin with the least remaining capacity that fits it."""
    bins: list[list[int]] = []
    gaps: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        if (best_fit_idx := bisect_left(gaps, (length, 0))) < len(gaps):
            gap, bin_idx = gaps.pop(best_fit_idx)
        else:
            gap, bin_idx = capacity, len(bins)
            bins.append([])
        bins[bin_idx].append(length)
        insort(gaps, (gap - length, bin_idx))
    return bins
