"""MaxScore (Turtle and Flood, 1995) over a single index segment, with term-pair upper bounds.

Query terms are ordered from most to least frequent. The longest prefix whose upper bound is below the score threshold
is non-essential: its posting lists are never scanned, only probed for candidates produced by the essential terms. A
candidate is pruned as soon as the remaining terms can't raise its score to the threshold.

Two terms rarely reach their maximum impacts in the same document. For each pair of adjacent terms, the index therefore
stores the documents containing both, sorted by combined impact. The first entry gives a tighter upper bound than the
sum of the two maxima, and the listed documents are good candidates for seeding the threshold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from halfstar.llm.arrays import (
    distinct,
    find,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)

DOC_TYPE = np.dtype("<u2")
MAX_SEGMENT_DOCS = 1 << 8 * DOC_TYPE.itemsize

_INT64_TYPE = np.dtype("<i8")
_PAIRS_PER_BATCH = 128


@dataclass(frozen=True)
class PostingLists:
    """A segment's posting lists of documents and impact scores, indexed by list id."""

    offsets: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray

    @classmethod
    def from_bytes(cls, data: bytes, n_lists: int) -> PostingLists:
        offsets = np.frombuffer(data, _INT64_TYPE, n_lists + 1)
        impacts = np.frombuffer(data, _INT64_TYPE, offsets[-1], offsets.nbytes)
        return cls(
            offsets,
            np.frombuffer(data, DOC_TYPE, offsets[-1], offsets.nbytes + impacts.nbytes),
            impacts,
        )

    def to_bytes(self) -> bytes:
        return b"".join(
            [
                self.offsets.astype(_INT64_TYPE),
                self.impacts.astype(_INT64_TYPE),
                self.docs.astype(DOC_TYPE),
            ]
        )

    def __getitem__(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[list_id], self.offsets[list_id + 1])
        return self.docs[entries], self.impacts[entries]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def maxima(self) -> np.ndarray:
        return np.maximum.reduceat(np.append(self.impacts, 0), self.offsets[:-1]) * (
            self.lengths > 0
        )

    def entries_of(self, list_ids: np.ndarray) -> np.ndarray:
        return concat_ranges(self.offsets[list_ids], self.lengths[list_ids])

    def probe(self, list_id: int, candidates: np.ndarray) -> np.ndarray | int:
        """Look up each candidate document's impact, or 0 if absent. The posting list must be sorted by document."""
        docs, impacts = self[list_id]
        if not len(docs):
            return 0
        positions = docs.searchsorted(candidates)
        return impacts.take(positions, mode="clip") * (
            docs.take(positions, mode="clip") == candidates
        )


def intersect(postings: PostingLists, pairs: np.ndarray, k: int) -> PostingLists:
    """Intersect the posting lists of each (common, rare) term pair, keeping the top ``k`` by combined impact."""
    keys = (
        np.repeat(np.arange(len(postings.lengths)) * MAX_SEGMENT_DOCS, postings.lengths)
        + postings.docs
    )
    result_pair_ids = [np.zeros(0, int)]
    docs = [postings.docs[:0]]
    impacts = [postings.impacts[:0]]
    for chunk in iter_slices(len(pairs), _PAIRS_PER_BATCH):
        rare_idx = postings.entries_of(pairs[chunk, 1])
        pair_ids = np.repeat(
            np.arange(chunk.start, chunk.stop), postings.lengths[pairs[chunk, 1]]
        )
        common_idx = find(
            keys, pairs[pair_ids, 0] * MAX_SEGMENT_DOCS + postings.docs[rare_idx]
        )
        pair_ids, rare_idx, common_idx = (
            values[common_idx >= 0] for values in (pair_ids, rare_idx, common_idx)
        )
        pair_impacts = postings.impacts[rare_idx] + postings.impacts[common_idx]
        top_k = np.lexsort((-pair_impacts, pair_ids))[
            np.arange(len(pair_ids)) - np.searchsorted(pair_ids, pair_ids) < k
        ]
        result_pair_ids.append(pair_ids[top_k])
        docs.append(postings.docs[rare_idx[top_k]])
        impacts.append(pair_impacts[top_k])
    offsets = lengths_to_offsets(
        np.bincount(np.concatenate(result_pair_ids), minlength=len(pairs))
    )
    return PostingLists(offsets, np.concatenate(docs), np.concatenate(impacts))


def prefix_bounds(term_maxima: Sequence[int], pair_maxima: Sequence[int]) -> list[int]:
    """Return score upper bounds for the first 0, 1, 2, ... terms, using the tightest split into terms and pairs."""
    bounds = [0, *term_maxima[:1]]
    for prev_max, term_max, pair_max in zip(term_maxima, term_maxima[1:], pair_maxima):
        bounds.append(
            min(bounds[-1] + term_max, bounds[-2] + max(prev_max, term_max, pair_max))
        )
    return bounds


@dataclass(frozen=True)
class ImpactSegment:
    n_docs: int
    terms: PostingLists
    pairs: PostingLists

    def search(
        self, terms: np.ndarray, pairs: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents and scores at or above a positive ``threshold``. ``pairs`` links adjacent ``terms``."""
        bounds = prefix_bounds(
            self.terms.maxima[terms].tolist(), self.pairs.maxima[pairs].tolist()
        )
        n_nonessential = bisect_left(bounds, threshold) - 1
        partial_scores = np.zeros(self.n_docs, np.int64)
        essential_idx = self.terms.entries_of(terms[n_nonessential:])
        np.add.at(
            partial_scores,
            self.terms.docs[essential_idx],
            self.terms.impacts[essential_idx],
        )
        docs = np.flatnonzero(
            partial_scores >= threshold - bounds[n_nonessential]
        ).astype(DOC_TYPE)
        scores = partial_scores[docs]
        while n_nonessential and len(docs):
            n_nonessential -= 1
            scores += self.terms.probe(terms[n_nonessential], docs)
            can_reach_threshold = scores >= threshold - bounds[n_nonessential]
            docs = docs[can_reach_threshold]
            scores = scores[can_reach_threshold]
        return docs, scores

    def first_floor(self, terms: np.ndarray, pairs: np.ndarray, k: int) -> int:
        """Return an initial threshold: the ``k``-th highest score of the pair lists' documents, falling back to 1."""
        docs = distinct(self.pairs.docs[self.pairs.entries_of(pairs)])
        if len(docs) < k:
            return 1
        return max(
            1,
            int(
                np.partition(sum(self.terms.probe(term, docs) for term in terms), -k)[
                    -k
                ]
            ),
        )
