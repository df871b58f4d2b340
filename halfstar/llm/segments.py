"""Inner product bounds for integer vectors, based on per-segment means and standard deviations.

Over a segment of ``m`` components, ``x . y = m * mean(x) * mean(y) + (x - mean(x)) . (y - mean(y))``, and the last term
is at most ``m * std(x) * std(y)`` in absolute value (Cauchy-Schwarz). Subdividing segments never loosens the bound, so
pairs are checked at the coarsest level first and reach the finer levels only if they have not been pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import as_lists, as_matrix

SEGMENT_LENGTHS = (32, 8, 2)

# Four times the maximum single-precision rounding error per operation, relative to the product of the vector norms.
_ROUNDING_ERROR = 2.0**-22
_EXTRA_ROUNDING_STEPS = 8


def summary_schema(segment_lengths: Sequence[int]) -> str:
    return ", ".join(
        f"{stat}_{length} ARRAY<FLOAT>"
        for length in segment_lengths
        for stat in ("means", "deviations")
    )


def summarise_segments(
    vectors: np.ndarray, segment_lengths: Sequence[int]
) -> dict[str, pa.Array]:
    """Compute per-segment means and standard deviations, scaled by the square root of the segment length.

    A slack term is prepended to the deviations. The product of two vectors' slack terms covers all rounding error.
    """
    columns = {}
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    for length in segment_lengths:
        n_segments = -(-vectors.shape[1] // length)
        padded = np.pad(vectors, [(0, 0), (0, n_segments * length - vectors.shape[1])])
        segments = padded.reshape(len(vectors), n_segments, length) * np.sqrt(length)
        slack = norms * np.sqrt((n_segments + _EXTRA_ROUNDING_STEPS) * _ROUNDING_ERROR)
        columns[f"means_{length}"] = as_lists(segments.mean(axis=2).astype(np.float32))
        columns[f"deviations_{length}"] = as_lists(
            np.hstack([slack, segments.std(axis=2)]).astype(np.float32)
        )
    return columns


def common_width(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Truncate both matrices to the narrower width. The dropped columns would only be multiplied by zeros."""
    return left[:, : right.shape[1]], right[:, : left.shape[1]]


@dataclass(frozen=True)
class SegmentSummaries:
    """Segment means and standard deviations for a batch of vectors, at each level from coarse to fine."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> SegmentSummaries:
        lengths = [
            name.removeprefix("means_")
            for name in batch.column_names
            if name.startswith("means_")
        ]
        columns = [
            (batch[f"means_{length}"], batch[f"deviations_{length}"])
            for length in lengths
        ]
        return cls(
            [
                (as_matrix(means, np.float32), as_matrix(deviations, np.float32))
                for means, deviations in columns
            ]
        )

    def bounds(
        self, level: int, rows: np.ndarray, other: SegmentSummaries, columns: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return lower and upper inner product bounds for ``rows`` against the ``other`` vectors at ``columns``."""
        stat_pairs = zip(self.levels[level], other.levels[level])
        centre, radius = (
            np.inner(*common_width(left[rows], right[columns]))
            for left, right in stat_pairs
        )
        return centre - radius, centre + radius

    def survivors(
        self,
        rows: np.ndarray,
        other: SegmentSummaries,
        is_candidate: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs of ``rows`` and ``other`` rows whose bounds overlap the per-row score range."""
        columns = np.arange(is_candidate.shape[1])
        min_scores = min_scores.astype(np.float32)
        max_scores = max_scores.astype(np.float32)
        for level in range(len(self.levels)):
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            min_scores = min_scores[row_mask]
            max_scores = max_scores[row_mask]
            lower_bounds, upper_bounds = self.bounds(level, rows, other, columns)
            is_candidate = is_candidate[row_mask].compress(column_mask, axis=1)
            is_candidate &= (upper_bounds >= min_scores[:, None]) & (
                lower_bounds <= max_scores[:, None]
            )
        row_idx, column_idx = np.nonzero(is_candidate)
        return rows[row_idx], columns[column_idx]
