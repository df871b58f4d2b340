"""Batched top-k search without shuffling the candidates.

Materialized queries are broadcast one bounded block at a time. Each task keeps the top results per query across all of
its candidates, so only those few rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import distinct


def iter_query_blocks(
    queries: DataFrame, key: str, total_size: int | None, block_size: int
) -> Iterator[pa.Table]:
    """Collect materialized ``queries`` of ``total_size`` in blocks of about ``block_size``, each sorted by ``key``."""
    n_blocks = math.ceil((total_size or 0) / block_size)
    for block_idx in range(n_blocks):
        if len(
            block := queries.where(
                F.pmod(F.xxhash64(key), n_blocks) == block_idx
            ).toArrow()
        ):
            yield block.sort_by(key).combine_chunks()


class TopK:
    """Running top ``k`` entries per group, ranked by integer score descending, then id ascending.

    Scores below a group's ``min_scores`` value are ignored. Empty slots hold that minimum minus one as a sentinel.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self._lowest = min_scores
        self._scores = np.repeat(min_scores[:, None] - 1, k, axis=1)
        self._ids = np.full(self._scores.shape, np.iinfo(np.int64).min)

    def floors(self) -> np.ndarray:
        """Return the minimum score that could still enter each group's top ``k``."""
        return np.maximum(self._scores[:, -1], self._lowest)

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        kth_scores = self._scores[groups, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self._ids[groups, -1])
        )
        changed_groups = distinct(groups[is_better])
        k = self._scores.shape[1]
        groups = np.append(np.repeat(changed_groups, k), groups[is_better])
        scores = np.append(self._scores[changed_groups], scores[is_better])
        ids = np.append(self._ids[changed_groups], ids[is_better])
        order = np.lexsort((ids, -scores, groups))
        top_idx = order[
            np.searchsorted(groups[order], changed_groups)[:, None] + np.arange(k)
        ]
        self._scores[changed_groups], self._ids[changed_groups] = (
            scores[top_idx],
            ids[top_idx],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, score and id of every filled slot."""
        is_filled = self._scores >= self._lowest[:, None]
        return np.nonzero(is_filled)[0], self._scores[is_filled], self._ids[is_filled]
