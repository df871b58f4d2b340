"""Assign any number of vectors to overlapping, roughly balanced clusters using a model of bounded size.

Centroids are fitted with spherical k-means on a sample. If more clusters are needed than the centroid limit allows,
each centroid's vectors are subdivided by the random direction onto which their residual has the largest projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import iter_slices
from halfstar.llm.vectors import Vectors

_LLOYD_STEPS = 6
_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Clusters:
    centroids: np.ndarray
    deviations: np.ndarray
    overlap: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_centroids: int,
        n_clusters: int,
        overlap: int,
        threshold: float,
    ) -> Clusters:
        """Fit centroids on ``sample`` and deduplicate those with a cosine similarity of at least ``threshold``.

        This avoids splitting a dense group of near-duplicates across almost identical centroids.
        """
        centroids = sample[:n_centroids]
        for _ in range(_LLOYD_STEPS if len(centroids) else 0):
            sums = 1e-3 * centroids
            np.add.at(sums, _nearest_centroids(sample, centroids, 1)[0][:, 0], sample)
            centroids = _l2_normalize(sums)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= threshold, -1).any(axis=1)
        ]
        shape = math.ceil(n_clusters / n_centroids), sample.shape[1]
        return cls(
            centroids,
            _l2_normalize(np.random.default_rng(0).standard_normal(shape, np.float32)),
            overlap,
        )

    def assign(self, embeddings: pa.Array) -> pa.Array:
        """Return the ids of each vector's ``overlap`` nearest clusters, nearest first."""
        points = Vectors.of(embeddings, self.centroids.shape[1]).directions
        nearest, cosines = _nearest_centroids(points, self.centroids, self.overlap)
        cluster_ids, scores = [], []
        for centroid_id, cosine in zip(nearest.T, cosines.T[:, :, None]):
            subcluster_ids, projections = _nearest_centroids(
                points - cosine * self.centroids[centroid_id],
                self.deviations,
                self.overlap,
            )
            cluster_ids.append(
                centroid_id[:, None] * len(self.deviations) + subcluster_ids
            )
            scores.append(cosine + projections - projections[:, :1])
        order = np.argsort(-np.hstack(scores), axis=1, kind="stable")[:, : self.overlap]
        top_ids = np.take_along_axis(np.hstack(cluster_ids), order, axis=1)
        return pa.FixedSizeListArray.from_arrays(
            top_ids.ravel(), top_ids.shape[1]
        ).cast(pa.list_(pa.int32()))


def _nearest_centroids(
    points: np.ndarray, directions: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each point's top ``k`` directions, by descending dot product."""
    shape = len(points), min(k, len(directions))
    top_indices = np.empty(shape, np.int32)
    top_scores = np.empty(shape, np.float32)
    for batch in iter_slices(len(points), 1 + _PRODUCTS_PER_BATCH // len(directions)):
        scores = points[batch] @ directions.T
        for rank in range(shape[1]):
            best_idx = np.arange(len(scores)), scores.argmax(axis=1)
            top_indices[batch, rank], top_scores[batch, rank] = (
                best_idx[1],
                scores[best_idx],
            )
            scores[best_idx] = -np.inf
    return top_indices, top_scores


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
