"""Build and search a robust-pruned proximity graph over one shard (Subramanya et al., "DiskANN", 2019).

All vectors are unit-normalized, and nodes are identified by row index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import distinct, lengths_to_offsets, concat_ranges, iter_slices
from halfstar.llm.vectors import row_dot_products

_ROWS_PER_BATCH = 512
_EDGES_PER_BATCH = 1 << 20


def build_pruned_edges(
    points: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(sources, targets)`` for at most ``degree`` outgoing edges per point, sorted by source.

    The candidates are each point's nearest neighbours, plus random points that provide long-range edges.
    """
    n_candidates = min(3 * degree, len(points) - 1)
    rng = np.random.default_rng(0)
    sources, targets = [], []
    for chunk in iter_slices(len(points), _ROWS_PER_BATCH):
        rows = np.arange(chunk.stop - chunk.start)[:, None]
        distances = 1 - points[chunk] @ points.T
        sort_keys = distances.copy()
        sort_keys[rows, rng.integers(len(points), size=(len(rows), degree))] = -np.inf
        sort_keys[rows, rows + chunk.start] = np.inf
        candidates = np.argpartition(sort_keys, n_candidates, axis=1)[:, :n_candidates]
        candidates = candidates[rows, np.argsort(distances[rows, candidates], axis=1)]
        candidate_vectors = points[candidates]
        is_selected = robust_prune(
            distances[rows, candidates],
            1 - candidate_vectors @ candidate_vectors.mT,
            degree,
            alpha,
        )
        sources.append(chunk.start + np.nonzero(is_selected)[0])
        targets.append(candidates[is_selected])
    return np.concatenate(sources), np.concatenate(targets)


def robust_prune(
    point_distances: np.ndarray,
    pairwise_distances: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Return a mask of the candidates selected as each point's neighbours. Candidates must be sorted nearest first.

    A candidate is pruned if it is ``alpha`` times closer to an already selected neighbour than to the point. Distances
    are proportional to squared Euclidean distances. A first pass without ``alpha`` selects edges in diverse
    directions, so that a dense cluster can't use up the whole degree budget.
    """
    is_selected = np.zeros(point_distances.shape, bool)
    n_selected = np.zeros(len(is_selected), int)
    distance_to_selected = np.full(point_distances.shape, np.inf, point_distances.dtype)
    for factor in (1, alpha**2):
        for column in range(is_selected.shape[1]):
            is_uncovered = (
                factor * distance_to_selected[:, column] > point_distances[:, column]
            )
            rows = np.flatnonzero(
                is_uncovered & (n_selected < degree) & ~is_selected[:, column]
            )
            is_selected[rows, column] = True
            n_selected[rows] += 1
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, column]
            )
    return is_selected


@dataclass(frozen=True)
class Graph:
    """A proximity graph in CSR format: the neighbours of node ``n`` are ``targets[offsets[n]:offsets[n + 1]]``."""

    points: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, sources: np.ndarray, targets: np.ndarray) -> Graph:
        """Build a graph from an edge list, adding reverse edges so that each point is reachable."""
        n_nodes = len(points)
        sources, targets = np.divmod(
            distinct(
                np.append(sources * n_nodes + targets, targets * n_nodes + sources)
            ),
            n_nodes,
        )
        return cls(
            points, lengths_to_offsets(np.bincount(sources, minlength=n_nodes)), targets
        )

    @property
    def medoid(self) -> int:
        return int(np.argmax(self.points @ self.points.sum(axis=0)))

    def search(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
        reach: float,
    ) -> tuple[np.ndarray, ...]:
        """Return query, node and cosine arrays for all pairs found with a cosine similarity of at least ``reach``.

        Each query runs a beam search from its row of ``entry_points``, expanding the best unexpanded node among its
        ``beam_width`` nearest. Nodes that meet ``reach`` bypass the beam and are all expanded, so the beam width does
        not limit the number of results.
        """
        visited = np.zeros((len(queries), len(self.points)), bool)
        visited[np.arange(len(queries))[:, None], entry_points] = True
        query, node = np.nonzero(visited)
        beams = _Beams(len(queries), beam_width)
        matches = []
        while True:
            cosines = row_dot_products(queries, query, self.points, node)
            in_range = cosines >= reach
            matches.append((query[in_range], node[in_range], cosines[in_range]))
            beams.offer(query[~in_range], node[~in_range], cosines[~in_range])
            beam_query, beam_node = beams.take_best()
            query = np.append(query[in_range], beam_query)
            node = np.append(node[in_range], beam_node)
            if not len(query):
                return tuple(map(np.concatenate, zip(*matches)))
            query, node = self._expand(query, node, visited)

    def _expand(
        self, query: np.ndarray, node: np.ndarray, visited: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unvisited ``(query, neighbour)`` pairs, sorted by query, and mark them as visited."""
        degrees = np.diff(self.offsets)[node]
        n_chunks = 1 + degrees.sum() // _EDGES_PER_BATCH
        new_pairs = []
        for chunk in iter_slices(len(node), -(-len(node) // n_chunks)):
            pairs = np.repeat(query[chunk] * len(self.points), degrees[chunk])
            pairs += self.targets.take(
                concat_ranges(self.offsets[node[chunk]], degrees[chunk])
            )
            new_pairs.append(distinct(pairs[~visited.take(pairs)]))
            visited.put(new_pairs[-1], True)
        return np.divmod(
            np.sort(np.concatenate(new_pairs), kind="stable"), len(self.points)
        )


class _Beams:
    """Per-query beams of the nearest nodes seen so far, sorted nearest first. Expanded nodes are set to -1."""

    def __init__(self, n_queries: int, width: int):
        self.nodes = np.full((n_queries, width), -1)
        self.cosines = np.full((n_queries, width), -2.0)

    def offer(self, query: np.ndarray, node: np.ndarray, cosines: np.ndarray) -> None:
        n_queries, width = self.nodes.shape
        is_better = cosines > self.cosines[query, -1]
        query_indices = np.append(
            np.repeat(np.arange(n_queries), width), query[is_better]
        )
        nodes = np.append(self.nodes, node[is_better])
        cosines = np.append(self.cosines, cosines[is_better])
        order = np.argsort(4.0 * query_indices - cosines, kind="stable")
        top_indices = order[
            lengths_to_offsets(np.bincount(query_indices))[:-1, None] + np.arange(width)
        ]
        self.nodes, self.cosines = nodes[top_indices], cosines[top_indices]

    def take_best(self) -> tuple[np.ndarray, np.ndarray]:
        is_unexpanded = self.nodes >= 0
        query = np.flatnonzero(is_unexpanded.any(axis=1))
        slot = is_unexpanded[query].argmax(axis=1)
        node = self.nodes[query, slot]
        self.nodes[query, slot] = -1
        return query, node
