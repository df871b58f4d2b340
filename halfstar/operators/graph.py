"""Connected components for general graphs and for the bipartite user-movie rating graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import materialize, materialize_columnar, observe_metrics

LINKS_PER_TASK = 100_000


def connected_components(
    ratings: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label every user and movie with the smallest ``movie_id`` in its component, and the component's size.

    Each user is contracted into their lowest-id movie, which leaves a movie-only graph. Returns
    ``(node_type, node_id, component, n_users, n_movies)``.
    """
    pairs = ratings.select("user_id", "movie_id")
    users = Lookup.of(
        pairs.groupBy("user_id").agg(F.min("movie_id").alias("node")), "user_id"
    )
    edges = materialize(
        attach(pairs, users).selectExpr("movie_id AS node", "node AS other").distinct()
    )
    roots = find_component_roots(edges, edges_per_task)

    members = (
        edges.select("node")
        .distinct()
        .selectExpr("'movie' AS node_type", "node AS node_id", "node")
        .union(users.rows.selectExpr("'user'", "user_id", "node"))
    )
    nodes = materialize(
        attach(members, roots).selectExpr(
            "node_type", "node_id", "coalesce(root, node) AS root"
        )
    )
    components = nodes.groupBy("root").agg(
        F.expr("min(node_id) FILTER (WHERE node_type = 'movie') AS component"),
        F.expr("count_if(node_type = 'user') AS n_users"),
        F.expr("count_if(node_type = 'movie') AS n_movies"),
    )
    return attach(nodes, Lookup.of(components, "root")).drop("root")


def find_component_roots(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> Lookup:
    """Return a ``(node, root)`` lookup for undirected ``(node, other)`` edges. Isolated nodes may be omitted.

    Uses randomized contraction: each step merges every node into its lowest-hash neighbour, producing a
    smaller graph (Bögeholz, Brand and Todor, 2020). This takes a logarithmic number of steps even for a long
    path, where label propagation would take one step per edge. Once at most ``edges_per_task`` edges
    remain, a single task finishes with union-find.
    """
    contractions: list[Lookup] = []
    edges = edges.where("node != other")
    for step in count():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(node, other), struct(other AS node, node AS other)))"
        )
        min_neighbours = symmetric_edges.groupBy("node").agg(
            F.expr(f"min_by(other, xxhash64({step}, other)) AS other")
        )
        root_expr = (
            f"IF(xxhash64({step}, other) < xxhash64({step}, node), other, node) AS root"
        )
        contraction = Lookup.of(min_neighbours.selectExpr("node", root_expr), "node")
        contractions.append(contraction)
        contracted_edges = attach(
            edges, contraction, contraction.renamed(node="other", root="other_root")
        ).where("root != other_root")
        edges, observation = observe_metrics(
            contracted_edges.selectExpr(
                "least(root, other_root) AS node", "greatest(root, other_root) AS other"
            ).distinct(),
            n_links=F.count("*"),
        )
        # A checkpoint would inherit Spark's size estimate, and these joins triple its number of digits at every step.
        edges = materialize_columnar(edges)
        if observation.get["n_links"] <= edges_per_task:
            break

    # Compose the contractions in reverse, so each table is joined once and the large early ones come last.
    roots = Lookup.of(_find_roots_in_single_partition(edges), "node")
    for contraction in reversed(contractions):
        resolved_df = attach(contraction.rows, roots.renamed(node="root", root="final"))
        roots = Lookup.of(
            resolved_df.selectExpr("node", "coalesce(final, root) AS root"), "node"
        )
    return roots


def _find_roots_in_single_partition(edges: DataFrame) -> DataFrame:
    def run_union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            for node, other in zip(
                batch["node"].to_pylist(), batch["other"].to_pylist()
            ):
                parents[find_root(node)] = find_root(other)
        if nodes := list(parents):
            yield pa.record_batch({"node": nodes, "root": list(map(find_root, nodes))})

    return edges.coalesce(1).mapInArrow(run_union_find, "node BIGINT, root BIGINT")
