"""A flat proximity graph over all vectors, built and searched in overlapping shards.

Each vector is assigned to a few of its nearest clusters, and oversized clusters are split into shards. Every shard
builds a robust-pruned graph, and each vector's adjacency lists are merged across shards. When an edge points to an
in-range vector outside a cluster, that vector is added to the cluster so the search can cross the boundary. Each vector
is then queried against every shard of its clusters, so oversized clusters are still covered in full.

The graph is built on the vectors' quantized codes (see :mod:`halfstar.llm.points`). Dense regions of near-duplicates
are indexed as balls instead, since a graph search would visit every pair in them (see :mod:`halfstar.llm.crowds`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from halfstar.llm.arrays import distinct, lengths_to_offsets, iter_slices
from halfstar.llm.clusters import Clusters
from halfstar.llm.components import union_groups
from halfstar.llm.crowds import PLACEMENTS_SCHEMA, DenseRegions
from halfstar.llm.flat_graph import Graph, build_pruned_edges
from halfstar.llm.points import Points, cosines_to_angles
from halfstar.llm.vectors import Vectors, row_dot_products
from halfstar.llm.workers import apply_model
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import fixed_partitions, materialize, materialize_with_metrics

_ROWS_PER_CENTROID = 32
_QUERIES_AT_ONCE = 256


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building and searching the graph index.

    Clusters average ``cluster_rows`` rows and are fitted on a sample of up to about ``sample_values`` components. The
    broadcast cluster model holds at most ``2 * max_centroids`` vectors. The centres of up to ``max_crowds`` dense
    regions are also broadcast; any additional dense regions stay in the graph.
    """

    overlap: int = 3
    cluster_rows: int = 1024
    shard_rows: int = 3072
    sample_values: int = 1 << 23
    max_centroids: int = 4096
    max_crowds: int = 4096
    degree: int = 12
    alpha: float = 1.2
    # Same-shard queries also start at their own node. Cross-shard queries have only the medoid and need a wider beam.
    beam: int = 4
    foreign_beam: int = 24

    def widened(self) -> GraphSettings:
        doubled = {
            name: 2 * getattr(self, name)
            for name in ("overlap", "degree", "beam", "foreign_beam")
        }
        return replace(self, **doubled)


def range_search(
    points: Points, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Find similar vectors and return ``(node, n_found, other)``, possibly with several rows per linked node.

    A node's ``n_found`` values sum to the number of other vectors, including duplicates, that were found and confirmed
    to have a cosine similarity of at least ``threshold`` with it. The ``(node, other)`` edges yield the same connected
    components as the full set of those pairs.
    """
    spark = points.rows.sparkSession
    clusters = _nearest_clusters(points, threshold, settings)
    regions = DenseRegions.find(points, clusters[0], threshold, settings.max_crowds)
    clustered = points.rows.select(
        "node", "code", "error", "n_copies", clusters.alias("clusters")
    )
    if not len(regions.centres):
        return _search_graph(points, materialize(clustered), threshold, settings)
    placements = apply_model(
        spark,
        regions,
        DenseRegions.places,
        F.struct("code", "error"),
        PLACEMENTS_SCHEMA,
    )
    assigned = materialize(clustered.withColumn("places", placements))
    non_members = assigned.where("NOT array_contains(places.is_member, true)").drop(
        "places"
    )
    return _search_graph(points, non_members, threshold, settings).union(
        regions.links(points, assigned, settings.shard_rows)
    )


def _search_graph(
    points: Points, clustered: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    dimension = points.dimension

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(_sort_rows(shard), dimension, threshold, settings)

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _search_shard(
            _sort_rows(rows),
            *(part.as_py() for part in key),
            dimension,
            threshold,
            settings,
        )

    cluster_sizes = (
        clustered.select(F.explode("clusters").alias("cluster"))
        .groupBy("cluster")
        .count()
    )
    shard_counts = cluster_sizes.select(
        "cluster", F.ceil(F.col("count") / settings.shard_rows).alias("n_shards")
    )
    oversized_clusters = Lookup.of(shard_counts.where("n_shards > 1"), "cluster")

    adjacency = _group_without_coalescing(
        _assign_shards(clustered, oversized_clusters), "cluster", "shard"
    ).applyInArrow(build, "node BIGINT, neighbours ARRAY<BIGINT>, host INT")
    neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours")))
    merged = adjacency.groupBy("node").agg(
        neighbours.alias("neighbours"), F.collect_set("host").alias("hosts")
    )
    graph = clustered.join(merged.hint("merge"), "node").withColumn(
        "clusters", F.array_union("clusters", "hosts")
    )

    members = _assign_shards(graph.drop("hosts"), oversized_clusters)
    replicated = members.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    shard_pairs = replicated.withColumns(
        {"searched": F.least("shard", "met"), "asking": F.greatest("shard", "met")}
    )
    search_groups = _group_without_coalescing(
        shard_pairs.drop("met", "n_shards"), "cluster", "searched", "asking"
    )
    matches, metrics = materialize_with_metrics(
        search_groups.applyInArrow(search, "node BIGINT, n_found BIGINT, other BIGINT"),
        n_doubtful=F.count_if(F.isnull("n_found")),
    )
    if not metrics["n_doubtful"]:
        return matches
    return matches.dropna().union(
        points.verified(matches.where("n_found IS NULL").drop("n_found"), threshold)
    )


def _nearest_clusters(
    points: Points, threshold: float, settings: GraphSettings
) -> Column:
    n_clusters = max(
        1, math.ceil(settings.overlap * points.n_rows / settings.cluster_rows)
    )
    n_clusters = min(n_clusters, settings.max_centroids**2)
    n_centroids = min(n_clusters, settings.max_centroids)
    n_sampled = max(
        n_centroids,
        min(
            _ROWS_PER_CENTROID * n_centroids, settings.sample_values // points.dimension
        ),
    )
    sampled = (
        points.sample(n_sampled, "clusters")
        .select("hash", "code")
        .toArrow()
        .sort_by("hash")
    )
    sample_vectors = Vectors.of(sampled["code"], points.dimension).directions
    model = Clusters.fit(
        sample_vectors, n_centroids, n_clusters, settings.overlap, threshold
    )
    return apply_model(
        points.rows.sparkSession, model, Clusters.assign, F.col("code"), "ARRAY<INT>"
    )


def _assign_shards(nodes: DataFrame, oversized_clusters: Lookup) -> DataFrame:
    members = attach(
        nodes.withColumn("cluster", F.explode("clusters")), oversized_clusters
    ).fillna({"n_shards": 1})
    return members.withColumn("shard", F.pmod(F.xxhash64("code", "error"), "n_shards"))


def _sort_rows(rows: pa.Table) -> pa.Table:
    """Sort by shard, then by quantization error, which gives an effectively random but deterministic order."""
    return rows.sort_by(
        [("shard", "ascending"), ("error", "ascending"), ("node", "ascending")]
    )


def _group_without_coalescing(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` without letting AQE coalesce partitions, which are small in bytes but expensive to search."""
    return rows.repartition(fixed_partitions(rows.sparkSession), *keys).groupBy(*keys)


def _build_shard(
    shard: pa.Table, dimension: int, threshold: float, settings: GraphSettings
) -> pa.Table:
    """Return each node's adjacency list, plus a ``host`` row for each extra cluster that a node is added to."""
    nodes = shard["node"].to_numpy()
    points = Vectors.of(shard["code"], dimension).directions
    sources, targets = build_pruned_edges(points, settings.degree, settings.alpha)
    adjacency = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(sources, minlength=len(nodes))), nodes[targets]
    )

    clusters = _pad_lists(shard["clusters"])
    in_range = row_dot_products(points, sources, points, targets) >= _min_code_cosine(
        shard, threshold
    )
    is_cut_edge = in_range & (clusters[targets] != clusters[sources, :1]).all(axis=1)
    boundary_indices, hosts = np.divmod(
        distinct(targets[is_cut_edge] << 32 | clusters[sources[is_cut_edge], 0]),
        1 << 32,
    )
    tables = {"node": nodes, "neighbours": adjacency}, {
        "node": nodes[boundary_indices],
        "host": hosts.astype(np.int32),
    }
    return pa.concat_tables(
        map(pa.table, tables), promote_options="default"
    ).combine_chunks()


def _search_shard(
    rows: pa.Table,
    cluster: int,
    searched: int,
    asking: int,
    dimension: int,
    threshold: float,
    settings: GraphSettings,
) -> pa.Table:
    """Query the graph of shard ``searched`` with the vectors of shard ``asking`` from the same cluster.

    Requires ``searched <= asking``, with the searched shard's rows first. Pairs that are ambiguous because of
    quantization error are returned with a null ``n_found``.
    """
    nodes, n_copies, shards, errors = (
        rows[name].to_numpy() for name in ("node", "n_copies", "shard", "error")
    )
    vectors = Vectors.of(rows["code"], dimension)
    min_cosine = _min_code_cosine(rows, threshold)
    queries = np.flatnonzero(shards == asking)
    n_indexed = np.count_nonzero(shards == searched)
    is_hit = np.zeros((len(queries), n_indexed), bool)
    if is_hit.size:
        graph = _build_subgraph(rows[:n_indexed], vectors.directions[:n_indexed])
        entry_points = np.column_stack(
            [np.full(len(queries), graph.medoid), *[queries] * (searched == asking)]
        )
        beam_width = settings.beam if searched == asking else settings.foreign_beam
        for chunk in iter_slices(len(queries), _QUERIES_AT_ONCE):
            # Widen the search radius: in-range vectors may be reachable only through nodes slightly out of range.
            query, node, cosines = graph.search(
                vectors.directions[queries[chunk]],
                entry_points[chunk],
                beam_width,
                reach=min(2 * threshold - 1, min_cosine),
            )
            is_hit[chunk][query, node] = cosines >= min_cosine
    if searched == asking:
        is_hit = np.tril(is_hit | is_hit.T, -1)

    clusters = _pad_lists(rows["clusters"])
    is_earlier = (clusters >= 0) & (clusters < cluster)
    n_found = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    ambiguous_pairs = []
    for chunk in iter_slices(len(queries), _QUERIES_AT_ONCE):
        query, node = np.nonzero(is_hit[chunk])
        query = queries[chunk][query]
        # Deduplicate pairs that share several clusters by counting them only in the lowest-numbered one.
        for column in np.flatnonzero(is_earlier.any(axis=0)):
            keep_mask = ~(
                is_earlier[query, column]
                & (clusters[query, column, None] == clusters[node]).any(axis=1)
            )
            query, node = query[keep_mask], node[keep_mask]
        margin = cosines_to_angles(threshold) - cosines_to_angles(
            vectors.cosines(query, vectors, node)
        )
        error = errors[query] + errors[node]
        is_link = margin > error
        is_ambiguous = np.abs(margin) <= error
        ambiguous_pairs.append(
            pa.table(
                {"node": nodes[query[is_ambiguous]], "other": nodes[node[is_ambiguous]]}
            )
        )
        query, node = query[is_link], node[is_link]
        np.add.at(n_found, np.append(query, node), n_copies[np.append(node, query)])
        union_groups(roots, query, node)
    confirmed = pa.table(
        {"node": nodes, "n_found": n_found, "other": nodes[roots]}
    ).filter(n_found > 0)
    return pa.concat_tables(
        [confirmed, *ambiguous_pairs], promote_options="default"
    ).combine_chunks()


def _min_code_cosine(rows: pa.Table, threshold: float) -> float:
    """Return a lower bound on the cosine similarity of two codes whose original vectors meet ``threshold``."""
    return math.cos(
        min(math.acos(threshold) + 2 * pc.max(rows["error"]).as_py(), math.pi)
    )


def _build_subgraph(rows: pa.Table, points: np.ndarray) -> Graph:
    """Build the subgraph induced by ``rows`` from their merged adjacency lists."""
    adjacency = rows["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency.flatten(), value_set=rows["node"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    sources = np.repeat(np.arange(len(rows)), adjacency.value_lengths())
    return Graph.of(points, sources[targets >= 0], targets[targets >= 0])


def _pad_lists(lists: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    padded = np.full((len(lengths), lengths.max()), -1, np.int32)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = pc.list_flatten(lists)
    return padded
