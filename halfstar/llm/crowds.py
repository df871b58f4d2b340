"""Count similarity edges in dense regions of near-duplicates without enumerating every pair.

A dense region (the ``crowd`` column) is a ball whose radius is the maximum angle of an edge. Its core has half that
radius, so by the triangle inequality the core is a clique and its edges can be counted from its size. Only non-core
members and nearby vectors that could match a member are compared with the members, using tiled double-precision matrix
products. The choice of regions therefore only affects performance: every edge involving a member is found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import lengths_to_offsets, iter_slices
from halfstar.llm.components import union_groups
from halfstar.llm.points import Points, cosines_to_angles
from halfstar.llm.vectors import Vectors
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.ranking import top_rows_per_group
from halfstar.runtime import fixed_partitions, materialize

PLACEMENTS_SCHEMA = "ARRAY<STRUCT<crowd: BIGINT, is_member: BOOLEAN, nearest: DOUBLE, farthest: DOUBLE>>"

_SAMPLE_STEP = 8
_SAMPLED_PER_CLUSTER = 1000
_MIN_SAMPLED_MEMBERS = 12
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class DenseRegions:
    """Region ``centres`` and the cosine similarity ``threshold`` for an edge."""

    centres: np.ndarray
    threshold: float

    @classmethod
    def find(
        cls, points: Points, cluster: Column, threshold: float, max_regions: int
    ) -> DenseRegions:
        """Detect dense regions in a bounded sample of each ``cluster`` and keep the ``max_regions`` largest."""
        dimension = points.dimension
        sample = points.rows.where(F.pmod("hash", _SAMPLE_STEP) == 0).select(
            "hash", "code", cluster.alias("cluster")
        )
        regions = (
            top_rows_per_group(sample, ["cluster"], _SAMPLED_PER_CLUSTER, "hash")
            .groupBy("cluster")
            .applyInArrow(
                lambda table: _find_dense_regions(
                    Vectors.of(table.sort_by("hash")["code"], dimension).directions,
                    threshold,
                ),
                "centre ARRAY<FLOAT>, size BIGINT",
            )
        )
        top_regions = (
            regions.orderBy(F.desc("size"), "centre").limit(max_regions).toArrow()
        )
        centres = Vectors.of(top_regions["centre"], dimension).directions
        is_in_earlier_core = np.tril(
            centres @ centres.T >= np.cos(cosines_to_angles(threshold) / 2), -1
        ).any(axis=1)
        return cls(centres[~is_in_earlier_core], threshold)

    def places(self, points: pa.StructArray) -> pa.Array:
        """Return each ``(code, error)`` point's assigned and candidate regions, with angle bounds to their centres.

        An edge between two regions is handled by the one with the higher index.
        """
        directions = Vectors.of(points.field("code"), self.centres.shape[1]).directions
        max_angle = cosines_to_angles(self.threshold)
        errors = points.field("error").to_numpy()[:, None]
        region_ids = np.arange(len(self.centres))
        matches = []
        for batch in iter_slices(len(points), _ROWS_PER_BATCH):
            angles = cosines_to_angles(
                (directions[batch] @ self.centres.T).astype(float)
            )
            lower_bounds = angles - errors[batch]
            upper_bounds = angles + errors[batch]
            assigned_ids = np.where(
                upper_bounds.min(axis=1) <= max_angle, upper_bounds.argmin(axis=1), -1
            )
            idx = np.nonzero(
                (lower_bounds <= 2 * max_angle) & (region_ids >= assigned_ids[:, None])
            )
            matches.append(
                (
                    batch.start + idx[0],
                    idx[1],
                    idx[1] == assigned_ids[idx[0]],
                    lower_bounds[idx],
                    upper_bounds[idx],
                )
            )
        row_indices, *fields = map(np.concatenate, zip(*matches))
        placements = pa.StructArray.from_arrays(
            fields, ["crowd", "is_member", "nearest", "farthest"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(points))),
            placements,
        )

    def links(self, points: Points, placements: DataFrame, tile_rows: int) -> DataFrame:
        """Return ``(node, n_found, other)`` rows covering all edges of region members, given each point's ``places``."""
        max_angle = float(cosines_to_angles(self.threshold))
        threshold = self.threshold
        dimension = points.dimension
        nearby = placements.select("node", "n_copies", F.inline("places"))
        nearby = nearby.withColumn(
            "is_core", F.col("is_member") & (F.col("farthest") <= max_angle / 2)
        )
        region_stats = (
            nearby.where("is_member")
            .groupBy("crowd")
            .agg(
                F.max("farthest").alias("radius"),
                F.expr("sum(n_copies) FILTER (WHERE is_core) AS core_size"),
                F.expr("min(node) FILTER (WHERE is_core) AS first_node"),
            )
        )
        nearby = attach(nearby, Lookup.of(region_stats, "crowd"), how="inner").where(
            F.col("nearest") <= F.col("radius") + max_angle
        )
        core_edges = nearby.where("is_core").selectExpr(
            "node", "core_size - n_copies AS n_found", "first_node AS other"
        )

        role_filters = {"guest": "NOT is_core", "host": "is_member"}
        n_tiles = (
            F.expr(
                f"ceil(count_if({role_filters[role]}) / {tile_rows}) AS {role}_tiles"
            )
            for role in role_filters
        )
        tile_counts = Lookup.of(
            nearby.groupBy("crowd").agg(*n_tiles).where("guest_tiles > 0"), "crowd"
        )
        if not tile_counts.n_rows:
            return core_edges
        candidates = attach(
            nearby.select("node", "crowd", "is_member", "is_core"),
            tile_counts,
            how="inner",
        )
        nodes = attach(
            points.rows,
            Lookup.of(candidates.select("node").distinct(), "node"),
            how="left_semi",
        )
        candidates = materialize(
            points.with_vectors(nodes).join(candidates.hint("merge"), "node")
        )

        def replicate_across_tiles(role: str, other_role: str) -> DataFrame:
            tiled = candidates.where(role_filters[role]).withColumn(
                role, F.pmod(F.xxhash64("node"), f"{role}_tiles")
            )
            replicated = tiled.withColumn(
                other_role, F.expr(f"explode(sequence(0, {other_role}_tiles - 1))")
            )
            return replicated.withColumn("is_guest", F.lit(role == "guest")).drop(
                "guest_tiles", "host_tiles"
            )

        tile_keys = "crowd", *role_filters
        tile_inputs = replicate_across_tiles("guest", "host").unionByName(
            replicate_across_tiles("host", "guest")
        )
        tile_pairs = tile_inputs.repartition(
            fixed_partitions(placements.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        return core_edges.union(
            tile_pairs.applyInArrow(
                lambda table: _compare_region_vectors(table, dimension, threshold),
                core_edges.schema,
            )
        )


def _find_dense_regions(directions: np.ndarray, threshold: float) -> pa.Table:
    adjacency = directions @ directions.T >= threshold
    centres = []
    sizes = []
    while (
        members := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= _MIN_SAMPLED_MEMBERS:
        centres.append(directions[members].mean(axis=0))
        members |= directions @ centres[-1] >= threshold * np.linalg.norm(centres[-1])
        sizes.append(members.sum())
        adjacency[members] = adjacency[:, members] = False
    return pa.table(
        {
            "centre": pa.array(centres, pa.list_(pa.float32())),
            "size": pa.array(sizes, pa.int64()),
        }
    )


def _compare_region_vectors(
    table: pa.Table, dimension: int, threshold: float
) -> pa.Table:
    """Compare query (``guest``) and member (``host``) vectors, returning each matched node's edge count and root.

    A pair of non-core members is compared in both directions, so it only counts when the query has the smaller node id.
    """
    columns = "node", "n_copies", "is_guest", "is_member", "is_core"
    nodes, n_copies, is_query, is_member, is_core = (
        table[column].to_numpy() for column in columns
    )
    query_idx = np.flatnonzero(is_query)
    member_idx = np.flatnonzero(~is_query)
    vectors = Vectors.of(table["embedding"], dimension)
    n_found = np.zeros(len(table), int)
    roots = np.arange(len(table))
    for batch_idx in (
        query_idx[batch] for batch in iter_slices(len(query_idx), _ROWS_PER_BATCH)
    ):
        norm_products = np.outer(vectors.norms[batch_idx], vectors.norms[member_idx])
        is_edge = (
            vectors.values[batch_idx] @ vectors.values[member_idx].T / norm_products
            >= threshold
        )
        is_edge &= (
            ~is_member[batch_idx, None]
            | is_core[member_idx]
            | (nodes[batch_idx, None] < nodes[member_idx])
        )
        n_found[batch_idx] += is_edge @ n_copies[member_idx]
        n_found[member_idx] += n_copies[batch_idx] @ is_edge
        query_pos, member_pos = np.nonzero(is_edge)
        union_groups(roots, batch_idx[query_pos], member_idx[member_pos])
    return pa.table({"node": nodes, "n_found": n_found, "other": nodes[roots]}).filter(
        n_found > 0
    )
