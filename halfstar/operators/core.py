"""The k-core of the rating graph, computed without a full pass over the ratings for each step of a removal cascade."""

from __future__ import annotations

import sys
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.graph import find_component_roots
from halfstar.operators.grouping import (
    aggregate_grouping_sets,
    grouping_sets_to_lookups,
)
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import IterationMaterializer, materialize, observe_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_TASK = 1_000_000

_SIDES = {"user_id": "user_degree", "movie_id": "movie_degree"}


def compute_k_core(
    ratings: DataFrame, min_degree: int, pairs_per_task: int = PAIRS_PER_TASK
) -> DataFrame:
    """Return the largest set of distinct pairs in which every user and movie has degree at least ``min_degree``.

    Each iteration rewrites the remaining pairs with their degrees, so the table shrinks. Long removal cascades run
    through at-risk nodes, whose degree is close to the minimum. Pairs of two such nodes are few and form small
    connected components, so tasks can peel them completely within one iteration. There is no iteration limit.
    Returns ``(user_id, movie_id, user_degree, movie_degree)``.
    """
    pairs = materialize(ratings.select(*_SIDES).distinct())
    materializer = IterationMaterializer()
    is_below_min = F.least(*_SIDES.values()) < min_degree
    for iteration in count(1):
        # Raise the cutoff every second iteration, and more every fourth, to catch cascades through higher-degree nodes.
        is_at_risk = (
            F.greatest(*_SIDES.values())
            < 2 * min_degree * (iteration & -iteration) ** 2
        )
        pairs, observation = observe_metrics(
            _with_degrees(pairs),
            n_short=F.count_if(is_below_min),
            n_fragile=F.count_if(is_at_risk),
        )
        pairs = materializer.store(pairs)
        if not observation.get["n_short"]:
            return pairs
        removed_nodes = _propagate_removals(
            pairs.where(is_at_risk),
            observation.get["n_fragile"],
            min_degree,
            pairs_per_task,
        )
        pairs = attach(
            pairs.where(~is_below_min), *removed_nodes, how="left_anti"
        ).select(*_SIDES)


def _with_degrees(pairs: DataFrame) -> DataFrame:
    counts = aggregate_grouping_sets(
        pairs, {side: [side] for side in _SIDES}, F.count("*").alias("degree")
    )
    degrees = (
        lookup.renamed(degree=_SIDES[lookup.keys[0]])
        for lookup in grouping_sets_to_lookups(counts, list(_SIDES))
    )
    return attach(pairs, *degrees).select(*_SIDES, *_SIDES.values())


def _propagate_removals(
    at_risk_pairs: DataFrame, n_pairs: int, min_degree: int, pairs_per_task: int
) -> list[Lookup]:
    """Return the users and movies removed by peeling only these pairs.

    No k-core node is removed, regardless of how the pairs are partitioned.
    """
    if not n_pairs:
        return []

    def peel_partition(pairs: pa.Table) -> pa.Table:
        return _peel(pairs, min_degree)

    assigned_pairs = (
        _assign_tasks_by_component(at_risk_pairs, pairs_per_task)
        if n_pairs > pairs_per_task
        else at_risk_pairs.withColumn("task", F.lit(0))
    )
    removed_nodes = assigned_pairs.groupBy("task").applyInArrow(
        peel_partition, "grouped_by STRING, user_id BIGINT, movie_id BIGINT"
    )
    return [
        lookup
        for lookup in grouping_sets_to_lookups(removed_nodes, list(_SIDES))
        if lookup.n_rows
    ]


def _assign_tasks_by_component(pairs: DataFrame, pairs_per_task: int) -> DataFrame:
    """Assign each connected component to a ``task``, splitting components that are too large for one."""
    edges = pairs.withColumns(
        {"node": F.xxhash64("user_id"), "other": F.xxhash64(F.lit("movie"), "movie_id")}
    )
    component_edges = materialize(
        attach(edges, find_component_roots(edges.select("node", "other")))
    )
    component_sizes, totals = Lookup.with_totals(
        component_edges.groupBy("root").count(), ["root"], n_pairs=F.sum("count")
    )
    salt = F.pmod(F.xxhash64("movie_id"), F.ceil(F.col("count") / pairs_per_task))
    task = F.pmod(F.xxhash64("root", salt), 1 + totals["n_pairs"] // pairs_per_task)
    return attach(component_edges, component_sizes).select(
        *pairs.columns, task.alias("task")
    )


def _peel(pairs: pa.Table, min_degree: int) -> pa.Table:
    """Return the nodes that initially meet ``min_degree`` but drop below it as removals cascade through ``pairs``."""
    (user_ids, user_indices), (movie_ids, movie_indices) = (
        np.unique(pairs[side].to_numpy(), return_inverse=True) for side in _SIDES
    )
    ids = np.append(user_ids, movie_ids)
    nodes = np.append(user_indices, len(user_ids) + movie_indices)
    degrees = np.zeros(len(ids), np.int64)
    degrees[nodes] = np.concatenate(
        [pairs[name].to_numpy() for name in _SIDES.values()]
    )
    neighbours = np.roll(nodes, len(pairs))[np.argsort(nodes)]
    n_neighbours = np.bincount(nodes)
    end_offsets = n_neighbours.cumsum()

    was_below_min = degrees < min_degree
    frontier = np.flatnonzero(was_below_min)
    while len(frontier):
        lengths = n_neighbours[frontier]
        affected = neighbours[
            np.arange(lengths.sum())
            + np.repeat(end_offsets[frontier] - lengths.cumsum(), lengths)
        ]
        affected, decrements = np.unique(
            affected[degrees[affected] >= min_degree], return_counts=True
        )
        degrees[affected] -= decrements
        frontier = affected[degrees[affected] < min_degree]
    removed_nodes = np.flatnonzero((degrees < min_degree) & ~was_below_min)
    sides = pa.array(list(_SIDES)).take((removed_nodes >= len(user_ids)).astype(int))
    return pa.table(
        {
            "grouped_by": sides,
            "user_id": ids[removed_nodes],
            "movie_id": ids[removed_nodes],
        }
    )
