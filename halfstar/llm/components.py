"""Group near-duplicates into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.graph import find_component_roots
from halfstar.operators.joins import Lookup, attach


def with_group(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``group``, the connected component of ``node_col`` in the graph of ``(node, other)`` edges."""
    roots = find_component_roots(edges).renamed(node=node_col)
    return attach(df, roots).select(
        *df.columns, F.coalesce("root", node_col).alias("group")
    )


def with_component_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` in each ``group``. Rows with a null group use their own id."""
    groups = df.groupBy("group").agg(
        F.min(id_col).alias("component_id"), F.count("*").alias("n_rows")
    )
    duplicate_groups = Lookup.of(
        groups.where("n_rows > 1 AND group IS NOT NULL").drop("n_rows"), "group"
    )
    return attach(df, duplicate_groups).withColumn(
        "component_id", F.coalesce("component_id", id_col)
    )


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each left and right node pair, updating the union-find array ``roots`` in place.

    This lets a task emit one edge per node, to its root, instead of every matching pair.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
