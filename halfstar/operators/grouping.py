"""Helpers for combining several aggregations or joins into a single shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import Lookup, lookup_size_stats
from halfstar.runtime import materialize_with_metrics


def union_frames(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls. Grouping the result can replace a join."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each named grouping set. ``grouped_by`` holds the set's name; keys outside that set are null."""
    keys = list(
        dict.fromkeys(
            key for group_keys in grouping_sets.values() for key in group_keys
        )
    )
    grouping_id = F.grouping_id()
    cases = []
    for name, group_keys in grouping_sets.items():
        grouping_bits = "".join("0" if key in group_keys else "1" for key in keys)
        cases.append(F.when(grouping_id == int(grouping_bits, 2), name))
    grouped = df.groupingSets(
        [list(group_keys) for group_keys in grouping_sets.values()], *keys
    )
    return grouped.agg(F.coalesce(*cases).alias("grouped_by"), *aggregates)


def grouping_sets_to_lookups(
    aggregated_df: DataFrame, keys: Sequence[str]
) -> list[Lookup]:
    """Materialize the result of :func:`aggregate_grouping_sets` and split it into one lookup per key.

    Each grouping set must consist of a single key and be named after it.
    """
    value_cols = [
        name for name in aggregated_df.columns if name not in (*keys, "grouped_by")
    ]
    predicates = {key: f"grouped_by = '{key}'" for key in keys}
    size_exprs = {
        key: lookup_size_stats(
            aggregated_df.select(key, *value_cols), [key], within=predicates[key]
        )
        for key in keys
    }
    materialized_df, metrics = materialize_with_metrics(aggregated_df, **size_exprs)
    return [
        Lookup(
            materialized_df.where(predicates[key]).select(key, *value_cols),
            (key,),
            *metrics[key],
        )
        for key in keys
    ]
