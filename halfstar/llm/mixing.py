"""Weighted source mixing: compute how many copies of each document to sample so each source meets its target share."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm import cube
from halfstar.llm.workers import prepare_workers
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.ranking import with_position
from halfstar.runtime import materialize

MAX_REPEATS = 3
CELL_ROWS = 4096
HOT_ROWS = 4096

# Rows sharing this key are sampled as one unit. Rows with a null id can only be distinguished by size.
_SAMPLING_UNIT_KEY = ("doc_id", "source", "size_without_id")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Plan a mix of ``budget`` times the corpus size: ``(doc_id, source, size, source_size, target, copies, taken)``.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the sources in code
    point order, nulls last. Each source's ``target`` is capped at ``max_repeats`` times its size, and the excess is
    redistributed to the others. The integer part of the sampling rate gives each document's guaranteed copies, and the
    fractional part is the probability of one more. Extra copies are chosen by balanced sampling (the cube method), so
    each source's size and document count closely match their targets. The result is deterministic for given rows and
    ``seed``, regardless of row order or partitioning.

    Every input row is returned with its own size. Rows with the same id and source are sampled as one unit, as are
    null-id rows with the same source and size. A null source is treated like any other. Null sizes count as 0; such
    documents are sampled normally unless their source's total size is 0. Tied sizes and very long texts need no
    special handling. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialize(
        documents.select(
            *_sampling_unit_columns(size), _size_or_zero(size).alias("size")
        )
    )
    n_cells = F.ceil(F.count("*") / cell_rows).alias("n_cells")
    sources = _with_weights(
        materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"), n_cells)
        ),
        weights,
    )
    target = F.least(
        F.col("weight") * _size_per_unit_weight(sources, budget, max_repeats),
        F.col("source_size") * max_repeats,
    )
    targets, metrics = Lookup.with_totals(
        sources.select("source", "source_size", "n_cells", target.alias("target")),
        ["source"],
        most=F.max("n_cells"),
    )

    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(max_repeats),
    )
    unit_hash = F.xxhash64(F.lit(seed), *_SAMPLING_UNIT_KEY)
    units = doc_sizes.groupBy(*_SAMPLING_UNIT_KEY).agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    candidates = attach(units, targets).withColumns(
        {
            "certain": F.floor(rate),
            "chance": rate % 1,
            "ticket": unit_hash,
            "cell": F.pmod(unit_hash, "n_cells"),
        }
    )
    sampled = materialize(
        _draw_balanced_sample(
            candidates,
            metrics["most"] or 1,
            fan_in=max(2, cell_rows // cube.LANDING_UNITS),
        )
    )
    duplicates = attach(
        doc_sizes,
        Lookup.of(sampled.where("n_rows > 1").drop("size"), *_SAMPLING_UNIT_KEY),
        how="inner",
    )
    rows = sampled.where("n_rows = 1").unionByName(duplicates)
    plan = rows.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "certain + bigint(chance) AS copies",
    )
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def apply_mix(
    documents: DataFrame, size: Column, plan: DataFrame, skew_threshold: int = HOT_ROWS
) -> DataFrame:
    """Replicate each row of ``documents``, unchanged, per the :func:`mix_sources` plan built with the same ``size``.

    The plan has as many rows as the corpus, so it needs a shuffle join. The few hot keys with more than
    ``skew_threshold`` rows would skew that join, so they use a separate lookup.
    """
    rows = documents.select(*_sampling_unit_columns(size), F.struct("*").alias("row"))
    units = plan.groupBy(*_sampling_unit_columns(F.col("size")), "copies").count()
    hot_keys = Lookup.of(
        units.where(F.col("count") > skew_threshold).drop("count"), *_SAMPLING_UNIT_KEY
    )
    hot_key_dfs = []
    if hot_keys.n_rows:
        hot_key_dfs.append(attach(rows, hot_keys, how="inner").select("row", "copies"))
        rows = attach(rows, hot_keys.select(), how="left_anti")

    join_key = F.struct(*_SAMPLING_UNIT_KEY).alias("unit")
    joined = rows.select(join_key, "row").join(
        units.select(join_key, "copies").hint("shuffle_hash"), "unit"
    )
    selected = reduce(
        DataFrame.union, hot_key_dfs, joined.select("row", "copies")
    ).where("copies > 0")
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _size_or_zero(size: Column) -> Column:
    return F.coalesce(size.cast("bigint"), F.lit(0))


def _sampling_unit_columns(size: Column) -> tuple[Column | str, ...]:
    return (
        "doc_id",
        "source",
        F.when(F.isnull("doc_id"), _size_or_zero(size)).alias("size_without_id"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
    ranked = with_position(sources, F.asc_nulls_last("source"))
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    )


def _size_per_unit_weight(sources: DataFrame, budget: float, max_repeats: int) -> float:
    """Compute the size allocated per unit of weight by water-filling, redistributing the excess of capped sources."""
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (
            F.col("weight") * size_per_weight > F.col("source_size") * max_repeats
        )
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = (
            budget * total_size - max_repeats * capped_size
        ) / uncapped_weight
        prev_n_capped = n_capped


def _draw_balanced_sample(
    candidates: DataFrame, max_cells: int, fan_in: int
) -> DataFrame:
    """Round each inclusion probability (``chance``) to 0 or 1 with the cube method.

    Units left undecided by the flight phase are merged into fewer cells for the next round. The landing phase runs
    once a source has a single cell.
    """
    prepare_workers(candidates.sparkSession)
    is_decided = F.col("chance").isin(0.0, 1.0)
    decided = []
    for level in count():
        flight_result = candidates.groupBy("source", "cell").applyInArrow(
            _run_cell_flight_phase, candidates.schema.toNullable()
        )
        if max_cells == 1:
            return reduce(DataFrame.union, decided, flight_result)
        flight_result = materialize(flight_result)
        decided.append(flight_result.where(is_decided))
        candidates = flight_result.where(~is_decided).withColumns(
            {
                "cell": F.floor(F.col("cell") / fan_in),
                "n_cells": F.ceil(F.col("n_cells") / fan_in),
                "ticket": F.xxhash64("ticket", F.lit(level)),
            }
        )
        max_cells = math.ceil(max_cells / fan_in)


def _run_cell_flight_phase(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by([("size", "ascending"), ("ticket", "ascending")])
    probabilities = cell["chance"].to_numpy().copy()
    n_rows = cell["n_rows"].to_numpy()
    sizes = cell["size"].to_numpy() / n_rows
    rng = np.random.default_rng(abs(cell["ticket"][0].as_py()))
    cube.run_flight_phase(probabilities, sizes, n_rows, rng)
    if cell["n_cells"][0].as_py() == 1:
        cube.run_landing_phase(probabilities, sizes, n_rows, rng)
    return cell.set_column(cell.column_names.index("chance"), "chance", [probabilities])
