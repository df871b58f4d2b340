"""Exact k-nearest-neighbour search using a block matrix join over 8-bit quantized vectors.

Each vector is quantized once and materialized. The candidates are then scanned for each bounded block of queries (see
:mod:`halfstar.llm.query_blocks`). Multiplying two tiles of codes estimates their pairwise cosine similarities, within a
bound derived from the quantization errors. Only pairs that this bound can't prune are rescored in double precision and
pushed to the query's top-k heap, which each task maintains across all its tiles. The result is therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import as_lists, as_matrix, iter_slices
from halfstar.llm.query_blocks import iter_query_blocks
from halfstar.llm.vectors import Vectors, is_valid_vector
from halfstar.llm.workers import Batches, mapped_with, prepare_workers
from halfstar.operators.ranking import top_rows_per_group
from halfstar.runtime import materialize_with_metrics, materialize_sequentially

BLOCK_VALUES = 1 << 21
TILE_SHAPE = (256, 4096)

_LARGEST_CODE = 127
# Tolerance for float32 rounding in the steps before and after the exact dot product of the codes.
_SLACK = 1e-5
_CODES = "codes ARRAY<TINYINT>, scale FLOAT, error FLOAT"
_FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = BLOCK_VALUES,
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query by cosine similarity, as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``(vec_id, embedding)``, and a query never matches its own id. Ties are broken by ascending id.
    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Other columns
    are ignored, and the result is empty if either input is. Each query block holds about ``block_values`` components.
    """
    spark = queries.sparkSession
    prepare_workers(spark)
    (queries, n_queries, query_dim), (candidates, _, candidate_dim) = (
        _store_valid_vectors(queries),
        _store_valid_vectors(candidates),
    )
    dimension = max(query_dim, candidate_dim)

    def search(block: pa.Table, batches: Batches) -> Iterator[pa.RecordBatch]:
        return _search_top_k(block, batches, k, dimension, tile_shape)

    def iter_block_results() -> Iterator[DataFrame]:
        for block in iter_query_blocks(
            queries, "vec_id", n_queries * dimension, block_values
        ):
            with mapped_with(block, search, candidates, _FOUND) as matches:
                top_k = top_rows_per_group(
                    matches, ["query_id"], k, F.desc("score"), "vec_id"
                )
                yield top_k.withColumnRenamed("position", "rank")

    return materialize_sequentially(
        spark,
        iter_block_results(),
        "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE",
    )


def quantised(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Append ``codes``, ``scale`` and ``error`` columns to ``(vec_id, embedding)`` rows (see :class:`QuantizedTile`)."""
    vectors = Vectors.of(
        rows["embedding"], pc.max(rows["embedding"].value_lengths()).as_py()
    )
    unit_vectors = vectors.values / vectors.norms[:, None]
    scales = (np.abs(unit_vectors).max(axis=1) / _LARGEST_CODE).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
        np.float32
    )
    return (
        rows.append_column("codes", as_lists(codes))
        .append_column("scale", scales)
        .append_column("error", errors)
    )


@dataclass(frozen=True)
class QuantizedTile:
    """A tile whose unit vectors are approximately ``codes * scales``, with the residuals' L2 norms in ``errors``."""

    ids: np.ndarray
    vectors: Vectors
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimension: int) -> QuantizedTile:
        ids, scales, errors = (
            rows[name].to_numpy() for name in ("vec_id", "scale", "error")
        )
        codes = as_matrix(rows["codes"], np.int8)
        codes = np.pad(codes, [(0, 0), (0, dimension - codes.shape[1])])
        return cls(ids, Vectors.of(rows["embedding"], dimension), codes, scales, errors)

    def estimate(self, other: QuantizedTile) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine similarities and a per-row error bound (Cauchy-Schwarz)."""
        # Integer matrix multiplication is slow in NumPy. Floats are exact as long as the sums fit in the mantissa.
        dtype = (
            np.float32
            if self.codes.shape[1] * _LARGEST_CODE**2 < 1 << 24
            else np.float64
        )
        estimates = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimates *= self.scales[:, None]
        estimates *= other.scales
        return estimates, self.errors + (1 + self.errors) * other.errors.max() + _SLACK


def _store_valid_vectors(rows: DataFrame) -> tuple[DataFrame, int, int]:
    valid = (
        rows.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .dropna()
        .where(is_valid_vector("embedding"))
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    encoded = deduplicated.mapInArrow(
        lambda batches: map(quantised, batches),
        f"{deduplicated.schema.toDDL()}, {_CODES}",
    )
    materialized, metrics = materialize_with_metrics(
        encoded, n_rows=F.count("*"), dimension=F.max(F.array_size("embedding"))
    )
    return materialized, metrics["n_rows"], metrics["dimension"] or 1


def _search_top_k(
    queries: pa.Table,
    batches: Batches,
    k: int,
    dimension: int,
    tile_shape: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    query_tiles = {
        rows: QuantizedTile.of(queries[rows], dimension)
        for rows in iter_slices(len(queries), tile_shape[0])
    }
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(len(queries))]
    for candidates in (
        QuantizedTile.of(batch[rows], dimension)
        for batch in batches
        for rows in iter_slices(len(batch), tile_shape[1])
    ):
        for rows, tile in query_tiles.items():
            _offer(tile, candidates, heaps[rows], k)
    query_ids = queries["vec_id"].to_pylist()
    if top_k := [
        (query_id, -neg_id, score)
        for query_id, heap in zip(query_ids, heaps)
        for score, neg_id in heap
    ]:
        yield pa.record_batch(list(zip(*top_k)), ["query_id", "vec_id", "score"])


def _offer(
    queries: QuantizedTile,
    candidates: QuantizedTile,
    heaps: list[list[tuple[float, int]]],
    k: int,
) -> None:
    """Update each query's min-heap of ``(score, -id)``, whose root is the lowest ranked of its current top ``k``."""
    estimates, error_bounds = queries.estimate(candidates)
    estimates[queries.ids[:, None] == candidates.ids] = -np.inf
    thresholds = np.array([heap[0][0] if len(heap) == k else -1.0 for heap in heaps])
    unfilled = [row for row, heap in enumerate(heaps) if len(heap) < k]
    if unfilled and len(candidates.ids) > k:
        thresholds[unfilled] = (
            np.partition(estimates[unfilled], -k)[:, -k] - error_bounds[unfilled]
        )

    rows, columns = np.divmod(
        np.flatnonzero(estimates >= (thresholds - error_bounds)[:, None]),
        len(candidates.ids),
    )
    scores = queries.vectors.cosines(rows, candidates.vectors, columns)
    ids = candidates.ids[columns]
    # Many near-duplicates can pass the pruning step. Keep each query's top k, since only those can enter its heap.
    order = np.lexsort((ids, -scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    for row, score, vec_id in zip(
        rows[order].tolist(), scores[order].tolist(), ids[order].tolist()
    ):
        (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
            heaps[row], (score, -vec_id)
        )
