"""Deduplicated vectors quantized to 8-bit codes, which reduces their shuffle size to a quarter.

A code's ``error`` is its angle to the original vector. The angle between two codes is therefore enough to accept or
reject most candidate pairs. Only borderline pairs need the original vectors, which are fetched from the source by node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.sampling import bounded_sample
from halfstar.llm.vectors import Vectors
from halfstar.llm.workers import Batches
from halfstar.operators.joins import Lookup, attach, screened
from halfstar.runtime import materialize_with_metrics

# Two hashes of a vector, used as its grouping and join key.
IDENTITY_COLUMNS = ("hash", "second_hash")

_MAX_CODE = 127
# Upper bound on the error of an angle computed from a single-precision cosine.
_ROUNDING_TOLERANCE = 1e-3


def with_identity_hashes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.xxhash64(F.lit(name), "embedding") for name in IDENTITY_COLUMNS}
    )


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


@dataclass(frozen=True)
class Points:
    """Materialized ``rows`` of ``(node, code, error, n_copies)`` and identity hashes, plus their ``source`` vectors."""

    rows: DataFrame
    source: DataFrame
    n_rows: int
    dimension: int

    @classmethod
    def of(cls, source: DataFrame) -> Points:
        """Quantize and deduplicate rows, which must have a finite, nonzero ``embedding`` and its identity hashes."""
        source = source.select(*IDENTITY_COLUMNS, "embedding")
        quantized = source.mapInArrow(
            _quantize,
            "hash BIGINT, second_hash BIGINT, code ARRAY<TINYINT>, error FLOAT",
        )
        deduplicated = quantized.groupBy(*IDENTITY_COLUMNS, "code").agg(
            F.max("error").alias("error"), F.count("*").alias("n_copies")
        )
        materialized, metrics = materialize_with_metrics(
            deduplicated.withColumn("node", F.monotonically_increasing_id()),
            n_rows=F.count("*"),
            dimension=F.max(F.array_size("code")),
        )
        return cls(materialized, source, metrics["n_rows"], metrics["dimension"] or 1)

    def sample(self, size: int, salt: str) -> DataFrame:
        return bounded_sample(self.rows, self.n_rows, size, "hash", salt)

    def with_vectors(self, subset: DataFrame) -> DataFrame:
        """Return ``(node, n_copies, embedding)`` for a subset of ``rows``, without shuffling the other vectors."""
        lookup = Lookup.of(
            subset.select(*IDENTITY_COLUMNS, "node", "n_copies"), *IDENTITY_COLUMNS
        )
        matched = attach(
            self.source if lookup.fits_broadcast else screened(self.source, lookup),
            lookup,
            how="inner",
        )
        return matched.select("node", "n_copies", "embedding").dropDuplicates(["node"])

    def verified(self, pairs: DataFrame, threshold: float) -> DataFrame:
        """Keep the ``(node, other)`` pairs whose double-precision cosine similarity is at least ``threshold``.

        Returns ``(node, n_found, other)`` edges in both directions.
        """
        nodes = Lookup.of(
            pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct(),
            "node",
        )
        vectors = Lookup.of(
            self.with_vectors(attach(self.rows, nodes, how="left_semi")), "node"
        )
        other_vectors = vectors.renamed(
            node="other", n_copies="other_copies", embedding="other_embedding"
        )
        dimension = self.dimension
        edge_columns = ["node", "other", "n_copies", "other_copies"]

        def filter_by_similarity(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                left, right = (
                    Vectors.of(batch[name], dimension)
                    for name in ("embedding", "other_embedding")
                )
                row_idx = np.arange(len(batch))
                yield batch.select(edge_columns).filter(
                    left.cosines(row_idx, right, row_idx) >= threshold
                )

        edges = attach(pairs, vectors, other_vectors).mapInArrow(
            filter_by_similarity, ", ".join(f"{name} BIGINT" for name in edge_columns)
        )
        edge_exprs = (
            "struct(node, other_copies n_found, other)",
            "struct(other node, n_copies n_found, node other)",
        )
        return edges.selectExpr(f"inline(array({', '.join(edge_exprs)}))")


def _quantize(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        vectors = Vectors.of(batch["embedding"], lengths.max())
        codes = np.rint(
            vectors.values
            * (_MAX_CODE / np.abs(vectors.values).max(axis=1, keepdims=True))
        )
        cosines = (codes * vectors.values).sum(axis=1) / (
            np.linalg.norm(codes, axis=1) * vectors.norms
        )
        unpadded_codes = codes[np.arange(lengths.max()) < lengths[:, None]].astype(
            np.int8
        )
        quantized = batch.select(IDENTITY_COLUMNS).append_column(
            "code",
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), unpadded_codes),
        )
        yield quantized.append_column(
            "error",
            (cosines_to_angles(cosines) + _ROUNDING_TOLERANCE).astype(np.float32),
        )
