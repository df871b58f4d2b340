"""Deduplicate embeddings using a proximity graph, with recall validated against brute-force search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import iter_slices
from halfstar.llm.components import with_component_id, with_group
from halfstar.llm.graph_index import GraphSettings, range_search
from halfstar.llm.points import IDENTITY_COLUMNS, Points, with_identity_hashes
from halfstar.llm.vectors import Vectors, is_valid_vector
from halfstar.llm.workers import Batches, mapped_with, prepare_workers
from halfstar.operators.joins import Lookup, attach
from halfstar.runtime import materialize

THRESHOLD = 0.95
MIN_RECALL = 0.95
AUDIT_ROWS = 2048
# When links are rare, grow the audit sample to include about this many linked vectors, up to a size limit.
AUDITED_LINKED_ROWS = 50
MAX_AUDIT_VALUES = 1 << 20
MAX_ATTEMPTS = 4

_AUDIT_PRODUCTS = 1 << 21
# Tolerance that exceeds the rounding error of a single-precision cosine similarity.
_SLACK = 1e-4


@dataclass(frozen=True)
class EmbeddingGroups:
    """Near-duplicate groups and the estimated recall of the search.

    ``rows`` has columns ``(vec_id, n_links, component_id, kept)``. ``recall`` is None if the audit sample had no links.
    """

    rows: DataFrame
    recall: float | None


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    settings: GraphSettings = GraphSettings(),
    min_recall: float = MIN_RECALL,
    audit_rows: int = AUDIT_ROWS,
) -> EmbeddingGroups:
    """Group near-duplicate ``(vec_id, embedding)`` rows and mark the smallest id in each group as kept.

    Two rows are linked if their cosine similarity is at least ``threshold``. Every vector is indexed and queried (see
    :mod:`halfstar.llm.graph_index`), and every link is confirmed by error bounds or verified in double precision.
    Recall is estimated by comparing a sample of at least ``audit_rows`` vectors with all other vectors. If it is below
    ``min_recall``, the search is retried with wider settings, raising ``RuntimeError`` after ``MAX_ATTEMPTS`` attempts.

    Null vectors, zero vectors and vectors with a null or non-finite component have no links. Shorter vectors are
    zero-padded. Identical vectors are queried once and are all linked to each other. Duplicate rows are all returned,
    with ``kept`` determined by their id. A null id is kept only if its group has no non-null id. Other columns are
    ignored, and empty input returns no rows.
    """
    prepare_workers(embeddings.sparkSession)
    cleaned = embeddings.select(
        "vec_id",
        F.when(is_valid_vector("embedding"), F.col("embedding")).alias("embedding"),
    )
    rows = with_identity_hashes(cleaned)
    points = Points.of(rows.where("embedding IS NOT NULL"))
    for _ in range(MAX_ATTEMPTS):
        matches = materialize(range_search(points, threshold, settings))
        link_counts = Lookup.of(
            matches.groupBy("node").agg(F.sum("n_found").alias("n_found")), "node"
        )
        target_sample_rows = (
            AUDITED_LINKED_ROWS * points.n_rows // (link_counts.n_rows or 1)
        )
        n_audited = max(
            audit_rows, min(target_sample_rows, MAX_AUDIT_VALUES // points.dimension)
        )
        recall = _estimate_recall(
            _true_link_counts(points, threshold, n_audited), link_counts
        )
        if recall is None or recall >= min_recall:
            break
        settings = settings.widened()
    else:
        raise RuntimeError(f"The search found only {recall:.0%} of the audited links")

    n_links = F.expr("n_copies - 1 + coalesce(n_found, 0) AS n_links")
    linked = (
        attach(points.rows, link_counts)
        .select(*IDENTITY_COLUMNS, "node", n_links)
        .where("n_links > 0")
    )
    groups = with_group(linked, "node", matches.select("node", "other")).drop("node")
    grouped = (
        attach(rows.drop("embedding"), Lookup.of(groups, *IDENTITY_COLUMNS))
        .drop(*IDENTITY_COLUMNS)
        .fillna({"n_links": 0})
    )
    labelled = with_component_id(materialize(grouped), "vec_id").withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )
    return EmbeddingGroups(
        labelled.select("vec_id", "n_links", "component_id", "kept"), recall
    )


def _true_link_counts(points: Points, threshold: float, audit_rows: int) -> DataFrame:
    """Return ``(node, n_true)`` for sampled nodes with links, counted by brute force over the original vectors."""
    dimension = points.dimension
    sample = points.with_vectors(points.sample(audit_rows, "audit")).toArrow()

    def count_matches(
        audit_sample: pa.Table, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        vectors = Vectors.of(audit_sample["embedding"], dimension)
        n_matches = np.zeros(len(audit_sample), np.int64)
        for batch in batches:
            for chunk in iter_slices(
                len(batch), 1 + _AUDIT_PRODUCTS // len(audit_sample)
            ):
                others = Vectors.of(batch["embedding"][chunk], dimension)
                candidates = np.flatnonzero(
                    (others.directions @ vectors.directions.T).max(axis=0)
                    >= threshold - _SLACK
                )
                cosines = (
                    vectors.values[candidates]
                    @ others.values.T
                    / np.outer(vectors.norms[candidates], others.norms)
                )
                n_matches[candidates] += (cosines >= threshold).sum(axis=1)
        yield from audit_sample.drop_columns("embedding").append_column(
            "n", [n_matches]
        ).filter(n_matches > 0).to_batches()

    with mapped_with(
        sample, count_matches, points.source, "node BIGINT, n_copies BIGINT, n BIGINT"
    ) as partial_counts:
        totals = partial_counts.groupBy("node").agg(
            F.expr("sum(n) - max(n_copies) AS n_true")
        )
        return materialize(totals.where("n_true > 0"))


def _estimate_recall(true_counts: DataFrame, link_counts: Lookup) -> float | None:
    """Return the lower of overall and mean per-vector recall, so large groups can't mask misses in small ones."""
    compared = attach(true_counts, link_counts).selectExpr(
        "n_true", "least(coalesce(n_found, 0), n_true) AS n_found"
    )
    return compared.selectExpr(
        "least(sum(n_found) / sum(n_true), avg(n_found / n_true))"
    ).first()[0]
