"""Mining hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every vector is stored once with the summaries of its segments (see :mod:`halfstar.llm.segments`). Each block of anchors
then passes over that table twice, for its positives and for its negatives. A pair is scored exactly only if its bounds
reach into what its anchor still looks for, which narrows as better rows are found. So the result is the exact one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import as_lists, as_matrix, iter_slices
from halfstar.llm.query_blocks import TopK, iter_query_blocks
from halfstar.llm.segments import (
    SEGMENT_LENGTHS,
    SegmentSummaries,
    common_width,
    summarise_segments,
    summary_schema,
)
from halfstar.llm.vectors import max_abs_component, row_dot_products
from halfstar.llm.workers import Batches, mapped_with, prepare_workers
from halfstar.operators.joins import Lookup, attach, matching_rows
from halfstar.operators.ranking import top_rows_per_group
from halfstar.runtime import materialize_with_metrics, materialize_sequentially

BLOCK_VALUES = 1 << 20
TILE_SHAPE = (128, 1024)

_SCORE_LIMIT = 1 << 62
_ROLES = ("anchor", "positive", "negative")
_CANDIDATE_SCHEMA = "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT, vec_id BIGINT, score BIGINT"
_OUTPUT_SCHEMA = "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"


@dataclass(frozen=True)
class MiningSettings:
    """A negative must score from ``lowest_percent`` to ``highest_percent`` of its positive's score.

    One below that is too easy to learn from, and one above it is likely a positive with a wrong label.
    """

    n_positives: int = 5
    n_negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningSettings = MiningSettings(),
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    block_values: int = BLOCK_VALUES,
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors.

    Rows are ``(vec_id, embedding, label)``. Components are multiplied by the scale and rounded down, and a row's score
    is its inner product with the anchor. The positives are the best other rows of the anchor's label, and each gets the
    best rows of other labels within its range. A positive that scores below zero has none. Ties go to the smaller id.

    A row takes no part if its id, label or vector is null, if a component is null or not finite, or if it is so large
    that a score could exceed 64 bits. Zero and empty vectors score 0, and shorter ones are continued with zeros. Of
    rows that share an id, the one with the smallest label and vector stands for all. Other columns are ignored, and an
    empty table gives no rows. The last three arguments only size the work: a block has about ``block_values``
    components.
    """
    rows, anchor_values = _build_summary_table(
        embeddings, is_anchor, mining.scale, segment_lengths
    )

    def best(found: DataFrame, k: int) -> DataFrame:
        return top_rows_per_group(
            found, ["anchor_id", "positive_id"], k, F.desc("score"), "vec_id"
        )

    def negatives_by_block() -> Iterator[DataFrame]:
        for anchors in iter_query_blocks(
            rows.where("is_anchor"), "vec_id", anchor_values, block_values
        ):
            # Side by side, the anchors of one label let whole columns of a tile drop out.
            anchors = anchors.sort_by("label").combine_chunks()
            with mapped_with(
                _TopKSearch.for_positives(anchors, mining, tile_shape),
                _TopKSearch.run,
                rows,
                _CANDIDATE_SCHEMA,
            ) as found:
                positives = best(found, mining.n_positives).toArrow()
            search = _TopKSearch.for_negatives(anchors, positives, mining, tile_shape)
            with mapped_with(search, _TopKSearch.run, rows, _CANDIDATE_SCHEMA) as found:
                ranked = best(found, mining.n_negatives).withColumnRenamed(
                    "position", "rank"
                )
                yield ranked.withColumnsRenamed(
                    {"vec_id": "negative_id", "score": "negative_score"}
                )

    return materialize_sequentially(
        embeddings.sparkSession, negatives_by_block(), _OUTPUT_SCHEMA
    )


def with_vectors(
    mined: DataFrame, embeddings: DataFrame, mining: MiningSettings = MiningSettings()
) -> DataFrame:
    """Triplets to train on: each mined row with the original vectors of its ``anchor``, ``positive`` and ``negative``.

    An id stands for the same row as in the mining, and one that took no part gets null. Only the vectors that are
    needed leave their place, and a negative that serves very many anchors crowds no task.
    """
    ids = F.explode(F.array(*(f"{role}_id" for role in _ROLES)))
    needed = Lookup.of(mined.select(ids.alias("vec_id")).distinct(), "vec_id")
    theirs = matching_rows(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding"), needed
    )
    vectors = Lookup.of(
        _deduplicate_by_id(theirs, F.lit(False), mining.scale).select(
            "vec_id", "row.embedding"
        ),
        "vec_id",
    )
    triplets = mined.drop(*_ROLES)
    by_role = (vectors.renamed(vec_id=f"{role}_id", embedding=role) for role in _ROLES)
    return attach(triplets, *by_role).select(*triplets.columns, *_ROLES)


def _deduplicate_by_id(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """``(vec_id, row)`` for the rows that take part."""
    own_score = F.pow(max_abs_component("embedding") * scale + 1, 2) * F.array_size(
        "embedding"
    )
    row = F.struct(
        "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    usable = embeddings.dropna(subset=["vec_id", "label"]).where(
        own_score < _SCORE_LIMIT
    )
    return usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(row).alias("row")
    )


def _build_summary_table(
    embeddings: DataFrame, is_anchor: Column, scale: int, segment_lengths: Sequence[int]
) -> tuple[DataFrame, int | None]:
    """The stored table of the rows that take part, and a bound on the number of their anchors' components."""
    prepare_workers(embeddings.sparkSession)
    one_per_id = _deduplicate_by_id(embeddings, is_anchor, scale)

    def add_summaries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(as_matrix(batch["embedding"], np.float64) * scale)
            kept = {name: batch[name] for name in ("vec_id", "label", "is_anchor")}
            kept["values"] = as_lists(values.astype(np.int32))
            yield pa.record_batch(kept | summarise_segments(values, segment_lengths))

    schema = f"vec_id BIGINT, label STRING, is_anchor BOOLEAN, values ARRAY<INT>, {summary_schema(segment_lengths)}"
    rows = one_per_id.selectExpr(
        "vec_id", "string(row.label) AS label", "row.is_anchor", "row.embedding"
    )
    stored, totals = materialize_with_metrics(
        rows.mapInArrow(add_summaries, schema),
        anchor_values=F.count_if("is_anchor") * F.max(F.array_size("values")),
    )
    return stored, totals["anchor_values"]


@dataclass(frozen=True)
class _Tile:
    """Stored rows as matrices. A label is its place among the anchors' labels, or -1."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: SegmentSummaries

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, labels: pa.Array) -> _Tile:
        numbers = pc.index_in(rows["label"], labels).fill_null(-1).to_numpy()
        return cls(
            rows["vec_id"].to_numpy(),
            numbers,
            as_matrix(rows["values"], np.int64),
            SegmentSummaries.of(rows),
        )


@dataclass(frozen=True)
class _TopKSearch:
    """Seeks the best ``k`` rows in each range of scores. The matrices have a row per anchor and a column per range."""

    anchors: pa.Table
    of_same_label: bool
    k: int
    lows: np.ndarray
    highs: np.ndarray
    positive_ids: np.ndarray
    positive_scores: np.ndarray
    tile_shape: tuple[int, int]

    @classmethod
    def for_positives(
        cls, anchors: pa.Table, mining: MiningSettings, tile_shape: tuple[int, int]
    ) -> _TopKSearch:
        zeros = np.zeros((len(anchors), 1), np.int64)
        limits = zeros + _SCORE_LIMIT
        return cls(
            anchors, True, mining.n_positives, -limits, limits, zeros, zeros, tile_shape
        )

    @classmethod
    def for_negatives(
        cls,
        anchors: pa.Table,
        positives: pa.Table,
        mining: MiningSettings,
        tile_shape: tuple[int, int],
    ) -> _TopKSearch:
        """Where an anchor lacks a positive, the range is empty."""
        ids, scores, lows, highs = np.zeros(
            (4, len(anchors), mining.n_positives), np.int64
        )
        lows[:], highs[:] = _SCORE_LIMIT, -_SCORE_LIMIT
        at = (
            pc.index_in(positives["anchor_id"], anchors["vec_id"]).to_numpy(),
            positives["position"].to_numpy() - 1,
        )
        ids[at], scores[at] = (
            positives["vec_id"].to_numpy(),
            positives["score"].to_numpy(),
        )
        # A hundred times a score may not fit 64 bits.
        exact = scores[at].astype(object)
        lows[at] = (-(-exact * mining.lowest_percent // 100)).clip(
            -_SCORE_LIMIT, _SCORE_LIMIT
        )
        highs[at] = (exact * mining.highest_percent // 100).clip(
            -_SCORE_LIMIT, _SCORE_LIMIT
        )
        return cls(
            anchors, False, mining.n_negatives, lows, highs, ids, scores, tile_shape
        )

    def run(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        labels = self.anchors["label"].unique()
        anchors = _Tile.of(self.anchors, labels)
        leaders = TopK(self.lows.ravel(), self.k)
        for batch in batches:
            for part in iter_slices(len(batch), self.tile_shape[1]):
                self._offer(anchors, _Tile.of(batch[part], labels), leaders)
        ranges, scores, ids = leaders.entries()
        yield pa.record_batch(
            {
                "anchor_id": anchors.ids[ranges // self.lows.shape[1]],
                "positive_id": self.positive_ids.take(ranges),
                "positive_score": self.positive_scores.take(ranges),
                "vec_id": ids,
                "score": scores,
            }
        )

    def _offer(self, anchors: _Tile, others: _Tile, leaders: TopK) -> None:
        floors = leaders.floors().reshape(self.lows.shape).min(axis=1)
        ceilings = self.highs.max(axis=1)
        own_values, other_values = map(
            np.ascontiguousarray, common_width(anchors.values, others.values)
        )
        for part in iter_slices(len(anchors.ids), self.tile_shape[0]):
            is_open = (
                anchors.labels[part, None] == others.labels
            ) == self.of_same_label
            rows = np.arange(part.start, part.stop)
            rows, columns = anchors.summaries.survivors(
                rows, others.summaries, is_open, floors[part], ceilings[part]
            )
            scores = row_dot_products(own_values, rows, other_values, columns)
            ids = others.ids[columns]
            hits = np.flatnonzero((scores >= floors[rows]) & (ids != anchors.ids[rows]))
            hit, slot = np.nonzero(scores[hits, None] <= self.highs[rows[hits]])
            leaders.offer(
                rows[hits[hit]] * self.lows.shape[1] + slot,
                scores[hits[hit]],
                ids[hits[hit]],
            )
