"""Tests for hard negative mining against a brute-force Python reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.hard_negatives import (
    MiningSettings,
    mine_hard_negatives,
    with_vectors,
)
from halfstar.llm.query_blocks import TopK
from halfstar.llm.segments import SEGMENT_LENGTHS, SegmentSummaries, summarise_segments
from tests.llm.corpus import EMBEDDINGS

LABELLED = f"{EMBEDDINGS}, label INT"


def reference_hard_negatives(
    rows: list[tuple], anchor_ids: set[int], mining: MiningSettings = MiningSettings()
) -> list[tuple]:
    quantized = {
        vec_id: ([math.floor(mining.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor in anchor_ids:
        vector, label = quantized[anchor]
        scores = {
            other: sum(a * b for a, b in zip(vector, quantized[other][0]))
            for other in quantized
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if quantized[other][1] == label][
            : mining.n_positives
        ]:
            low, high = (
                mining.lowest_percent * scores[positive],
                mining.highest_percent * scores[positive],
            )
            negatives = [
                other
                for other in ranked
                if quantized[other][1] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(negatives[: mining.n_negatives], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def build_summaries(vectors: np.ndarray) -> SegmentSummaries:
    return SegmentSummaries.of(
        pa.table(summarise_segments(vectors.astype(float), SEGMENT_LENGTHS))
    )


@pytest.mark.parametrize(
    ("dimension", "largest"), [(1, 9), (7, 3), (64, 256), (100, 2**26)]
)
def test_score_bounds_hold_and_tighten_at_each_level(dimension, largest):
    vectors = np.random.default_rng(0).integers(-largest, largest, (60, dimension))
    vectors[:2] = largest - 1
    summaries = build_summaries(vectors)
    indices = np.arange(60)
    exact_scores = vectors @ vectors.T
    bounds = [
        summaries.bounds(level, indices, summaries, indices)
        for level in range(len(SEGMENT_LENGTHS))
    ]
    assert all(
        ((lower <= exact_scores) & (exact_scores <= upper)).all()
        for lower, upper in bounds
    )
    widths = [(upper - lower).mean() for lower, upper in bounds]
    assert widths == sorted(widths, reverse=True)


def test_upper_and_lower_bounds_prune_most_pairs_before_scoring():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(0, 40, (300, 8)).repeat(8, axis=1) + rng.normal(0, 8, (300, 64))
    ).astype(int)
    summaries = build_summaries(vectors)
    exact_scores = vectors @ vectors.T
    min_scores, max_scores = np.quantile(exact_scores, [0.6, 0.62], axis=1).astype(int)
    is_candidate = np.zeros(exact_scores.shape, bool)
    is_candidate[
        summaries.survivors(
            np.arange(300), summaries, ~is_candidate, min_scores, max_scores
        )
    ] = True
    assert (
        is_candidate[
            (exact_scores >= min_scores[:, None])
            & (exact_scores <= max_scores[:, None])
        ].all()
        and is_candidate.mean() < 0.15
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2), st.integers(-2, 4), st.integers(-3, 3))),
        max_size=4,
    )
)
def test_top_k_keeps_best_entries_regardless_of_insertion_order(batches):
    top_k = TopK(np.array([0, 1, 9]), 3)
    for entries in batches:
        top_k.offer(*np.array(entries, np.int64).reshape(-1, 3).T)
    ranked = sorted(
        (entry for entries in batches for entry in entries),
        key=lambda entry: (-entry[1], entry[2]),
    )
    expected = [
        [entry for entry in ranked if entry[0] == group <= entry[1]][:3]
        for group in (0, 1)
    ]
    assert list(zip(*top_k.entries())) == expected[0] + expected[1]


@pytest.mark.parametrize(
    "mining",
    [MiningSettings(), MiningSettings(2, 7, 0, 100, scale=3)],
    ids=["usual", "many_ties"],
)
def test_negatives_are_exact_across_blocks_and_tiles_with_many_duplicates(
    frame, mining
):
    rng = np.random.default_rng(2)
    labels = rng.choice(5, 450, p=[0.5, 0.3, 0.15, 0.04, 0.01])
    vectors = (
        rng.normal(size=(5, 20))[labels] / 3 + rng.normal(size=(450, 20))
    ).astype(np.float32) / 4
    vectors[::3] = vectors[1]
    rows = list(zip(range(450), vectors.tolist(), labels.tolist()))
    actual_df = mine_hard_negatives(
        frame(rows, LABELLED), F.expr("vec_id % 5 = 0"), mining, (16, 4), 700, (16, 64)
    )
    expected = reference_hard_negatives(rows, set(range(0, 450, 5)), mining)
    assert sorted(actual_df.collect()) == expected and len(expected) > 500


def test_mining_handles_edge_case_rows(frame):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [2.0], 1),
        (2, [], 1),
        (3, [-1.0, 5.0, 7.0], 1),
        (4, [1.0, 9.0], 2),
    ]
    valid_rows += [
        (5, [1.5, 0.0], 3),
        (6, [0.0, -0.0], 2),
        (7, [-0.75], 2),
        (8, [1.0], 4),
        (9, [2.0**22], 2),
    ]
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [math.inf], [1e30]]
    ignored_rows = [
        (None, [1.25], 2),
        (10, [1.25], None),
        valid_rows[0],
        (5, [1.75], 4),
        *((11, vector, 2) for vector in invalid_vectors),
    ]
    df = frame(valid_rows + ignored_rows, LABELLED).selectExpr(
        "*", "1 AS score", "2 AS is_anchor", "3 AS row", "4 AS rank"
    )
    actual = sorted(
        mine_hard_negatives(df, F.expr("vec_id IN (0, 9, 10, 11) OR NULL")).collect()
    )
    assert actual == reference_hard_negatives(valid_rows, {0, 9})
    assert [row[:4] for row in actual[:4]] == [
        (0, 1, 1, 5),
        (0, 1, 2, 4),
        (0, 1, 3, 8),
        (0, 2, 1, 6),
    ]


def test_mining_returns_empty_without_rows_or_positives(frame):
    for rows in ([], [(0, [1.0], 1), (1, [0.75], 2)]):
        assert mine_hard_negatives(frame(rows, LABELLED), F.lit(True)).collect() == []


def test_with_vectors_joins_scored_embeddings_to_triplets(frame, either_join):
    vectors = {0: [1.0, 0.25], 1: [2.0], 2: [1.5, 0.0], 3: []}
    ignored_rows = [
        (2, [0.5], 9),
        (2, [math.nan], 0),
        (1, [0.0], None),
        (None, [1.0], 1),
        (0, vectors[0], 1),
    ]
    embeddings_df = frame(
        [*((vec_id, vector, 1) for vec_id, vector in vectors.items()), *ignored_rows],
        LABELLED,
    )
    triplets = [(0, 1, 2), (0, 1, 2), (1, 0, 2), (3, 0, 7)]
    mined_df = frame(
        triplets, "anchor_id BIGINT, positive_id BIGINT, negative_id BIGINT"
    ).selectExpr("*", "'clash' AS anchor")
    assert sorted(with_vectors(mined_df, embeddings_df).collect()) == [
        (*ids, *map(vectors.get, ids)) for ids in triplets
    ]
    assert with_vectors(frame([], mined_df.schema), frame([], LABELLED)).collect() == []
