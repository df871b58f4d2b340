from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import cube
from halfstar.llm.mixing import apply_mix, mix_sources, word_count
from tests.compare import row_multiset

SIZED_DOCUMENTS = "doc_id BIGINT, source STRING, n_tokens BIGINT"


@pytest.mark.parametrize("most_rows", [1, 5])
@pytest.mark.parametrize("spread", [0, 1.2])
def test_flight_phase_preserves_totals_and_mean_inclusion_probabilities(
    spread, most_rows
):
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.lognormal(5, spread, 40).round())
    initial_probs = rng.uniform(0.1, 0.9, 40)
    trials = np.tile(initial_probs, (400, 1))
    n_rows = np.linspace(1, most_rows, 40).round()
    for probs in trials:
        cube.run_flight_phase(probs, sizes, n_rows, rng)
        assert len(cube.undecided_indices(probs)) <= cube.LANDING_UNITS
    np.testing.assert_allclose(trials @ n_rows, initial_probs @ n_rows)
    np.testing.assert_allclose(
        trials @ (sizes * n_rows), initial_probs @ (sizes * n_rows)
    )
    np.testing.assert_allclose(trials.mean(axis=0), initial_probs, atol=0.1)


def test_landing_phase_rounds_all_probabilities_with_near_optimal_balance():
    rng = np.random.default_rng(2)
    roundings = np.array(list(product((0, 1), repeat=8)))
    excess_errors = []
    for _ in range(100):
        sizes = np.sort(rng.lognormal(5, 1, 10).round())
        initial_probs = np.append([0, 1], rng.uniform(0.1, 0.9, 8))
        cube.run_landing_phase(probs := initial_probs.copy(), sizes, np.ones(10), rng)
        assert probs[:2].tolist() == [0, 1] and set(probs) == {0, 1}
        min_error = np.abs((roundings - initial_probs[2:]) @ sizes[2:]).min()
        excess_errors.append(
            (abs((probs - initial_probs) @ sizes) - min_error) / sizes.mean()
        )
    assert max(excess_errors) < 0.1 and np.mean(excess_errors) < 0.02


@pytest.mark.parametrize("seed", [0, 1])
def test_targets_match_iterative_redistribution_of_excess(frame, seed):
    sizes = np.random.default_rng(seed).lognormal(7, 2.5, 14).astype(int)
    weights = np.resize([5.0, 2.0, 1.0], 14)
    targets = sizes.sum() * weights / weights.sum()
    while (over_cap := targets > 3 * sizes).any():
        excess, targets[over_cap], weights[over_cap] = (
            (targets - 3 * sizes)[over_cap].sum(),
            3 * sizes[over_cap],
            0,
        )
        targets += excess * weights / weights.sum()
    rows = [
        (i, source, int(sizes[i])) for i, source in enumerate([*"BZabcdefghzéя", None])
    ]
    mix = mix_sources(frame(rows, SIZED_DOCUMENTS), F.col("n_tokens"), (5, 2, 1))
    np.testing.assert_allclose(mix.toArrow().sort_by("doc_id")["target"], targets)


def test_sources_meet_targets_regardless_of_partitioning(frame):
    doc_counts = {"Z": 30, "a": 2000, "b": 300, "é": 120, None: 250}
    sources = [
        source for source, n_documents in doc_counts.items() for _ in range(n_documents)
    ]
    sizes = np.random.default_rng(1).lognormal(5, 1, len(sources)).astype(int).tolist()
    documents = frame(zip(range(len(sources)), sources, sizes), SIZED_DOCUMENTS)
    mix, repartitioned_mix = (
        mix_sources(df, F.col("n_tokens"), (5, 2, 1), cell_rows=64)
        .toArrow()
        .sort_by("doc_id")
        for df in (documents, documents.repartition(5))
    )
    assert mix == repartitioned_mix

    by_source = mix.to_pandas().groupby("source", dropna=False)
    size = by_source["size"].sum().to_numpy()
    target = by_source.target.first().to_numpy()
    # Both weight-5 sources hit the upsampling cap, and redistributing their excess caps the null source too.
    tokens_per_weight = (sum(sizes) - 3 * size[[0, 3, 4]].sum()) / 3
    np.testing.assert_allclose(
        target,
        [
            3 * size[0],
            2 * tokens_per_weight,
            tokens_per_weight,
            3 * size[3],
            3 * size[4],
        ],
    )
    np.testing.assert_allclose(by_source.taken.sum(), target, rtol=0.002)
    np.testing.assert_allclose(
        by_source.copies.sum(), target / size * by_source.size(), atol=3
    )
    assert (by_source.copies.max() - by_source.copies.min()).max() == 1 and max(
        mix["copies"].to_pylist()
    ) == 3


def test_rows_with_null_ids_are_sampled_separately(frame):
    rows = [(None, "ab"[size % 2], size) for size in range(100, 500)]
    documents = frame(rows, SIZED_DOCUMENTS)
    size = F.col("n_tokens")
    mixed = apply_mix(
        documents, size, mix_sources(documents, size, {"a": 3, "b": 1})
    ).toPandas()
    shares = mixed.groupby("source").n_tokens.sum() / sum(range(100, 500))
    np.testing.assert_allclose(shares, [0.75, 0.25], atol=0.003)


def test_edge_case_rows_are_planned_and_replicated_unchanged(frame):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, None, " x\ty\nz\N{NO-BREAK SPACE}z w"),
    ]
    rows += [(3, "empty", ""), (4, "unwanted", "x " * 12)]
    documents = frame(rows, "doc_id BIGINT, source STRING, text STRING").selectExpr(
        "*", "'mine' copies", "0 size"
    )
    mix = mix_sources(documents, word_count("text"), {"a": 9, None: 1, "empty": 1})
    assert row_multiset(mix) == Counter(
        [
            *[(1, "a", 2, 4, 12.0, 3, 6)] * 2,
            (None, "a", 0, 4, 12.0, 3, 0),
            (2, None, 4, 4, 8.0, 2, 8),
            (3, "empty", 0, 0, 0.0, 0, 0),
            (4, "unwanted", 12, 12, 0.0, 0, 0),
        ]
    )
    expected = Counter((*row, "mine", 0) for row in rows[:3] * 3 + rows[3:4] * 2)
    for hot_rows in (0, 1, 2):
        assert (
            row_multiset(apply_mix(documents, word_count("text"), mix, hot_rows))
            == expected
        )


def test_empty_input_returns_empty_mix(frame):
    assert (
        mix_sources(frame([], SIZED_DOCUMENTS), F.col("n_tokens"), (1,)).collect() == []
    )
