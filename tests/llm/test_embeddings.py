"""Tests for nearest-neighbour search and near-duplicate grouping against a brute-force NumPy reference."""

from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import embedding_dedup, graph_index, jobs, neighbours
from halfstar.llm.clusters import Clusters
from halfstar.llm.embedding_dedup import find_embedding_groups
from halfstar.llm.flat_graph import Graph, build_pruned_edges
from halfstar.llm.graph_index import GraphSettings
from halfstar.llm.neighbours import QuantizedTile, nearest_neighbours, quantised
from tests.compare import row_multiset, collect_shuffle_stats
from tests.llm.corpus import EMBEDDINGS, INVALID_VECTORS, reference_component_labels


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pairwise_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = unit(vectors.astype(float))
    return np.where(np.eye(len(vectors)), -np.inf, unit_vectors @ unit_vectors.T)


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate singletons, pairs on both sides of the threshold, duplicates, and a cluster with a third of the rows."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(500, 24))
    near_duplicates = base_vectors[:250] + 0.3 * rng.normal(size=(250, 24))
    cluster = base_vectors[-1] + 0.17 * rng.normal(size=(400, 24))
    return rng.permutation(
        np.vstack(
            [base_vectors, 3 * near_duplicates, cluster, *[base_vectors[:2]] * 10]
        )
    ).astype(np.float32)


def test_quantization_error_is_within_bounds(vectors):
    skewed = vectors * np.geomspace(1e-3, 1e3, 24, dtype=np.float32)
    tile = QuantizedTile.of(
        quantised(
            pa.record_batch({"vec_id": range(len(skewed)), "embedding": list(skewed)})
        ),
        24,
    )
    estimates, bounds = tile.estimate(tile)
    unit_vectors = unit(skewed.astype(float))
    assert (
        tile.codes.dtype == np.int8
        and (np.abs(estimates - unit_vectors @ unit_vectors.T) <= bounds[:, None]).all()
    )


def test_neighbours_are_exact_across_blocks_and_tiles(frame, vectors):
    df = frame(enumerate(vectors.tolist()), EMBEDDINGS)
    actual_df = nearest_neighbours(
        df.where("vec_id % 3 = 0"), df, 5, block_values=24 * 300, tile_shape=(50, 64)
    )
    similarities = pairwise_cosine_similarities(vectors)
    expected = [
        (query_id, rank, neighbour_id, similarities[query_id, neighbour_id])
        for query_id in range(0, len(vectors), 3)
        for rank, neighbour_id in enumerate(
            np.argsort(-similarities[query_id].round(13), kind="stable")[:5], start=1
        )
    ]
    np.testing.assert_allclose(
        sorted(actual_df.collect()), expected, rtol=0, atol=1e-14
    )


def test_shuffles_only_top_k_per_task_regardless_of_block_count(
    frame, vectors, monkeypatch
):
    shuffles = []
    original_top_rows = neighbours.top_rows_per_group

    def spy_top_rows(*args):
        shuffles.extend(collect_shuffle_stats(original_top_rows(*args)))
        return original_top_rows(*args)

    monkeypatch.setattr(neighbours, "top_rows_per_group", spy_top_rows)
    df = frame(enumerate(vectors.tolist()), EMBEDDINGS)
    nearest_neighbours(df.where("vec_id < 90"), df, 5, block_values=24 * 30)
    assert [columns for columns, _ in shuffles] == [["query_id", "vec_id", "score"]] * 3
    assert sum(n_rows for _, n_rows in shuffles) <= 90 * 5 * 3


def test_search_ignores_invalid_rows(frame):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [5.0]),
        (1, [2.0, 0.0]),
        (3, [-1e-40, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = frame([*rows, *enumerate(INVALID_VECTORS, start=10)], EMBEDDINGS).selectExpr(
        "*", "1 score", "2 rank"
    )
    actual_df = nearest_neighbours(df.where("vec_id = 0 OR vec_id >= 10"), df, 5)
    assert sorted(actual_df.collect()) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, -1.0),
    ]
    empty_df = frame([], EMBEDDINGS)
    assert (
        nearest_neighbours(df, empty_df, 5).collect()
        == nearest_neighbours(empty_df, df, 5).collect()
        == []
    )


@pytest.mark.parametrize("n_centroids", [256, 16])
def test_near_duplicates_share_a_cluster_with_and_without_subclustering(n_centroids):
    rng = np.random.default_rng(2)
    points = unit(rng.normal(size=(4000, 64))).astype(np.float32)
    perturbed = points + 0.035 * rng.normal(size=points.shape)
    model = Clusters.fit(points[:2000], n_centroids, 256, overlap=3, threshold=0.95)
    labels, perturbed_labels = (
        np.array(model.assign(pa.array(list(rows[2000:]))).to_pylist())
        for rows in (points, perturbed)
    )
    assert (labels[:, :, None] == perturbed_labels[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.95
    assert (
        len(np.unique(labels)) > 240
        and np.bincount(labels.ravel()).max() < 3 * labels.size / 256
    )


def test_search_from_medoid_finds_most_near_duplicates():
    rng = np.random.default_rng(1)
    points = unit(rng.normal(size=(1500, 64))).astype(np.float32)
    queries = unit(points[:200] + 0.03 * rng.normal(size=(200, 64))).astype(np.float32)
    settings = GraphSettings()
    sources, targets = build_pruned_edges(points, settings.degree, settings.alpha)
    graph = Graph.of(points, sources, targets)
    query_ids, node_ids, _ = graph.search(
        queries, np.full((200, 1), graph.medoid), settings.foreign_beam, reach=0.9
    )
    assert (
        np.bincount(sources).max() <= settings.degree
        and (query_ids == node_ids).sum() >= 180
    )


def test_groups_have_high_recall_and_no_false_positives(frame, vectors):
    small_shards = GraphSettings(cluster_rows=150, shard_rows=200)
    groups = find_embedding_groups(
        frame(enumerate(vectors.tolist()), EMBEDDINGS),
        settings=small_shards,
        audit_rows=600,
    )
    ids, n_links, components, is_kept = np.array(sorted(groups.rows.collect())).T
    adjacency = pairwise_cosine_similarities(vectors) >= 0.95
    n_true_links = adjacency.sum(axis=1)
    true_components = reference_component_labels(ids, adjacency)
    assert (n_links <= n_true_links).all() and (
        true_components[components] == true_components
    ).all()
    assert (n_links == n_true_links).mean() > 0.98 and (
        components == true_components
    ).mean() > 0.99
    assert (is_kept == (ids == components)).all() and groups.recall > 0.98


def test_dense_clusters_have_exact_link_counts_and_skip_graph_search(
    spark, frame, tmp_path, monkeypatch
):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=32)
    singletons = rng.normal(size=(300, 32))
    near_centre = centre + 0.4 * rng.normal(size=32)
    far_centre = rng.normal(size=32)
    cluster_specs = [
        (centre, 0.01, 700),
        (centre, 0.3, 60),
        (near_centre, 0.1, 400),
        (far_centre, 0.2, 500),
    ]
    vectors = np.vstack(
        [
            singletons,
            *(mean + std * rng.normal(size=(n, 32)) for mean, std, n in cluster_specs),
        ]
    )
    vectors = np.vstack([vectors, vectors[::40]]).astype(np.float32)
    frame(enumerate(vectors.tolist()), EMBEDDINGS).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    monkeypatch.setattr(
        graph_index,
        "_search_graph",
        search_spy := Mock(wraps=graph_index._search_graph),
    )

    ids, n_links, components, _, recall = np.array(
        sorted(jobs.embedding_components(spark, str(tmp_path)).collect())
    ).T
    adjacency = pairwise_cosine_similarities(vectors) >= 0.95
    assert (n_links == adjacency.sum(axis=1)).all() and (
        components == reference_component_labels(ids, adjacency)
    ).all()
    assert search_spy.call_args.args[1].count() < 400 and set(recall) == {1}


def test_counts_dense_cluster_links_without_pairwise_comparisons(spark, monkeypatch):
    empty_audit_df = spark.range(0).selectExpr("id AS node", "id AS n_true")
    monkeypatch.setattr(embedding_dedup, "_true_link_counts", lambda *_: empty_audit_df)
    monkeypatch.delattr(embedding_dedup.Points, "with_vectors")
    cluster_df = spark.range(30_000).selectExpr(
        "id AS vec_id", "array(1, 2 + id / 1e6, 3 - id % 7 / 100) AS embedding"
    )
    groups_df = find_embedding_groups(
        cluster_df.selectExpr("vec_id", "CAST(embedding AS ARRAY<DOUBLE>)")
    ).rows
    assert groups_df.groupBy("n_links", "component_id").count().collect() == [
        (29_999, 0, 30_000)
    ]


def test_recall_audit_expands_sample_until_links_are_found_or_returns_none(frame):
    singletons = np.random.default_rng(4).normal(size=(600, 24))
    assert (
        find_embedding_groups(frame(enumerate(singletons.tolist()), EMBEDDINGS)).recall
        is None
    )
    with_one_pair = np.vstack([singletons, singletons[:1] + 0.05])
    assert (
        find_embedding_groups(
            frame(enumerate(with_one_pair.tolist()), EMBEDDINGS), audit_rows=4
        ).recall
        == 1
    )


def test_low_recall_retries_with_wider_search_or_raises(frame, vectors, monkeypatch):
    df = frame(enumerate(vectors.tolist()), EMBEDDINGS)
    low_recall_settings = GraphSettings(overlap=1, cluster_rows=20)
    assert (
        find_embedding_groups(df, settings=low_recall_settings, min_recall=0.995).recall
        >= 0.995
    )
    monkeypatch.setattr(embedding_dedup, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="audited links"):
        find_embedding_groups(df, settings=low_recall_settings, min_recall=0.995)


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(frame):
    rows = [
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (None, [1.0, -0.0]),
        (2, [5.0]),
        (3, [0.0, 1.0]),
        (None, [-1.0, 0.0]),
    ]
    df = frame(
        [*rows, *enumerate(INVALID_VECTORS * 2, start=10)], EMBEDDINGS
    ).selectExpr("*", "1 node", "2 kept")
    expected = [
        *[(4, 3, 2, False)] * 2,
        (None, 3, 2, False),
        (2, 3, 2, True),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    assert row_multiset(find_embedding_groups(df).rows) == Counter(
        expected + [(i, 0, i, True) for i in range(10, 22)]
    )


def test_empty_input_returns_no_groups(frame):
    assert find_embedding_groups(frame([], EMBEDDINGS)).rows.collect() == []
