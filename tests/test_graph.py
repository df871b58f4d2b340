"""Tests for the user-movie rating graph: k-core and connected components."""

from __future__ import annotations

from dataclasses import replace
from itertools import product
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from halfstar.operators import core
from halfstar.operators.core import compute_k_core
from halfstar.operators.graph import connected_components
from tests.compare import row_multiset

PAIRS = "user_id BIGINT, movie_id BIGINT"


def test_k_core_converges_after_cascading_removals(frame, either_join):
    core_edges = list(product((0, -1), repeat=2))
    tail_edges = [(node, node - offset) for node in range(1, 5) for offset in (0, 1)]
    assert row_multiset(
        compute_k_core(frame(core_edges + tail_edges + tail_edges, PAIRS), 2)
    ) == {(*edge, 2, 2): 1 for edge in core_edges}


@pytest.mark.parametrize("pairs_per_task", [10**6, 500])
def test_k_core_prunes_long_chains_in_two_passes(frame, pairs_per_task):
    core_edges = list(product(range(50), repeat=2))
    edges = list(core_edges)
    for start in (1000, 2000):
        chain = range(start, start + 200)
        edges += [
            (node, node - offset)
            for node in chain
            for offset in (0, 1)
            if node - offset in chain
        ]
        edges += [
            edge
            for node in chain
            for core_node in range(8)
            for edge in ((node, core_node), (core_node, node))
        ]
    with patch.object(
        core, "_with_degrees", wraps=core._with_degrees
    ) as with_degrees_spy:
        assert row_multiset(
            compute_k_core(frame(edges, PAIRS), 10, pairs_per_task)
        ) == {(*edge, 50, 50): 1 for edge in core_edges}
    assert with_degrees_spy.call_count == 2


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_long_chain_is_one_connected_component(frame, links_per_task):
    chain = [(node, 5000 - node - offset) for node in range(2000) for offset in (0, 1)]
    # User 4000 and movie 7 share IDs with nodes in the chain, but aren't connected to it.
    components = connected_components(
        frame([*chain, (4000, 7), (4000, 7)], PAIRS), links_per_task
    )
    assert row_multiset(components.select("component", "n_users", "n_movies")) == {
        (3000, 2000, 2001): 4001,
        (7, 1, 1): 2,
    }


def make_skewed_ratings(n_heavy_users: int) -> pd.DataFrame:
    """Build ratings where regular users rate movies 0, 1 and a few others, and heavy users rate every movie."""
    rng = np.random.default_rng(3)
    pairs = [
        (user, movie)
        for user in range(170)
        for movie in (0, 1, *rng.integers(60, size=4))
    ]
    ratings = pd.DataFrame(
        [*pairs, *product(range(-n_heavy_users, 0), range(60))],
        columns=["user_id", "movie_id"],
    )
    base_scores = np.where(
        ratings.movie_id < 2,
        ratings.user_id % 2 * 5,
        rng.integers(6, size=len(ratings)),
    )
    return ratings.assign(
        rating=(base_scores + rng.integers(1, 6, size=len(ratings))) / 2
    )


def make_hot_key_ratings() -> pd.DataFrame:
    """Build ratings where most movies have too many raters for one task, and six users rate every movie."""
    rng = np.random.default_rng(5)
    is_rated = rng.random((400, 30)) < np.where(np.arange(30) < 24, 0.5, 0.05)
    users, movies = np.nonzero(is_rated | (np.arange(400) < 6)[:, None])
    return pd.DataFrame(
        {
            "user_id": users,
            "movie_id": movies,
            "rating": rng.integers(1, 11, len(users)) / 2,
        }
    )
