"""Tests for joint effects and for the regressions on genres and release year."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.models.content import (
    MAX_DIRECT_FEATURES,
    fit_ridge,
    fit_tag_model,
    predict_movie_means,
)
from halfstar.models.least_squares import NotConvergedError, fit_joint_effects
from halfstar.operators.features import build_model_catalogue
from halfstar.runtime import IterationMaterializer
from halfstar.schemas import MOVIES, RATING_COLUMNS, RATINGS
from tests import brute_force
from tests.compare import assert_same_rows

FEW_RATINGS = [
    (1, 1, 5.0, 1),
    (1, 2, 3.0, 1),
    (2, 1, 4.0, 1),
    (2, 3, 1.0, 1),
    *[(3, 3, 4.5, 1)] * 900,
]


def test_joint_effects_converge_to_exact_solution(frame, no_broadcast):
    ratings = pd.DataFrame(FEW_RATINGS, columns=RATING_COLUMNS)
    design_matrix = np.hstack(
        [pd.get_dummies(ratings.movie_id), pd.get_dummies(ratings.user_id)]
    ).astype(float)
    expected = brute_force.solve_ridge(
        design_matrix, ratings.rating - ratings.rating.mean(), [2.25] * 3 + [4.75] * 3
    )
    fitted = fit_joint_effects(frame(FEW_RATINGS, RATINGS), tolerance=1e-12)
    np.testing.assert_allclose(
        [row.effect for row in sorted(fitted.collect())], expected, atol=1e-9
    )


def test_joint_fit_raises_when_not_converged(frame):
    with pytest.raises(NotConvergedError, match="After 1 steps"):
        fit_joint_effects(frame(FEW_RATINGS, RATINGS), max_steps=1)


def test_iterative_ridge_solver_matches_direct_solver(frame):
    examples = frame(
        [
            (["a", "b"], 3.0, 12.0),
            (["b"], 5.0, 10.0),
            (["c", "a"], 2.0, 9.0),
            ([], 4.0, 6.0),
            (None, 1.0, 5.0),
        ],
        "features ARRAY<STRING>, weight DOUBLE, total DOUBLE",
    )
    direct = fit_ridge(examples, 2.0)
    iterative = fit_ridge(examples, 2.0, max_direct=2)
    assert iterative.intercept == pytest.approx(direct.intercept, abs=1e-9)
    assert_same_rows(
        iterative.coefficients.rows.toArrow(), direct.coefficients.rows.toArrow()
    )


def test_large_tag_model_matches_dense_solver_with_bounded_size_estimates(
    frame, monkeypatch
):
    rng = np.random.default_rng(0)
    tag_sets = [
        {movie % 600, *rng.integers(600, size=2).tolist()} for movie in range(3000)
    ]
    design_matrix = np.array(
        [[1.0, *(tag in tag_set for tag in range(600))] for tag_set in tag_sets]
    )
    targets = rng.integers(1, 11, size=len(tag_sets)) / 2
    movies = [
        (movie, None, "|".join(f"{tag:03d}" for tag in tag_set))
        for movie, tag_set in enumerate(tag_sets)
    ]
    ratings = frame(
        [(1, movie, rating, 1) for movie, rating in enumerate(targets.tolist())],
        RATINGS,
    )

    size_estimates = []
    original_store = IterationMaterializer.store

    def store_spy(materializer, df):
        stored = original_store(materializer, df)
        size_estimates.append(
            stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return stored

    monkeypatch.setattr(IterationMaterializer, "store", store_spy)
    actual = sorted(
        fit_tag_model(ratings, build_model_catalogue(frame(movies, MOVIES))).collect()
    )
    expected = brute_force.solve_ridge(design_matrix, targets, [0] + [4.75] * 600)
    np.testing.assert_allclose(
        [actual[0].intercept, *(row.coefficient for row in actual)],
        expected,
        rtol=0,
        atol=1e-6,
    )
    assert (
        len(actual) > MAX_DIRECT_FEATURES
        and 10 < len(size_estimates) < 40
        and max(size_estimates) < 2 * size_estimates[1]
    )


def test_cold_start_handles_tag_count_above_direct_solver_limit(frame):
    movies = [(movie, None, f"{movie % 601}|{movie % 2}x") for movie in range(3005)]
    ratings = frame(
        [(1, movie, 2.0 + 2 * (movie % 2), 1) for movie, _, _ in movies], RATINGS
    )
    actual = predict_movie_means(ratings, build_model_catalogue(frame(movies, MOVIES)))
    assert actual.where("abs(prediction - mean_rating) < 0.1").count() == len(movies)


def test_cold_start_beats_baseline_without_target_leakage(frame):
    genres = ["Good", "Bad", "Good|Plain", "Plain", None, "", "Bad|Bad"]
    movies = [
        (movie, f"Film ({1950 + movie % 3 * 30})", genres[movie % 7])
        for movie in range(-150, 150)
    ]
    base_ratings = {"Good": 4.0, "Good|Plain": 4.0, "Bad": 1.5, "Bad|Bad": 1.5}
    ratings = frame(
        [
            (1, movie, base_ratings.get(tags, 3.0) + movie % 3 / 2, 1)
            for movie, _, tags in movies * 5
        ],
        RATINGS,
    )
    catalogue = build_model_catalogue(
        frame([*movies, (1000, None, "Unheard Of")], MOVIES)
    )

    def predict(df):
        return (
            predict_movie_means(df, catalogue)
            .toArrow()
            .to_pandas()
            .set_index("movie_id")
            .sort_index()
        )

    actual = predict(ratings)
    mse, baseline_mse = (
        ((actual[name] - actual.mean_rating) ** 2).mean()
        for name in ("prediction", "baseline")
    )
    assert mse < baseline_mse / 4
    assert actual.prediction.between(0.5, 5).all() and actual.n_ratings[1000] == 0
    assert actual.prediction[-105] == actual.prediction[0] == actual.prediction[105]
    assert actual.baseline[-1] == pytest.approx(
        actual.mean_rating[actual.index % 5 != 4].mean()
    )

    perturbed = predict(
        ratings.withColumn("rating", F.expr("IF(pmod(movie_id, 5) = 0, 0.5D, rating)"))
    )
    np.testing.assert_allclose(
        perturbed.prediction[perturbed.fold == 0],
        actual.prediction[actual.fold == 0],
        atol=1e-9,
    )


def test_fold_without_training_data_has_null_prediction(frame):
    catalogue = build_model_catalogue(
        frame([(5, "Five (2000)", "A"), (6, None, None)], MOVIES)
    )
    actual = predict_movie_means(
        frame([(1, 5, 4.0, 1), (1, 99, 1.0, 1)], RATINGS), catalogue
    )
    assert sorted(actual.collect()) == [
        (5, 0, 1, 4.0, None, None),
        (6, 1, 0, None, 4.0, pytest.approx(4.0)),
    ]
