"""Tests for fitting, saving and tuning the additive model."""

from __future__ import annotations

import pytest

from halfstar.models.effects import (
    AGE,
    GENRES,
    MOVIE,
    STANDARD_PENALTIES,
    TERMS,
    USER,
    EffectsModel,
    Term,
)
from halfstar.models.evaluation import compute_errors_by_depth
from halfstar.models.fitting import EffectsFitter, Variant, fit_effects
from tests.compare import assert_same_rows

ROWS = "user_id BIGINT, movie_id BIGINT, genres STRING, years_after_release INT, rating DOUBLE"
TRAIN = [
    (1, 10, "A|B", 0, 5.0),
    (1, 20, "B", 1, 3.0),
    (2, 10, "A|B", 1, 4.0),
    (2, 30, "B", 0, 2.0),
    (3, 20, "B", 0, 3.5),
    (3, 10, "A|B", 1, 3.5),
]
TEST = [(1, 30, "B", 1, 3.0), (2, 20, "B", 0, 2.5)]


@pytest.mark.parametrize(
    ("penalties", "errors"),
    [
        ((0, 0, 0, 0), [0.790569, 0.883883, 0.687816, 0.687816, 1.048818]),
        ((1, 1, 1, 1), [0.790569, 0.615201, 0.412946, 0.316715, 0.512204]),
        ((2.25, 4.75, 4.75, 5), [0.790569, 0.624510, 0.537827, 0.414819, 0.460616]),
    ],
)
def test_rmse_matches_exact_reference_values(frame, penalties, errors):
    model = fit_effects(frame(TRAIN, ROWS), dict(zip(TERMS, penalties)))
    scores = compute_errors_by_depth(model.predict(frame(TEST, ROWS))).collect()
    assert [score.rmse for score in scores] == pytest.approx(errors, abs=1e-6)


def test_unseen_level_is_reported_as_missing_prediction(frame):
    predictions = fit_effects(frame(TRAIN, ROWS)).predict(
        frame([*TEST, (1, 10, "B", 7, 3.0)], ROWS)
    )
    reduced_score, full_score = compute_errors_by_depth(predictions).collect()[3:]
    assert (reduced_score.n_missing, full_score.n_missing, full_score.rmse) == (
        0,
        1,
        None,
    )
    assert full_score.scored_rmse == pytest.approx(0.460616, abs=1e-6)


def test_model_without_terms_predicts_global_mean(frame):
    predictions = fit_effects(frame(TRAIN, ROWS), {}).predict(frame(TEST, ROWS))
    assert [row.prediction for row in predictions.collect()] == [3.5, 3.5]


@pytest.mark.parametrize("terms", [TERMS, (AGE, GENRES), (GENRES, USER, AGE)])
def test_batched_variants_match_separate_fits(frame, terms):
    train = frame(TRAIN, ROWS)
    variants = [
        Variant((0.0,) * len(terms), "user_id != 2"),
        Variant((1.0, 2.0, 3.0, 4.0)[: len(terms)]),
    ]
    models = EffectsFitter(train, terms).fit(variants)
    for index, variant in enumerate(variants):
        separate_pass_penalties = {
            Term(term.name, term.key): value
            for term, value in zip(terms, variant.penalties)
        }
        expected_model = fit_effects(
            train.where(variant.trains_on), separate_pass_penalties
        )
        assert_same_rows(
            models.model(index).to_frame().toArrow(),
            expected_model.to_frame().toArrow(),
        )


def test_large_grid_fit_is_unchanged_by_repartitioning_before_aggregation(spark):
    ratings = spark.range(9000).selectExpr(
        "IF(id % 2 = 0, 7, id % 301) AS user_id",
        "id % 53 AS movie_id",
        "id % 9 / 2 AS rating",
    )
    variants = [Variant((float(penalty),) * 2) for penalty in range(12)]
    preaggregated, repartitioned = (
        EffectsFitter(ratings, [MOVIE, USER], max_partial_bytes=limit)
        .fit(variants)
        .model(5)
        .to_frame()
        .toArrow()
        for limit in (10**9, 0)
    )
    assert_same_rows(repartitioned, preaggregated)


def test_save_and_load_preserves_predictions(frame, output):
    ratings = frame([*TRAIN, (4, 40, None, None, 1.0), (4, 50, "", -2, 4.5)], ROWS)
    model = fit_effects(ratings)
    model.save(output.table("model"))
    loaded = EffectsModel.load(output.table("model"))
    assert (loaded.mean, loaded.n_ratings, loaded.penalties) == (
        model.mean,
        8,
        STANDARD_PENALTIES,
    )
    assert_same_rows(
        loaded.predict(ratings).toArrow(), model.predict(ratings).toArrow(), tolerance=0
    )
    assert loaded.predict(ratings).where("n_unseen > 0").isEmpty()


def test_invalid_penalties_are_rejected(frame):
    with pytest.raises(ValueError, match="negative"):
        fit_effects(frame(TRAIN, ROWS), {MOVIE: -1})
    with pytest.raises(ValueError, match="4 penalties"):
        EffectsFitter(frame(TRAIN, ROWS)).fit([Variant((1.0,))])
