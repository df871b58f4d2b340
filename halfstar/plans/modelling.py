"""Jobs that fit models, tune regularization penalties and evaluate the final model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import content, diagnostics, tuning
from halfstar.models.effects import NO_PENALTIES, STANDARD_PENALTIES, USER, EffectsModel
from halfstar.models.evaluation import compute_validation_score
from halfstar.models.fitting import EffectsFitter, fit_effects
from halfstar.models.least_squares import fit_joint_effects
from halfstar.models.point_in_time import with_prior_effects
from halfstar.operators.buckets import BucketedRows
from halfstar.operators.features import build_catalogue, with_model_keys
from halfstar.operators.splits import select_split
from halfstar.plans.common import (
    read_catalogue,
    read_history,
    split_history,
    fit_standard_model,
)
from halfstar.runtime import materialize_columnar, store_and_clean_up
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.versions import compute_digest, fingerprints, input_digest
from halfstar.workflows import study


def archives_to_final_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the full study pipeline, from the zip exports to the tuned model's validation RMSE."""
    return study.run_study_from_archives(
        read_input(spark, data_dir, "rating_archives"), OutputFolder(spark, output_dir)
    )


def ratings_to_final_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the full study pipeline on the rating history, saving each stage's output."""
    ratings = read_input(spark, data_dir, "ratings", all_cores=True)
    movies = read_input(spark, data_dir, "movies")
    return study.run_study_from_ratings(
        ratings, movies, OutputFolder(spark, output_dir)
    )


def penalty_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the test RMSE of models with one to four effects over a grid of 41 penalties."""
    return OutputFolder(spark, output_dir).publish(
        "penalty_sweep", _compute_tuning_curves(spark, data_dir).where("depth > 0")
    )


def select_penalties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each effect's penalty by minimizing the test RMSE of the model whose last term is that effect."""
    return OutputFolder(spark, output_dir).publish(
        study.PENALTIES, tuning.best_penalties(_compute_tuning_curves(spark, data_dir))
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the test RMSE of the mean baseline, four unregularized effects models and their tuned versions."""
    return OutputFolder(spark, output_dir).publish(
        study.LEADERBOARD, tuning.leaderboard(_compute_tuning_curves(spark, data_dir))
    )


def tuned_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune per-effect penalties on the test set, refit on the training set, then save and reload the model."""
    model = _fit_tuned_model(_materialize_splits(spark, data_dir))
    return model.saved_and_reloaded(
        OutputFolder(spark, output_dir).table(study.MODEL)
    ).to_frame()


def final_validation_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the tuned model once on the held-out validation set and compare its RMSE with the target."""
    output = OutputFolder(spark, output_dir)
    splits = _materialize_splits(spark, data_dir)
    model = _fit_tuned_model(splits)
    predictions = output.publish(
        study.PREDICTIONS, study.validation_predictions(model, splits)
    )
    return output.publish(
        study.SCORE, compute_validation_score(predictions, model.penalties)
    )


def per_effect_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the four penalties by coordinate descent until convergence, scoring them jointly on the test set."""
    splits = _materialize_splits(spark, data_dir)
    return tuning.search_penalties(
        EffectsFitter(select_split(splits, "train")), select_split(splits, "test")
    )


def cross_validated_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune one shared penalty by five-fold cross-validation instead of on a single test set."""
    ratings = read_valid(spark, data_dir, all_cores=True)
    return tuning.cross_validate(ratings, catalogue=read_catalogue(spark, data_dir))


def plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global mean and unregularized movie, user, genre and age effects on the full history."""
    model = fit_effects(
        read_valid(spark, data_dir), NO_PENALTIES, read_catalogue(spark, data_dir)
    )
    return model.to_frame().drop("penalty")


def regularized_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the full history with the standard penalties, then save and reload the model."""
    model = fit_standard_model(spark, data_dir, read_catalogue(spark, data_dir))
    return (
        model.saved_and_reloaded(OutputFolder(spark, output_dir).table(study.MODEL))
        .to_frame()
        .drop("penalty")
    )


def effect_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four effects' covariances and variance shares to check the model's independence assumption."""
    fitter = read_history(spark, data_dir, read_catalogue(spark, data_dir))
    return diagnostics.compute_term_covariances(
        fitter, fitter.fit_one(STANDARD_PENALTIES)
    )


def user_fit_from_buckets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket the history by user, fit the model without a shuffle and return per-user error metrics."""
    ratings = read_valid(spark, data_dir)
    movies = read_input(spark, data_dir, "movies")
    keyed_ratings = with_model_keys(ratings, read_catalogue(spark, data_dir))
    table = OutputFolder(spark, output_dir).table("ratings_by_user")
    fitter = EffectsFitter(
        BucketedRows.read_or_build(
            table, keyed_ratings, USER.key, input_digest(ratings, movies)
        )
    )
    return diagnostics.evaluate_fit_by_level(
        fitter, fitter.fit_one(STANDARD_PENALTIES), USER
    )


def refit_with_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit on the history plus the feed and save the model. Once the history is bucketed, only the feed is shuffled."""
    output = OutputFolder(spark, output_dir)
    catalogue = read_catalogue(spark, data_dir)
    history = read_valid(spark, data_dir)
    events = read_valid(spark, data_dir, "rating_feed").select(
        "event_id", *RATING_COLUMNS
    )
    history_hash, events_hash, movies_hash = fingerprints(
        history, events, read_input(spark, data_dir, "movies")
    )
    keyed_history, keyed_events = (
        with_model_keys(df, catalogue)
        for df in (history, events.distinct().drop("event_id"))
    )
    table = output.table("ratings_by_user")
    bucketed = BucketedRows.read_or_build(
        table, keyed_history, USER.key, compute_digest(history_hash, movies_hash)
    )
    combined = bucketed.extended(
        output.table("events_by_user"),
        keyed_events,
        compute_digest(events_hash, movies_hash),
    )
    model = EffectsFitter(combined).fit_one(STANDARD_PENALTIES)
    return model.saved_and_reloaded(output.table("refitted_model")).to_frame()


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a leakage-free training table, computing each rating's mean and effects from earlier ratings only."""
    output = OutputFolder(spark, output_dir)
    return store_and_clean_up(
        lambda: with_prior_effects(read_valid(spark, data_dir, all_cores=True)),
        lambda df: output.publish("point_in_time_features", df),
    )


def joint_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly by regularized least squares, which sequential fitting only approximates."""
    return fit_joint_effects(read_valid(spark, data_dir))


def tag_linear_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear rating model with one coefficient per genre tag."""
    catalogue = build_catalogue(read_input(spark, data_dir, "movies"), "genres")
    model = content.fit_tag_model(read_valid(spark, data_dir), catalogue)
    return OutputFolder(spark, output_dir).publish("tag_model", model)


def user_tag_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate interaction effects between users and genre tags from the additive model's residuals."""
    catalogue = read_catalogue(spark, data_dir)
    fitter = read_history(spark, data_dir, catalogue)
    with fitter.predicted(
        fit_standard_model(spark, data_dir, catalogue, fitter)
    ) as predictions:
        effects = fitter.totals(
            predictions,
            USER.key,
            lambda df, by: content.compute_user_tag_effects(df, by=by),
        )
        return materialize_columnar(effects)


def cold_start_movie_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's mean rating from only its genres and release year, simulating a cold start."""
    return content.predict_movie_means(
        read_valid(spark, data_dir), read_catalogue(spark, data_dir)
    )


def _materialize_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the train, test and validation sets, partitioned by split to allow partition pruning."""
    return store_and_clean_up(
        lambda: split_history(spark, data_dir).drop("ts"),
        lambda df: materialize_columnar(df, ["split"]),
    )


def _compute_tuning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    splits = _materialize_splits(spark, data_dir)
    return tuning.error_curves(
        EffectsFitter(select_split(splits, "train")), select_split(splits, "test")
    )


def _fit_tuned_model(splits: DataFrame) -> EffectsModel:
    fitter = EffectsFitter(select_split(splits, "train"))
    best_penalties = tuning.best_penalties(
        tuning.error_curves(fitter, select_split(splits, "test"))
    )
    return fitter.fit_one(tuning.chosen_penalties(best_penalties))
