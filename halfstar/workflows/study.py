"""Run the end-to-end study: ingest, split, tune on test, refit, and score once on validation.

Each stage saves its result as a table, and a rerun in the same output folder reuses the completed stages.
An output folder is therefore tied to one input dataset, and runs with different input are rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import EffectsModel
from halfstar.models.evaluation import compute_validation_score
from halfstar.models.fitting import EffectsFitter
from halfstar.models.tuning import (
    best_penalties,
    chosen_penalties,
    error_curves,
    leaderboard,
)
from halfstar.operators.audits import invalid_ratings
from halfstar.operators.features import build_model_catalogue, with_model_keys
from halfstar.operators.splits import SetAside, select_split, split_three_ways
from halfstar.runtime import (
    run_concurrently,
    path_exists,
    read_text,
    store_and_clean_up,
    write_text,
)
from halfstar.schemas import RATING_COLUMNS, RATINGS
from halfstar.sources.archives import archive_checksums
from halfstar.sources.outputs import InputMismatchError, OutputFolder
from halfstar.sources.versions import input_digest
from halfstar.workflows.ingest import (
    ENRICHED_RATINGS,
    INVALID_RATINGS,
    MOVIES,
    REJECTED_RATING_LINES,
    load_archives,
    load_text_files,
    read_text_file_contents,
)

INPUTS = "study_inputs.txt"
SPLITS = "splits"
CURVES = "tuning_curves"
PENALTIES = "chosen_penalties"
LEADERBOARD = "leaderboard"
MODEL = "model"
PREDICTIONS = "validation_predictions"
SCORE = "final_score"

SPLITS_SCHEMA = f"{RATINGS}, genres STRING, years_after_release INT, split STRING"


def run_study_from_archives(archives: DataFrame, output: OutputFolder) -> DataFrame:
    """Run or resume the study on zip exports, and return its one-row result."""
    _register_inputs(output, archive_checksums(archives))
    return _study_loaded(lambda: load_archives(archives, output), output)


def run_study_from_text_files(input_dir: str, output: OutputFolder) -> DataFrame:
    """Run or resume the study on a directory's ``ratings.dat`` and ``movies.dat``, and count the rejected lines."""
    _register_inputs(output, *read_text_file_contents(output.spark, input_dir))
    result = _study_loaded(lambda: load_text_files(input_dir, output), output)
    return result.select(
        output.table(REJECTED_RATING_LINES)
        .read()
        .agg(F.count("*"))
        .scalar()
        .alias("n_rejected"),
        "*",
    )


def run_study_from_ratings(
    ratings: DataFrame, movies: DataFrame, output: OutputFolder
) -> DataFrame:
    """Run or resume the study on tables of raw ratings and movies, and return its one-row result."""
    _register_inputs(output, ratings, movies)
    return _study(
        lambda: split_for_modelling(ratings, movies, make_quarantine_writer(output)),
        output,
    )


def split_for_modelling(
    ratings: DataFrame, movies: DataFrame, set_aside: SetAside = None
) -> DataFrame:
    """Add model keys and label ratings as train, test or validation. Invalid ratings require ``set_aside``."""
    keyed_ratings = with_model_keys(
        ratings.select(*RATING_COLUMNS), build_model_catalogue(movies)
    )
    return split_three_ways(keyed_ratings, set_aside=set_aside)


def make_quarantine_writer(output: OutputFolder) -> SetAside:
    """Return a callback that quarantines the invalid ratings from a split, with their rejection reasons."""
    return lambda df: output.publish(
        INVALID_RATINGS, invalid_ratings(df.select(*RATING_COLUMNS))
    )


def validation_predictions(model: EffectsModel, splits: DataFrame) -> DataFrame:
    validation = select_split(splits, "validation")
    return model.predict(validation).select(*validation.columns, "prediction")


def _register_inputs(output: OutputFolder, *inputs: DataFrame) -> None:
    """Record or verify the input digest, so a rerun on different input cannot return a stale score."""
    digest = input_digest(*inputs)
    digest_path = output.path(INPUTS)
    if not path_exists(output.spark, digest_path):
        write_text(output.spark, digest_path, digest)
    elif read_text(output.spark, digest_path) != digest:
        raise InputMismatchError(output.root)


def _study_loaded(
    load_ratings: Callable[[], DataFrame], output: OutputFolder
) -> DataFrame:
    def build_splits() -> DataFrame:
        ratings_table = output.table(ENRICHED_RATINGS)
        ratings = ratings_table.read() if ratings_table.exists() else load_ratings()
        return split_for_modelling(ratings, output.table(MOVIES).read())

    return _study(build_splits, output)


def _study(build_splits: Callable[[], DataFrame], output: OutputFolder) -> DataFrame:
    splits_table = output.table(SPLITS, SPLITS_SCHEMA)
    if not splits_table.exists():
        store_and_clean_up(build_splits, lambda df: splits_table.replace(df, ["split"]))
    splits = splits_table.read()
    fitter = EffectsFitter(select_split(splits, "train"))
    curves = output.table(CURVES).read_or_build(
        lambda: error_curves(fitter, select_split(splits, "test"))
    )

    def load_or_fit_final_model() -> EffectsModel:
        penalties = chosen_penalties(
            output.table(PENALTIES).read_or_build(lambda: best_penalties(curves))
        )
        return EffectsModel.load_or_fit(
            output.table(MODEL), lambda: fitter.fit_one(penalties)
        )

    model, _ = run_concurrently(
        output.spark,
        load_or_fit_final_model,
        lambda: output.table(LEADERBOARD).read_or_build(lambda: leaderboard(curves)),
    )

    def compute_final_score() -> DataFrame:
        predictions = output.table(PREDICTIONS).read_or_build(
            lambda: validation_predictions(model, splits)
        )
        score = compute_validation_score(predictions, model.penalties)
        return score.select(
            F.lit(model.n_ratings).cast("bigint").alias("n_train"),
            curves.agg(F.max("n_test")).scalar().alias("n_test"),
            "n_validation",
            F.lit(model.mean).alias("train_mean"),
            *score.drop("n_validation").columns,
        )

    return output.table(SCORE).read_or_build(compute_final_score)
