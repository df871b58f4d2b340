"""Helpers shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import STANDARD_PENALTIES, EffectsModel
from halfstar.models.fitting import EffectsFitter, fit_effects, create_fitter
from halfstar.operators.features import build_model_catalogue
from halfstar.operators.joins import Lookup
from halfstar.sources.inputs import read_input, read_valid
from halfstar.workflows.study import split_for_modelling

PREVIEW_ROWS = 10
PREVIEW_ORDER = ("user_id", "movie_id", "ts", "rating")


def read_catalogue(spark: SparkSession, data_dir: str) -> Lookup:
    return build_model_catalogue(read_input(spark, data_dir, "movies"))


def split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings with their model keys, labelled train, test or validation."""
    return split_for_modelling(
        read_valid(spark, data_dir, all_cores=True),
        read_input(spark, data_dir, "movies"),
    )


def read_history(
    spark: SparkSession, data_dir: str, catalogue: Lookup
) -> EffectsFitter:
    """Load the valid ratings into a fitter that can be reused for later passes over them."""
    return create_fitter(read_valid(spark, data_dir), catalogue=catalogue)


def fit_standard_model(
    spark: SparkSession,
    data_dir: str,
    catalogue: Lookup,
    fitter: EffectsFitter | None = None,
) -> EffectsModel:
    """Fit the four-effect model on all valid ratings with the standard penalties, reusing ``fitter`` if given."""
    return fit_effects(
        fitter or read_valid(spark, data_dir), STANDARD_PENALTIES, catalogue
    )
