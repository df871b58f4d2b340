"""Retrain on new data and promote the new model only if it outperforms the deployed one.

Each table records a digest of its inputs. A rerun on the same input writes nothing, an interrupted run resumes
where it stopped, and new input rebuilds only the dependent tables: new feed events do not refit the deployed
model. Both fits share one shuffle of the ratings. The current model is written last, atomically.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import ERROR_DECIMALS, scored_rmse
from halfstar.functions.validity import is_valid_rating
from halfstar.models.effects import (
    STANDARD_PENALTIES,
    TERMS,
    EffectsModel,
    select_model_columns,
)
from halfstar.models.fitting import EffectsFitter, fit_effects
from halfstar.operators.features import build_model_catalogue
from halfstar.operators.joins import Lookup
from halfstar.runtime import materialize_with_metrics, small_frame
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.versions import compute_digest, fingerprints
from halfstar.workflows.maintenance import month_received, apply_movie_updates

DEPLOYED, RETRAINED = "deployed", "retrained"
COMPARISON = "model_comparison"
CURRENT_MODEL = "current_model"

_IN_HISTORY = "in_history"
_COMPARISON_SCHEMA = "model STRING, n_fit BIGINT, fit_mean DOUBLE, n_check BIGINT, n_unseen BIGINT, rmse DOUBLE, is_current BOOLEAN"


class NoRatingsError(ValueError):
    """Raised when there are no valid ratings to fit the deployed model on."""


def retrain_and_promote(
    ratings: DataFrame,
    movies: DataFrame,
    feed: DataFrame,
    updates: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Compare the history-only model with one also trained on the feed and the updated catalogue.

    The feed's latest month of receipt is held out for evaluation. Both models are saved under ``models``, and the one
    with the lower RMSE becomes ``current_model``. The deployed model is kept on a tie or if the holdout is empty.
    """
    history = ratings.where(is_valid_rating()).select(*RATING_COLUMNS)
    history_fingerprint, movies_fingerprint, *change_fingerprints = fingerprints(
        history, movies, feed, updates
    )
    digest = compute_digest(
        history_fingerprint, movies_fingerprint, *change_fingerprints
    )
    input_digests = {
        DEPLOYED: compute_digest(history_fingerprint, movies_fingerprint),
        RETRAINED: digest,
    }

    def load_or_fit_model(
        name: str, get_fitter: Callable[[], EffectsFitter]
    ) -> EffectsModel:
        table = output.table(f"models/{name}")
        if not table.holds(input_digests[name]):
            fit_effects(get_fitter(), STANDARD_PENALTIES).save(
                table, input_digests[name]
            )
        return EffectsModel.load(table)

    def compare_models() -> DataFrame:
        if history.isEmpty():
            raise NoRatingsError(
                "The history has no valid rating, so there is no deployed model to compare with"
            )
        train_events, holdout = _split_off_latest_month(feed)
        updated_catalogue = build_model_catalogue(apply_movie_updates(movies, updates))
        train = history.withColumn(_IN_HISTORY, F.lit(True)).union(
            train_events.withColumn(_IN_HISTORY, F.lit(False))
        )
        fitter = EffectsFitter(
            select_model_columns(train, TERMS, _IN_HISTORY), TERMS, updated_catalogue
        )
        # Fit on all rows first so the history-only fit can reuse the bucketed data.
        new_model = load_or_fit_model(RETRAINED, lambda: fitter)
        old_model = load_or_fit_model(
            DEPLOYED, lambda: fitter.subset(_IN_HISTORY, build_model_catalogue(movies))
        )
        old_metrics, new_metrics = (
            _score(model, holdout, updated_catalogue)
            for model in (old_model, new_model)
        )
        should_promote = old_metrics[-1] is not None and round(
            new_metrics[-1], ERROR_DECIMALS
        ) < round(old_metrics[-1], ERROR_DECIMALS)
        rows = [
            (DEPLOYED, *old_metrics, not should_promote),
            (RETRAINED, *new_metrics, should_promote),
        ]
        return small_frame(output.spark, rows, _COMPARISON_SCHEMA).coalesce(1)

    comparison = output.table(COMPARISON).read_or_build(
        compare_models, made_from=digest
    )
    best_model_name = comparison.where("is_current").first().model
    output.table(CURRENT_MODEL).read_or_build(
        output.table(f"models/{best_model_name}").read,
        ["term"],
        input_digests[best_model_name],
    )
    return comparison


def _split_off_latest_month(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    events = feed.where(is_valid_rating()).select(
        "event_id", *RATING_COLUMNS, month_received().alias("month")
    )
    events, metrics = materialize_with_metrics(events.distinct(), latest=F.max("month"))
    is_latest = F.col("month") == F.lit(metrics["latest"])
    return events.where(~is_latest).select(*RATING_COLUMNS), events.where(
        is_latest
    ).select(*RATING_COLUMNS)


def _score(model: EffectsModel, events: DataFrame, catalogue: Lookup) -> tuple:
    metric_exprs = (
        F.count("*"),
        F.count_if(F.col("n_unseen") > 0),
        scored_rmse(F.col("fallback_prediction")),
    )
    return (
        model.n_ratings,
        model.mean,
        *model.predict(events, catalogue).agg(*metric_exprs).first(),
    )
