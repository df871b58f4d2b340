"""Diagnostics of a model's fit on its training ratings. These passes reuse the fitter's data layout."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import scored_rmse
from halfstar.models.effects import EffectsModel, Term
from halfstar.models.fitting import EffectsFitter
from halfstar.runtime import materialize, small_frame

MIN_VARIANCE = 1e-12

_COVARIANCE_SCHEMA = "term_a STRING, term_b STRING, n_ratings BIGINT, covariance DOUBLE, correlation DOUBLE, variance_share DOUBLE"


def compute_term_covariances(fitter: EffectsFitter, model: EffectsModel) -> DataFrame:
    """Compute the covariance and correlation over the ratings for each ordered pair of terms, including the residual.

    ``variance_share`` sums to 1 over all pairs, and is null if all ratings are equal. The correlation is null if either
    term has near-zero variance. The result is empty if there are no ratings.
    """
    terms = {term.name: F.col(term.effect) for term in model.terms} | {
        "residual": F.expr("rating - prediction")
    }
    pairs = list(combinations_with_replacement(terms, 2))
    variance = F.when(F.min("rating") < F.max("rating"), F.var_pop("rating"))
    with fitter.predicted(model) as predictions:
        variance, *pair_covariances = predictions.agg(
            variance, *(F.covar_pop(terms[a], terms[b]) for a, b in pairs)
        ).first()
    covariances = {
        key: value
        for pair, value in zip(pairs, pair_covariances)
        for key in (pair, pair[::-1])
    }

    def build_row(a: str, b: str) -> tuple:
        term_variances = covariances[a, a], covariances[b, b]
        correlation = (
            covariances[a, b] / math.sqrt(math.prod(term_variances))
            if min(term_variances) >= MIN_VARIANCE
            else None
        )
        return (
            a,
            b,
            model.n_ratings,
            covariances[a, b],
            correlation,
            variance and covariances[a, b] / variance,
        )

    rows = (
        [build_row(a, b) for a, b in product(terms, repeat=2)]
        if model.n_ratings
        else []
    )
    return small_frame(model.spark, rows, _COVARIANCE_SCHEMA)


def evaluate_fit_by_level(
    fitter: EffectsFitter, model: EffectsModel, term: Term
) -> DataFrame:
    """Return the effect, mean residual (shrinkage bias) and RMSE with and without the effect for each level of a term."""
    prediction = F.col("prediction")
    with fitter.predicted(model) as predictions:
        return materialize(
            predictions.groupBy(term.key).agg(
                F.count("*").alias("n_ratings"),
                F.max(term.effect).alias("effect"),
                F.avg(F.col("rating") - prediction).alias("mean_residual"),
                scored_rmse(prediction).alias("rmse"),
                scored_rmse(prediction - F.col(term.effect)).alias(
                    "rmse_without_effect"
                ),
            )
        )
