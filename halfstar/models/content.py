"""Content-based rating models that use a movie's genres and release year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.scoring import regularized_effect
from halfstar.functions.text import distinct_tags
from halfstar.functions.validity import HIGHEST_RATING, LOWEST_RATING
from halfstar.models.effects import GENRES, STANDARD_PENALTIES, USER
from halfstar.models.least_squares import conjugate_gradients
from halfstar.operators.joins import Lookup, RepeatedJoin, attach
from halfstar.operators.summaries import add_up, rating_totals
from halfstar.runtime import run_concurrently, materialize_with_metrics, small_frame

# Up to this many features, the normal equations (at most 2 MB) are solved directly.
MAX_DIRECT_FEATURES = 512
# Maximum error allowed in each coefficient when using the iterative solver.
COEFFICIENT_ERROR = 1e-6

_MIN_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1000

# Number of ratings at which a movie's mean rating gets a sample weight of 0.5.
_HALF_WEIGHT_RATINGS = 5
_ERA_YEARS = (5, 20)
_YEAR_RANGE = (1880, 2120)


@dataclass(frozen=True)
class RidgeFit:
    """A fitted ridge regression: an intercept and a table of ``(feature, weight, coefficient)``."""

    intercept: float | None
    coefficients: Lookup


def fit_ridge(
    examples: DataFrame, penalty: float, max_direct: int = MAX_DIRECT_FEATURES
) -> RidgeFit:
    """Fit a ridge regression on binary features, with an unpenalized intercept and no feature scaling.

    ``examples`` has the columns ``features`` (an array of distinct names), ``weight`` and ``total`` (the weighted sum
    of the labels). Small feature sets are solved directly, and larger ones with the conjugate gradient method.
    """
    aggregated = examples.groupBy(F.sort_array("features").alias("features")).agg(
        F.sum("weight").cast("double").alias("weight"), F.sum("total").alias("total")
    )
    feature_sets, metrics = materialize_with_metrics(
        aggregated.withColumn("set_id", F.monotonically_increasing_id()),
        weight=F.sum("weight"),
        total=F.sum("total"),
    )
    total_weight = metrics["weight"]
    mean = metrics["total"] / total_weight if total_weight else None
    exploded = feature_sets.select(
        "set_id", "weight", "total", F.explode("features").alias("feature")
    )
    features = Lookup.of(
        exploded.groupBy("feature").agg(
            F.sum("weight").alias("weight"),
            (F.sum("total") - F.sum("weight") * mean).alias("target"),
        ),
        "feature",
    )
    if not features.n_rows:
        return RidgeFit(
            mean, features.select("weight", F.lit(0.0).alias("coefficient"))
        )
    if features.n_rows <= max_direct and features.fits_broadcast:
        solution = _solve_directly(feature_sets, features, penalty, total_weight)
    else:
        solution = _solve_iteratively(feature_sets, features, penalty, total_weight)
    coefficients, fit_metrics = Lookup.with_totals(
        solution, ["feature"], total=F.expr("sum(weight * coefficient)")
    )
    return RidgeFit(mean - fit_metrics["total"] / total_weight, coefficients)


def fit_tag_model(
    ratings: DataFrame, catalogue: Lookup, penalty: float = STANDARD_PENALTIES[GENRES]
) -> DataFrame:
    """Estimate each tag's contribution to a rating, controlling for the movie's other tags."""
    genre_totals = add_up(
        attach(rating_totals(ratings, "movie_id"), catalogue), "genres"
    )
    fit = fit_ridge(
        genre_totals.select(
            distinct_tags(F.col("genres")).alias("features"),
            F.col("n_ratings").alias("weight"),
            F.col("rating_sum").alias("total"),
        ),
        penalty,
    )
    return fit.coefficients.rows.selectExpr(
        "feature AS tag", "bigint(weight) AS n_ratings", "coefficient"
    ).withColumn("intercept", F.lit(fit.intercept).cast("double"))


def compute_user_tag_effects(
    predictions: DataFrame,
    penalty: float = STANDARD_PENALTIES[USER],
    by: Sequence[str] = (USER.key,),
) -> DataFrame:
    """Compute each user's preference for each tag as the regularized mean residual of the additive model.

    No shuffle is needed if ``by`` also includes the user's bucket column.
    """
    residuals = predictions.selectExpr(
        *by, "genres", "rating - fallback_prediction AS residual"
    )
    return (
        residuals.withColumn("tag", F.explode(distinct_tags(F.col("genres"))))
        .groupBy(*by, "tag")
        .agg(
            F.count("*").alias("n_ratings"),
            regularized_effect(F.sum("residual"), F.count("*"), penalty).alias(
                "effect"
            ),
        )
    )


def predict_movie_means(
    ratings: DataFrame, catalogue: Lookup, n_folds: int = 5, penalty: float = 10.0
) -> DataFrame:
    """Compute an out-of-fold prediction of each catalogue movie's mean rating from its tags and era.

    ``baseline`` is the unweighted average of the other folds' movie means, which the prediction should outperform.
    """
    fold = F.col("fold")
    n_ratings = F.col("n_ratings")
    mean_rating = F.col("mean_rating")
    movie_features = catalogue.rows.join(
        rating_totals(ratings, "movie_id"), "movie_id", "left"
    ).select(
        "movie_id",
        F.pmod("movie_id", F.lit(n_folds)).cast("int").alias("fold"),
        F.coalesce(n_ratings, F.lit(0)).alias("n_ratings"),
        (F.col("rating_sum") / n_ratings).alias("mean_rating"),
        _content_features().alias("features"),
    )
    movies, metrics = materialize_with_metrics(
        movie_features,
        baselines=F.array(
            *(F.avg(F.when(fold != fold_id, mean_rating)) for fold_id in range(n_folds))
        ),
    )
    weight = n_ratings / (n_ratings + _HALF_WEIGHT_RATINGS)
    examples = movies.where(n_ratings > 0).withColumns(
        {"weight": weight, "total": weight * mean_rating}
    )
    fits = run_concurrently(
        ratings.sparkSession,
        *(
            partial(fit_ridge, examples.where(fold != fold_id), penalty)
            for fold_id in range(n_folds)
        ),
    )

    fold_coefficients = (
        fit.coefficients.rows.withColumn("fold", F.lit(fold_id))
        for fold_id, fit in enumerate(fits)
    )
    coefficients = Lookup.of(
        reduce(DataFrame.union, fold_coefficients), "fold", "feature"
    )
    # Decimal sums are exact in any order, so identical features give bit-identical predictions.
    contribution = F.coalesce(
        F.sum(F.col("coefficient").cast("decimal(15, 12)")).cast("double"), F.lit(0.0)
    )
    estimate = _value_for_fold([fit.intercept for fit in fits]) + contribution
    clipped = F.when(estimate < LOWEST_RATING, LOWEST_RATING).when(
        estimate > HIGHEST_RATING, HIGHEST_RATING
    )
    return (
        attach(
            movies.withColumn("feature", F.explode("features")).drop("features"),
            coefficients,
        )
        .groupBy("movie_id", "fold", "n_ratings", "mean_rating")
        .agg(
            _value_for_fold(metrics["baselines"]).alias("baseline"),
            clipped.otherwise(estimate).alias("prediction"),
        )
    )


def _content_features() -> Column:
    """Build features from a movie's tags and two release-year bins. Tags never contain '|', so names cannot collide."""
    year = F.when(F.col("release_year").between(*_YEAR_RANGE), F.col("release_year"))
    eras = [
        F.concat_ws("|", F.lit("era"), F.lit(bin_width), F.floor(year / bin_width))
        for bin_width in _ERA_YEARS
    ]
    return F.concat(distinct_tags(F.coalesce("genres", F.lit(""))), F.array(*eras))


def _value_for_fold(values: list[float | None]) -> Column:
    return F.get(
        F.array(*(F.lit(value).cast("double") for value in values)), F.col("fold")
    )


def _solve_directly(
    feature_sets: DataFrame, features: Lookup, penalty: float, total_weight: float
) -> DataFrame:
    """Sum co-occurrence weights in Spark and solve on the driver. The caller must bound the number of features."""
    names, weights, targets = zip(*sorted(features.rows.collect()))
    feature_index = {name: position for position, name in enumerate(names)}
    cooccurrences = (
        feature_sets.withColumn("feature", F.explode("features"))
        .withColumn("other", F.explode("features"))
        .groupBy("feature", "other")
        .agg(F.sum("weight"))
    )
    normal_matrix = (
        penalty * np.eye(len(names)) - np.outer(weights, weights) / total_weight
    )
    for feature, other, weight in cooccurrences.collect():
        normal_matrix[feature_index[feature], feature_index[other]] += weight
    solution = zip(names, weights, np.linalg.solve(normal_matrix, targets).tolist())
    return small_frame(
        feature_sets.sparkSession,
        solution,
        "feature STRING, weight DOUBLE, coefficient DOUBLE",
    ).coalesce(1)


def _solve_iteratively(
    feature_sets: DataFrame, features: Lookup, penalty: float, total_weight: float
) -> DataFrame:
    """Solve the normal equations with matrix-free conjugate gradients, so feature pairs are never materialized.

    The intercept is an extra unknown with a null key, so that each iteration is a single query.
    """
    with_intercept = F.array_append(F.coalesce("features", F.array()), F.lit(None))
    off_diagonal = F.col("weight") * (
        F.sum("value").over(Window.partitionBy("set_id")) - F.col("value")
    )
    equations = features.rows.select(
        "feature", (F.col("weight") + penalty).alias("diagonal"), "target"
    )
    intercept = small_frame(
        feature_sets.sparkSession,
        [(None, total_weight, 0.0)],
        equations.schema.toNullable(),
    )
    # In directions constrained only by the penalty, the solver's residual is amplified by weight / penalty.
    max_weight = features.rows.agg(F.max("weight")).first()[0]
    tolerance = max(
        COEFFICIENT_ERROR * penalty / (max_weight + penalty), _MIN_TOLERANCE
    )

    with RepeatedJoin(
        feature_sets.select(
            "set_id", "weight", F.explode(with_intercept).alias("feature")
        )
    ) as feature_join:

        def multiply_off_diagonal(vector: Lookup) -> DataFrame:
            return feature_join.matching(vector).select(
                "feature", off_diagonal.alias("value")
            )

        solution = conjugate_gradients(
            equations.union(intercept),
            "feature",
            multiply_off_diagonal,
            tolerance,
            _MAX_ITERATIONS,
        )
    return attach(features.rows, solution).selectExpr(
        "feature", "weight", "value AS coefficient"
    )
