"""Penalised least squares with any number of unknowns, and the joint fit of movie and user effects."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.scoring import regularized_effect
from halfstar.models.effects import MOVIE, STANDARD_PENALTIES, USER, Term
from halfstar.operators.buckets import BYTES_PER_TOTAL, Aggregation, create_layout
from halfstar.operators.grouping import union_frames
from halfstar.operators.joins import Lookup
from halfstar.operators.summaries import rating_totals
from halfstar.runtime import (
    IterationMaterializer,
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)


class NotConvergedError(RuntimeError):
    """An iterative fit ran out of steps before it reached the required accuracy."""


def conjugate_gradients(
    equations: DataFrame,
    key: str,
    coupling: Callable[[Lookup], DataFrame],
    tolerance: float,
    max_steps: int,
) -> Lookup:
    """Solve the positive definite system ``(D + C) x = b``, with one unknown per row of a distributed table.

    ``equations`` has ``key``, the ``diagonal`` D and the ``target`` b. ``coupling`` multiplies a ``(key, value)``
    vector by C. D also serves as preconditioner. The result is ``(key, value)``, and no unknown is further than
    ``tolerance`` from what its own equation asks for.
    """
    diagonal, value, residual, direction, image = map(
        F.col, ("diagonal", "value", "residual", "direction", "image")
    )
    gap = F.coalesce(F.max(F.abs(residual) / diagonal), F.lit(0.0))
    start = equations.selectExpr(
        key,
        "diagonal",
        "0D AS value",
        "target AS residual",
        "target / diagonal AS direction",
    )
    state, measured = Lookup.with_totals(start, [key], gap=gap)
    worst = measured["gap"]
    steps = 0
    states = IterationMaterializer()
    while not worst <= tolerance:
        if steps == max_steps:
            raise NotConvergedError(
                f"After {steps} steps an unknown is still off by {worst:.3g}, not {tolerance:g}"
            )
        coupled = coupling(state.select(direction.alias("value"))).select(
            key, value.alias("image")
        )
        multiplied = (
            union_frames(state.rows.withColumn("image", diagonal * direction), coupled)
            .groupBy(key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("diagonal", "value", "residual", "direction", "image")
                )
            )
        )
        stored, dot = Lookup.with_totals(
            multiplied,
            [key],
            states.store,
            weight=F.sum(diagonal),
            curvature=F.sum(direction * image),
            residuals=F.sum(residual * residual / diagonal),
            mixed=F.sum(residual * image / diagonal),
            images=F.sum(image * image / diagonal),
        )
        step = dot["residuals"] / dot["curvature"]
        momentum = max(
            1 + step * (step * dot["images"] - 2 * dot["mixed"]) / dot["residuals"], 0.0
        )
        state = stored.select(
            diagonal,
            (value + step * direction).alias("value"),
            (residual - step * image).alias("residual"),
            ((residual - step * image) / diagonal + momentum * direction).alias(
                "direction"
            ),
        )
        # The weighted average gap comes free, and the largest is only worth finding once that is small enough.
        average = math.sqrt(momentum * dot["residuals"] / dot["weight"])
        worst = average if average > tolerance else state.rows.agg(gap).first()[0]
        steps += 1
    return state.select("value")


def fit_joint_effects(
    ratings: DataFrame,
    movie_penalty: float = STANDARD_PENALTIES[MOVIE],
    user_penalty: float = STANDARD_PENALTIES[USER],
    tolerance: float = 9e-5,
    max_steps: int = 200,
) -> DataFrame:
    """The movie and user effects that together minimise the penalised squared error.

    Given the movie effects, the best user effects follow exactly, so only the movies are solved for. Conjugate
    gradients need far fewer passes than alternating between the two sides, above all when some pair has many
    ratings. Returns ``(term, level_id, n_ratings, global_mean, effect)``.
    """
    n, value = F.col("n_ratings"), F.col("value")
    movies, overall = materialize_with_metrics(
        rating_totals(ratings, "movie_id"),
        mean=F.try_divide(F.sum("rating_sum"), F.sum(n)),
        n_ratings=F.sum(n),
    )
    mean = F.lit(overall["mean"]).cast("double")
    centred = F.col("rating") - mean

    def user_effects(residual: Column) -> Aggregation:
        effect = regularized_effect(F.sum(residual), F.count("*"), user_penalty)
        return lambda rows, by: rows.groupBy(*by).agg(
            F.count("*").alias("n_ratings"), effect.alias("value")
        )

    def absorbed_by_users(rows: DataFrame, residual: Column) -> DataFrame:
        """What each rating's residual loses once the users have taken their best effects from ``residual``."""
        users = by_user.resident(
            rows, user_effects(residual), BYTES_PER_TOTAL, store=False
        )
        with by_user.labelled(users, once=True) as absorbed:
            return absorbed.select("movie_id", (-value).alias("value"))

    def coupling(movie_effects: Lookup) -> DataFrame:
        with by_user.labelled(movie_effects, once=True) as rows:
            return absorbed_by_users(rows, value)

    by_user = create_layout(
        ratings.select("user_id", "movie_id", "rating"),
        "user_id",
        overall["n_ratings"] or 0,
    )
    # The solver's actions run within this block, so that none of them shuffles the ratings.
    with eager_shuffle_cleanup(ratings.sparkSession), by_user.labelled() as all_rows:
        own_sum = F.col("rating_sum") - n * mean
        own_part = movies.select(
            "movie_id", own_sum.alias("value"), (n + movie_penalty).alias("diagonal")
        )
        equations = (
            union_frames(own_part, absorbed_by_users(all_rows, centred))
            .groupBy("movie_id")
            .agg(F.sum("diagonal").alias("diagonal"), F.sum(value).alias("target"))
        )
        solution = conjugate_gradients(
            equations, "movie_id", coupling, tolerance, max_steps
        )
        with by_user.labelled(solution, once=True) as solved:
            of_users = materialize(
                by_user.totals(solved, user_effects(centred - value))
            )

    def labelled(term: Term, effects: DataFrame) -> DataFrame:
        columns = F.lit(term.name), term.key, n, mean, value
        return effects.select(*columns).toDF(
            "term", "level_id", "n_ratings", "global_mean", "effect"
        )

    return labelled(MOVIE, movies.join(solution.rows, "movie_id")).union(
        labelled(USER, of_users)
    )
