"""Evaluate top-N recommendations against the movies that users later liked."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import MOVIE, USER, EffectsModel
from halfstar.operators.grouping import union_frames
from halfstar.operators.joins import Lookup, anti_join, attach, matching_rows
from halfstar.runtime import materialize, small_frame

MIN_LIKED_RATING = 4.0


def get_liked_candidates(
    model: EffectsModel, ratings: DataFrame, catalogue: Lookup, holdout_df: DataFrame
) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs liked in ``holdout_df`` and eligible for recommendation."""
    liked_df = (
        holdout_df.where(F.col("rating") >= MIN_LIKED_RATING)
        .select("user_id", "movie_id")
        .distinct()
    )
    matched_df = attach(
        liked_df,
        model.effects_of(USER),
        model.effects_of(MOVIE),
        catalogue,
        how="left_semi",
    )
    return anti_join(materialize(matched_df), ratings)


def compute_hit_rates(
    recommendations_by_method: Mapping[str, DataFrame], liked_df: DataFrame, max_k: int
) -> DataFrame:
    """Evaluate each method's ``(user_id, position, movie_id)`` recommendations at each cutoff ``k`` up to ``max_k``.

    Precision@k, recall@k and hit rate are averaged over the users with at least one liked movie.
    ``n_movies_shown`` measures catalogue coverage: the number of distinct movies recommended across all users.
    """
    spark = liked_df.sparkSession
    recommendations_df = materialize(
        union_frames(
            *(
                df.withColumn("method", F.lit(method))
                for method, df in recommendations_by_method.items()
            )
        )
    )
    liked_pairs = Lookup.of(liked_df, "user_id", "movie_id")
    user_like_counts = Lookup.of(
        liked_pairs.rows.groupBy("user_id").agg(F.count("*").alias("n_liked")),
        "user_id",
    )
    cutoffs = F.explode(F.sequence("position", F.lit(max_k)))

    hits_df = attach(
        materialize(matching_rows(recommendations_df, liked_pairs)), user_like_counts
    ).withColumn("k", cutoffs)
    user_hits_df = hits_df.groupBy("method", "k", "user_id", "n_liked").agg(
        F.count("*").alias("n_hits")
    )
    coverage_df = (
        recommendations_df.groupBy("method", "movie_id")
        .agg(F.min("position").alias("position"))
        .withColumn("k", cutoffs)
    )
    method_cutoffs_df = small_frame(
        spark,
        [(method, k + 1) for method in recommendations_by_method for k in range(max_k)],
        "method STRING, k INT",
    )

    n_users = F.lit(user_like_counts.n_rows).cast("bigint")
    n_hits = F.coalesce(F.sum("n_hits"), F.lit(0))
    return (
        union_frames(user_hits_df, coverage_df, method_cutoffs_df)
        .groupBy("method", "k")
        .agg(
            n_users.alias("n_users"),
            n_hits.alias("n_hits"),
            F.try_divide(n_hits / F.col("k"), n_users).alias("mean_precision"),
            F.try_divide(F.expr("coalesce(sum(n_hits / n_liked), 0)"), n_users).alias(
                "mean_recall"
            ),
            F.try_divide(F.count("n_hits"), n_users).alias("hit_rate"),
            F.count("movie_id").alias("n_movies_shown"),
        )
    )
