"""Model evaluation metrics. ``predictions_df`` is always the output of ``EffectsModel.predict``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date
from halfstar.functions.hashing import poisson_draw
from halfstar.functions.scoring import score_sort_key, rmse, scored_rmse, squared_error
from halfstar.models.effects import (
    STANDARD_PENALTIES,
    TARGET_RMSE,
    TERMS,
    Term,
    fallback_prediction,
    select_model_columns,
    n_unseen,
    prediction,
)
from halfstar.models.fitting import EffectsFitter, Variant
from halfstar.operators.joins import Lookup
from halfstar.operators.ranking import get_top_rows, top_rows_per_group
from halfstar.runtime import materialize, small_frame


def compute_validation_score(
    predictions_df: DataFrame,
    penalties: Mapping[Term, float],
    target_rmse: float = TARGET_RMSE,
) -> DataFrame:
    """Return one row with the model's penalties, its RMSE and whether the RMSE meets the target.

    ``rmse`` is null if any prediction is null; ``scored_rmse`` ignores rows with a null prediction.
    """
    prediction_col = F.col("prediction")
    return predictions_df.agg(
        *(
            F.lit(float(penalty)).alias(f"{term.name}_penalty")
            for term, penalty in penalties.items()
        ),
        F.count("*").alias("n_validation"),
        F.count_if(prediction_col.isNull()).alias("n_missing"),
        rmse(prediction_col).alias("rmse"),
        scored_rmse(prediction_col).alias("scored_rmse"),
    ).withColumn("meets_target", F.col("rmse") < target_rmse)


def compute_errors_by_depth(
    predictions_df: DataFrame, terms: Sequence[Term] = TERMS
) -> DataFrame:
    """Compute RMSE and null prediction counts for the global mean (depth 0) and after adding each effect."""

    def build_metrics_struct(depth: int) -> Column:
        strict_prediction = prediction(terms[:depth])
        return F.struct(
            F.lit(depth).alias("depth"),
            F.count("*").alias("n_rows"),
            F.count_if(strict_prediction.isNull()).alias("n_missing"),
            rmse(strict_prediction).alias("rmse"),
            scored_rmse(strict_prediction).alias("scored_rmse"),
            scored_rmse(fallback_prediction(terms[:depth])).alias("fallback_rmse"),
        )

    return predictions_df.agg(
        F.array(*map(build_metrics_struct, range(len(terms) + 1))).alias("errors")
    ).select(F.inline("errors"))


def compute_shrinkage_gain_by_support(
    fitter: EffectsFitter,
    holdout_df: DataFrame,
    dimensions: Sequence[Term],
    catalogue: Lookup | None = None,
    penalties: Mapping[Term, float] = STANDARD_PENALTIES,
) -> DataFrame:
    """Compare unregularized and regularized RMSE per dimension, binning support (training rows) by powers of ten."""
    terms = fitter.terms
    unregularized = Variant((0.0,) * len(terms))
    regularized = Variant(tuple(penalties[term] for term in terms))
    effects_df = fitter.fit([unregularized, regularized]).with_effects(
        holdout_df, catalogue
    )
    stack_args = ", ".join(f"'{term.name}', {term.support}" for term in dimensions)
    stacked_df = effects_df.selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS (dimension, support)"
    )
    min_support = F.expr(
        "IF(support > 0, bigint(pow(10, floor(log10(support + 0.5D)))), 0) AS min_support"
    )
    is_unregularized = F.col("variant") == 0
    prediction_col = fallback_prediction(terms)
    return stacked_df.groupBy("dimension", min_support).agg(
        F.count_if(is_unregularized).alias("n_rows"),
        scored_rmse(F.when(is_unregularized, prediction_col)).alias("plain_rmse"),
        scored_rmse(F.when(~is_unregularized, prediction_col)).alias(
            "regularized_rmse"
        ),
    )


def compute_calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per ``band``, the prediction rounded to the nearest half star."""
    prediction_col = F.col("fallback_prediction")
    return predictions_df.groupBy(
        (F.floor(2 * prediction_col + 0.5) / 2).alias("band")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(prediction_col).alias("mean_prediction"),
        F.avg("rating").alias("mean_rating"),
        scored_rmse(prediction_col).alias("rmse"),
    )


def get_largest_errors(predictions_df: DataFrame, n: int, id_column: str) -> DataFrame:
    """Return the ``n`` rows with the largest absolute error, with ``position``, ``prediction`` and ``residual``."""
    scored_df = predictions_df.select(
        id_column,
        "user_id",
        "movie_id",
        "rating",
        F.col("fallback_prediction").alias("prediction"),
    )
    residuals_df = scored_df.withColumn(
        "residual", F.col("rating") - F.col("prediction")
    )
    return get_top_rows(
        residuals_df, n, score_sort_key(F.abs("residual")).desc(), id_column
    )


def compute_user_ndcg(
    predictions_df: DataFrame, id_column: str, cutoff: int = 10
) -> DataFrame:
    """Compute the normalised discounted cumulative gain (NDCG) at ``cutoff`` for each user with at least two rows."""
    scored_df = materialize(
        predictions_df.select(
            "user_id",
            id_column,
            "rating",
            score_sort_key(F.col("fallback_prediction")).alias("score"),
        )
    )
    gain_sql = "rating / log2(position + 1)"
    predicted_ranking_df = top_rows_per_group(
        scored_df, ["user_id"], cutoff, F.desc("score"), id_column
    )
    ideal_ranking_df = top_rows_per_group(
        scored_df, ["user_id"], cutoff, F.desc("rating")
    )
    return (
        scored_df.selectExpr("user_id", "1 AS n_rows", "0D AS gain", "0D AS ideal_gain")
        .union(predicted_ranking_df.selectExpr("user_id", "0", gain_sql, "0D"))
        .union(ideal_ranking_df.selectExpr("user_id", "0", "0D", gain_sql))
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("least(sum(gain) / sum(ideal_gain), 1D) AS ndcg"),
        )
        .where("n_rows >= 2")
    )


def compute_bootstrap_interval(
    predictions_df: DataFrame,
    id_column: str,
    n_resamples: int = 200,
    seed: int = 1,
    target_rmse: float = TARGET_RMSE,
) -> DataFrame:
    """Return the RMSE, its 95% bootstrap confidence interval and whether the upper bound is below the target.

    Uses the Poisson bootstrap (Chamandy et al., 2012): Poisson(1) row weights are the distributed form of sampling
    with replacement. Each task emits only two partial sums per resample, so resamples are never materialized.
    """
    errors_df = predictions_df.select(
        F.xxhash64(F.lit(seed), id_column).alias("row"),
        squared_error(F.col("fallback_prediction")).alias("squared_error"),
    )
    # Resample 0 gives every row a weight of 1, which yields the exact RMSE.
    resample_errors_df = (
        errors_df.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
        )
        .withColumn(
            "times",
            F.when(F.col("resample") == 0, 1).otherwise(
                poisson_draw("row", "resample")
            ),
        )
        .groupBy("resample")
        .agg(
            F.sum("times").alias("n"),
            F.expr("sqrt(try_divide(sum(times * squared_error), sum(times))) AS error"),
        )
    )
    return resample_errors_df.selectExpr(
        "coalesce(max(n) FILTER (WHERE resample = 0), 0) AS n_rows",
        "max(error) FILTER (WHERE resample = 0) AS rmse",
        "percentile(error, 0.025) FILTER (WHERE resample > 0) AS lo",
        "percentile(error, 0.975) FILTER (WHERE resample > 0) AS hi",
    ).withColumn("clearly_below_target", F.col("hi") < target_rmse)


def backtest_by_year(
    ratings: DataFrame,
    catalogue: Lookup | None = None,
    penalties: Mapping[Term, float] = STANDARD_PENALTIES,
) -> DataFrame:
    """Compute the RMSE for each UTC year after the first, using a model trained only on earlier years.

    The models for all years are fitted together. Valid timestamps span at most 137 years, which bounds the grid.
    """
    terms = tuple(penalties)
    with_year_df = ratings.withColumn("test_year", F.year(utc_date(F.col("ts"))))
    test_years = sorted(
        year for (year,) in with_year_df.select("test_year").distinct().collect()
    )[1:]
    if not test_years:
        schema = "test_year INT, n_train BIGINT, n_test BIGINT, n_unseen BIGINT, baseline_rmse DOUBLE, rmse DOUBLE"
        return small_frame(ratings.sparkSession, [], schema)
    fitter = EffectsFitter(
        select_model_columns(with_year_df, terms, "test_year"), terms, catalogue
    )
    models = fitter.fit(
        Variant(tuple(penalties.values()), f"test_year < {year}") for year in test_years
    )
    variant_index = (F.array_position(F.lit(test_years), F.col("test_year")) - 1).cast(
        "int"
    )
    train_sizes = F.lit(
        [training_set.n_ratings for training_set in models.training_sets]
    ).cast("array<bigint>")
    with fitter.with_effects(
        models, f"test_year >= {test_years[0]}", variants=F.array(variant_index)
    ) as effects_df:
        return materialize(
            effects_df.groupBy("test_year").agg(
                F.get(train_sizes, F.max("variant")).alias("n_train"),
                F.count("*").alias("n_test"),
                F.count_if(n_unseen(terms) > 0).alias("n_unseen"),
                rmse(F.col("global_mean")).alias("baseline_rmse"),
                rmse(fallback_prediction(terms)).alias("rmse"),
            )
        )
