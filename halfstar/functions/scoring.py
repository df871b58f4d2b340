"""Regularization, error metrics and stable score comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with partitioning, so scores are rounded before comparison.
ERROR_DECIMALS = 12
RANKING_DECIMALS = 9


def regularized_effect(
    residual_sum: Column, n_ratings: Column, penalty: float | Column
) -> Column:
    """Return the mean residual, shrunk towards zero as if there were ``penalty`` extra ratings with zero residual."""
    return F.when(n_ratings > 0, residual_sum / (n_ratings + penalty))


def squared_error(prediction: Column, label_col: str = "rating") -> Column:
    error = F.col(label_col) - prediction
    return error * error


def scored_rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Return an aggregate expression for the RMSE over rows with a non-null prediction."""
    return F.sqrt(F.avg(squared_error(prediction, label_col)))


def rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Return an aggregate expression for the RMSE that is null if any prediction is null.

    Spark's ``avg`` ignores nulls, so a score over a subset could otherwise be mistaken for the full dataset's score.
    """
    return F.when(
        F.count_if(prediction.isNull()) == 0, scored_rmse(prediction, label_col)
    )


def score_sort_key(score: Column, decimals: int = RANKING_DECIMALS) -> Column:
    """Return a sort key that treats scores as tied if they are equal when rounded to ``decimals`` places."""
    return F.rint(score * 10.0**decimals)
