"""Data quality checks for the raw ratings and their train, test and validation splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import rating_year
from halfstar.functions.text import release_year
from halfstar.functions.validity import is_valid_rating, rating_violations
from halfstar.operators.grouping import aggregate_grouping_sets, union_frames
from halfstar.schemas import RATING_COLUMNS


def invalid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the first violated rule as ``reason``."""
    reason = F.coalesce(
        *(F.when(violation, name) for name, violation in rating_violations().items())
    )
    return df.where(~is_valid_rating()).withColumn("reason", reason)


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows violating each validation rule and the valid but suspect rows, as ``(issue, n_rows, n_total)``.

    Suspect rows reference a movie missing from the catalogue, are exact duplicates, repeat a user-movie pair, or
    predate the movie's release year.
    """
    valid_df = ratings.where(is_valid_rating())
    violations = rating_violations()
    violation_counts_df = ratings.agg(
        F.count("*").alias("n_total"),
        *(F.count_if(violations[name]).alias(name) for name in violations),
    )
    duplicate_counts_df = (
        valid_df.groupBy(*RATING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("user_id", "movie_id")
        .agg(
            F.expr("sum(copies - 1) AS repeated_row"),
            F.expr("count(*) - 1 AS repeated_pair"),
        )
        .drop("user_id", "movie_id")
    )
    release_years_df = movies.select(
        "movie_id",
        F.lit(True).alias("listed"),
        release_year(F.col("title")).alias("released"),
    )
    catalogue_issues_df = (
        valid_df.groupBy("movie_id", rating_year(F.col("ts")).alias("rated"))
        .agg(F.count("*").alias("n"))
        .join(release_years_df, "movie_id", "left")
        .selectExpr(
            "IF(listed, 0, n) AS unlisted_movie",
            "IF(rated < released, n, 0) AS before_release",
        )
    )
    issues_df = union_frames(
        violation_counts_df, duplicate_counts_df, catalogue_issues_df
    )
    issue_columns = [name for name in issues_df.columns if name != "n_total"]
    totals_df = issues_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in issues_df.columns)
    )
    return totals_df.unpivot("n_total", issue_columns, "issue", "n_rows").select(
        "issue", "n_rows", "n_total"
    )


def describe_splits(splits_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Profile each ``split``: row count, distinct users and movies, missing titles and genres, and rating quartiles."""
    rating_counts_df = splits_df.groupBy("split", "rating").agg(
        F.count("*").alias("n"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    user_counts_df = splits_df.groupBy("split").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    movie_stats_df = (
        splits_df.groupBy("split", "movie_id")
        .agg(F.count("*").alias("n"))
        .join(movies, "movie_id", "left")
        .groupBy("split")
        .agg(
            F.count("*").alias("n_movies"),
            F.expr("sum(IF(title IS NULL, n, 0)) AS no_title"),
            F.expr("sum(IF(genres IS NULL, n, 0)) AS no_genres"),
        )
    )
    # With one row per rating value, the exact weighted percentile buffers at most ten values.
    agg_exprs = [
        "sum(n) AS n_rows",
        "max(n_users) AS n_users",
        "max(n_movies) AS n_movies",
        "sum(no_title) AS n_missing_title",
        "sum(no_genres) AS n_missing_genres",
        "min(rating) AS min_rating",
        "percentile(rating, 0.25, n) AS q1_rating",
        "percentile(rating, 0.5, n) AS median_rating",
        "sum(rating * n) / sum(n) AS mean_rating",
        "percentile(rating, 0.75, n) AS q3_rating",
        "max(rating) AS max_rating",
        "min(min_ts) AS min_ts",
        "max(max_ts) AS max_ts",
    ]
    return (
        union_frames(rating_counts_df, user_counts_df, movie_stats_df)
        .groupBy("split")
        .agg(*map(F.expr, agg_exprs))
    )


def audit_leakage(
    splits_df: DataFrame,
    keys: Mapping[str, str],
    splits: Sequence[str] = ("train", "test", "validation"),
) -> DataFrame:
    """Report each split's row share, mean rating, rows with a key unseen in train, and user-movie overlap with train.

    ``keys`` maps a name to each column to check. Counting rows per key value and split yields all of these metrics
    from one aggregation, without a join.
    """
    grouping_sets = {name: [key] for name, key in keys.items()} | {
        "pair": ["user_id", "movie_id"],
        "star": ["rating"],
    }
    value_counts_df = aggregate_grouping_sets(
        splits_df,
        grouping_sets,
        *(F.expr(f"count_if(split = '{s}') AS n_{s}") for s in splits),
    )
    count_structs_sql = ", ".join(
        f"struct('{split}' AS split, n_{split} AS n)" for split in splits
    )
    n_rows_sql = "sum(IF(grouped_by = 'star', n, 0))"
    n_total_sql = f"sum(IF(grouped_by = 'star', {' + '.join(f'n_{split}' for split in splits)}, 0))"
    agg_exprs = [
        f"{n_rows_sql} AS n_rows",
        f"{n_rows_sql} / {n_total_sql} AS share",
        f"try_divide(sum(rating * n), {n_rows_sql}) AS mean_rating",
        *(
            f"sum(IF(grouped_by = '{name}' AND n_train = 0, n, 0)) AS n_unseen_{name}"
            for name in keys
        ),
        "sum(IF(grouped_by = 'pair' AND n_train > 0, n, 0)) AS n_pair_in_train",
    ]
    split_counts_df = value_counts_df.selectExpr(
        "*", f"inline(array({count_structs_sql}))"
    )
    return (
        split_counts_df.groupBy("split")
        .agg(*map(F.expr, agg_exprs))
        .where("n_rows > 0")
    )
