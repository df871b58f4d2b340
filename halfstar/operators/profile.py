"""Data profiling: table shape, missing value counts and exact summary statistics per column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from halfstar.functions.validity import is_missing
from halfstar.operators.grouping import aggregate_grouping_sets
from halfstar.operators.selection import Span, exact_quantiles
from halfstar.runtime import small_frame

QUARTILES = (0.25, 0.5, 0.75)

_SUMMARY_SCHEMA = (
    "column_name STRING, kind STRING, n_rows BIGINT, n_missing BIGINT, "
    "min_value DOUBLE, q1 DOUBLE, median DOUBLE, mean DOUBLE, q3 DOUBLE, max_value DOUBLE"
)


def table_shape(df: DataFrame, column_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return one row with ``n_rows``, ``n_columns`` and the exact distinct count of each named column set.

    Null counts as one distinct value.
    """
    grouped_df = aggregate_grouping_sets(df, column_sets, F.count("*").alias("n"))
    return grouped_df.selectExpr(
        f"coalesce(sum(n), 0) DIV {len(column_sets)} AS n_rows",
        f"{len(df.columns)} AS n_columns",
        *(f"count_if(grouped_by = '{name}') AS {name}" for name in column_sets),
    )


def count_missing_values(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``(column_name, n_missing, n_rows)`` for every column in one pass. Null and NaN count as missing.

    ``weight`` names an optional column holding the number of rows that each row represents.
    """

    def weighted_count(condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, F.col(weight) if weight else 1)), F.lit(0)
        )

    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            weighted_count(is_missing(field)).alias("n_missing"),
        )
        for field in df.schema
        if field.name != weight
    ]
    totals_df = df.agg(
        F.array(*counts).alias("counts"), weighted_count(F.lit(True)).alias("n_rows")
    )
    return totals_df.select(F.inline("counts"), "n_rows")


def count_missing_attributes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Run :func:`count_missing_values` on the ratings' titles and genres, aggregating per movie before the join."""
    counts_df = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    return count_missing_values(
        counts_df.join(movies, "movie_id", "left").select("title", "genres", "n"),
        weight="n",
    )


def summarize_enriched(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return :func:`summarize_columns` for the ratings as if they were joined to their titles and genres."""
    text_summary_df = count_missing_attributes(ratings, movies).withColumn(
        "kind", F.lit("text")
    )
    return summarize_columns(ratings).unionByName(
        text_summary_df, allowMissingColumns=True
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and missing count, plus the exact quartiles, min, max and mean of finite values."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    finite = {
        name: F.expr(
            f"IF(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"
        )
        for name in numeric_cols
    }
    n_rows, missing_counts, *aggregates = df.agg(
        F.count("*"),
        F.array(*(F.count_if(is_missing(field)) for field in df.schema)),
        *(
            F.struct(F.min(value), F.max(value), F.count(value), F.avg(value))
            for value in finite.values()
        ),
    ).first()

    statistics = {}
    spans = [
        Span(name, low, high, size)
        for name, (low, high, size, _) in zip(numeric_cols, aggregates)
        if size
    ]
    if spans:
        column_dfs = (
            df.select(F.lit(span.group), F.col(span.group).cast("double"))
            for span in spans
        )
        quartiles = exact_quantiles(
            reduce(DataFrame.union, column_dfs).toDF("group", "value"), spans, QUARTILES
        )
        for name, (q1, median, q3) in quartiles.items():
            low, high, _, mean = aggregates[numeric_cols.index(name)]
            statistics[name] = (low, q1, median, mean, q3, high)
    summary = [
        (
            field.name,
            _kind(field),
            n_rows,
            n_missing,
            *statistics.get(field.name, [None] * 6),
        )
        for field, n_missing in zip(df.schema, missing_counts)
    ]
    return small_frame(df.sparkSession, summary, _SUMMARY_SCHEMA)


def _kind(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "numeric"
    return (
        "text" if isinstance(field.dataType, StringType) else field.dataType.typeName()
    )
