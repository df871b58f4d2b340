"""Compute the chart data for the exploration report from the development set."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfstar.functions.validity import is_valid_rating
from halfstar.operators import charts, summaries
from halfstar.operators.sampling import sample_cells
from halfstar.operators.splits import select_split, split_two_ways
from halfstar.runtime import run_concurrently, materialize
from halfstar.sources.outputs import OutputFolder


def write_exploration_report(
    ratings: DataFrame, movies: DataFrame, output: OutputFolder
) -> dict[str, DataFrame]:
    """Write one table per chart, overwriting any previous output, and return the tables by name.

    Validation rows are excluded first to prevent data leakage through the charts.
    """
    dev = select_split(split_two_ways(ratings.where(is_valid_rating())), "dev")
    tables = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        tables[name] = output.publish(name, df)
        return tables[name]

    def publish_distributions() -> None:
        stats = materialize(summaries.stats_by_dimension(dev, movies).drop("level"))
        run_concurrently(
            output.spark,
            lambda: publish(
                "rating_count_histograms", charts.build_count_histograms(stats)
            ),
            lambda: publish(
                "mean_rating_histograms", charts.build_mean_histograms(stats)
            ),
        )

    def publish_weekly_stats() -> None:
        weekly = publish("weekly_rating_series", summaries.weekly_stats(dev))
        publish("weekly_trends", charts.fit_weekly_trends(weekly))

    def publish_age_stats() -> None:
        by_age = publish("rating_age_series", summaries.age_stats(dev, movies))
        publish("rating_age_trend", charts.fit_age_trend(by_age))

    run_concurrently(
        output.spark,
        publish_distributions,
        publish_weekly_stats,
        publish_age_stats,
        lambda: publish("rating_histogram", charts.build_rating_histogram(dev)),
        lambda: publish("genre_tag_stats", summaries.tag_stats(dev, movies)),
        lambda: publish("sparsity_sample", sample_cells(dev)),
    )
    return dict(sorted(tables.items()))
