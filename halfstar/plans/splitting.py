"""Jobs that create and audit the train, test and validation splits of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.effects import TERMS
from halfstar.operators import coverage
from halfstar.operators.audits import audit_leakage, describe_splits
from halfstar.operators.features import (
    build_catalogue,
    derive_features,
    enrich,
    with_model_keys,
)
from halfstar.operators.joins import anti_join
from halfstar.operators.profile import summarize_enriched
from halfstar.operators.ranking import top_rows_per_group
from halfstar.operators.splits import (
    TEST,
    select_split,
    split_two_ways,
    stratified_split,
)
from halfstar.plans.common import (
    PREVIEW_ORDER,
    PREVIEW_ROWS,
    read_catalogue,
    split_history,
)
from halfstar.runtime import (
    run_concurrently,
    materialize,
    materialize_columnar,
    store_and_clean_up,
)
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.outputs import OutputFolder
from halfstar.workflows.study import SPLITS, make_quarantine_writer, split_for_modelling


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically hold out exactly 20% of each rating stratum."""
    return stratified_split(read_valid(spark, data_dir, all_cores=True), TEST)


def validation_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dev set and a stratified 10% validation holdout, restricted to users and movies present in dev."""
    output = OutputFolder(spark, output_dir)

    def build_splits() -> DataFrame:
        ratings = read_input(spark, data_dir, "ratings", all_cores=True)
        movies = read_input(spark, data_dir, "movies")
        enriched = enrich(
            split_two_ways(ratings, set_aside=make_quarantine_writer(output)),
            movies,
            "title",
            "genres",
        )
        return enriched.select(*RATING_COLUMNS, "title", "genres", "split")

    return store_and_clean_up(
        build_splits, lambda splits: output.publish("holdout", splits, ["split"])
    )


def holdout_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dev and validation sets by row, user, movie and null counts and by rating statistics."""
    return describe_splits(
        _split_dev_validation(spark, data_dir), read_input(spark, data_dir, "movies")
    )


def holdout_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-column statistics for the dev and validation sets to compare their distributions."""
    splits = _split_dev_validation(spark, data_dir)

    def summarize(split: str) -> DataFrame:
        summary = summarize_enriched(
            select_split(splits, split), read_input(spark, data_dir, "movies")
        )
        return summary.select(F.lit(split).alias("split"), "*")

    return DataFrame.union(
        *run_concurrently(
            spark, lambda: summarize("dev"), lambda: summarize("validation")
        )
    )


def holdout_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of each split (dev and validation), with the time features used by the models."""
    splits = _split_dev_validation(spark, data_dir)
    preview = top_rows_per_group(splits, ["split"], PREVIEW_ROWS, *PREVIEW_ORDER)
    catalogue = build_catalogue(
        read_input(spark, data_dir, "movies"), "title", "genres", "release_year"
    )
    return derive_features(
        materialize(preview.select("split", "position", *RATING_COLUMNS)), catalogue
    )


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train, test and validation sets with their model keys, partitioned by split."""
    output = OutputFolder(spark, output_dir)
    ratings = read_input(spark, data_dir, "ratings", all_cores=True)
    movies = read_input(spark, data_dir, "movies")
    return store_and_clean_up(
        lambda: split_for_modelling(ratings, movies, make_quarantine_writer(output)),
        lambda splits: output.publish(SPLITS, splits, ["split"]),
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three splits for balance, keys unseen in training, and user-movie pairs shared with training."""
    return audit_leakage(
        split_history(spark, data_dir), {term.name: term.key for term in TERMS}
    )


def covered_probe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows whose user and movie both appear in the raw rating history."""
    probe = read_input(spark, data_dir, "probe_ratings")
    history = read_input(spark, data_dir, "ratings")
    return coverage.filter_covered_rows(probe, history, ["user_id", "movie_id"])


def feed_rows_not_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that are not in the raw rating history, preserving duplicates."""
    feed = read_input(spark, data_dir, "rating_feed").drop("received_at")
    return anti_join(feed, read_input(spark, data_dir, "ratings"), time="ts")


def repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the history as train and the probe as test, moving probe rows with unseen model keys to train."""
    history = read_valid(spark, data_dir).withColumn("origin", F.lit("history"))
    probe = read_valid(spark, data_dir, "probe_ratings").select(
        *RATING_COLUMNS, F.lit("probe")
    )
    catalogue = read_catalogue(spark, data_dir)
    ratings = with_model_keys(history.union(probe), catalogue)
    if not catalogue.fits_broadcast:
        # Coverage repair scans the ratings several times; materialize them to avoid repeating the shuffle join.
        ratings = materialize_columnar(ratings)
    repaired = coverage.repair_coverage(
        ratings.withColumn("held_out", F.col("origin") == "probe"), TEST.covered_keys
    )
    return repaired.selectExpr(
        *RATING_COLUMNS, "origin", "IF(held_out, 'test', 'train') AS split"
    )


def _split_dev_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_two_ways(read_valid(spark, data_dir, all_cores=True))
