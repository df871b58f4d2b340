"""Tables that are updated incrementally from batches of changes instead of being rebuilt.

``start_from`` initializes a new table and never reverts a merge, so it is safe to call on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_date, timestamp_to_utc_date
from halfstar.functions.scoring import regularized_effect
from halfstar.models.effects import MOVIE, STANDARD_PENALTIES
from halfstar.operators.features import build_catalogue, derive_features
from halfstar.operators.joins import Lookup, attach, screened
from halfstar.operators.summaries import add_up, rating_totals
from halfstar.runtime import materialize_with_metrics
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.outputs import Table
from halfstar.sources.sliced import SlicedTable
from halfstar.sources.versions import input_digest

_MOVIE_STATE_COLUMNS = ("updated_at", "update_id", "withdrawn", "title", "genres")
_ORIGINAL_MOVIE_COLUMNS = ("is_listed", "listed_title", "listed_genres")
_HISTORY_COLUMNS = ("history_rating", "history_ts")


class CurrentRatings:
    """The current rating for each user and movie.

    The record with the latest ``ts`` is kept. Ties prefer events over history, then the higher ``event_id``, then
    the higher rating. Because this takes a maximum, merges are idempotent and order-independent.

    Each key stores the latest history and feed ratings separately, so history corrections need no event replay.
    """

    def __init__(self, table: Table):
        self._stored = KeyedTable(table, ["user_id", "movie_id"])

    def start_from(self, valid_history: DataFrame) -> None:
        """Set the history snapshot, applying any inserts, updates and deletes since the last run."""
        history = valid_history.select(*RATING_COLUMNS)
        history_exprs = (
            "user_id",
            "movie_id",
            "rating AS history_rating",
            "ts AS history_ts",
        )
        null_event_exprs = (
            "double(NULL) AS rating",
            "bigint(NULL) AS ts",
            "bigint(NULL) AS event_id",
        )
        self._stored.rebase(
            _latest_ratings(history).selectExpr(*history_exprs, *null_event_exprs),
            _HISTORY_COLUMNS,
            input_digest(history),
        )

    def merge(self, valid_events: DataFrame) -> None:
        null_history_exprs = (
            "double(NULL) AS history_rating",
            "bigint(NULL) AS history_ts",
        )
        self._stored.merge(
            valid_events.selectExpr(*RATING_COLUMNS, "event_id", *null_history_exprs),
            self._latest_events,
        )

    def read(self) -> DataFrame:
        """Return the current ratings with the cumulative merge ``outcome``: inserted, updated or kept."""
        return (
            self._stored.read()
            .select("user_id", "movie_id", *self._winner())
            .where("ts IS NOT NULL")
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add ``current_rating`` and ``rated_at`` for each row's user and movie, or nulls if there is no match."""
        lookup = self._stored.look_up(df).select(*self._winner()).select("rating", "ts")
        return attach(df, lookup.renamed(rating="current_rating", ts="rated_at"))

    @staticmethod
    def _latest_events(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "movie_id")
            .agg(
                F.expr("max(struct(ts, event_id, rating)) AS latest"),
                *_carry_forward_aggregates(_HISTORY_COLUMNS),
            )
            .select(
                "user_id",
                "movie_id",
                *_HISTORY_COLUMNS,
                "latest.rating",
                "latest.ts",
                "latest.event_id",
            )
        )

    @staticmethod
    def _winner() -> list[Column]:
        event_is_latest = "ts >= coalesce(history_ts, ts)"
        outcome = f"CASE WHEN history_ts IS NULL THEN 'inserted' WHEN {event_is_latest} THEN 'updated' ELSE 'kept' END"
        value_columns = (
            F.expr(f"IF({event_is_latest}, {name}, history_{name}) AS {name}")
            for name in ("rating", "ts")
        )
        return [*value_columns, F.expr(f"{outcome} AS outcome")]


def compare_with_history(
    valid_events: DataFrame, valid_history: DataFrame
) -> DataFrame:
    """Add the historical rating count, latest historical rating and ``change`` for each event's user and movie.

    The history is prefiltered on the events' join keys, so very few unmatched rows are shuffled.
    """
    event_pairs = Lookup.of(
        valid_events.select("user_id", "movie_id").distinct(), "user_id", "movie_id"
    )
    latest = _latest_ratings(screened(valid_history, event_pairs))
    history_stats = latest.selectExpr(
        *event_pairs.keys, "n_ratings AS n_history", "rating AS history_rating"
    )
    joined = attach(valid_events, Lookup.of(history_stats, *event_pairs.keys)).fillna(
        {"n_history": 0}
    )
    comparison_exprs = (
        "n_history",
        "history_rating",
        "rating - history_rating AS change",
    )
    return joined.selectExpr(*valid_events.columns, *comparison_exprs)


class RatingFeatures:
    """Ratings with movie and time features, partitioned by ``rating_month``. Late data rebuilds only its months."""

    def __init__(self, table: Table):
        self._stored = SlicedTable(table, "rating_month")

    def start_from(self, valid_history: DataFrame, movies: DataFrame) -> None:
        if not self._stored.table.exists():
            self.refresh(valid_history, movies)

    def refresh(self, valid_ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Sync to the full set of ratings and return each month's ``action``. Changed movies force a full rebuild."""
        date = utc_date(F.col("ts"))
        with_month = valid_ratings.select(
            *RATING_COLUMNS, (100 * F.year(date) + F.month(date)).alias("rating_month")
        )

        def add_features(df: DataFrame) -> DataFrame:
            return derive_features(
                df, build_catalogue(movies, "title", "genres", "release_year")
            )

        return self._stored.refresh(with_month, add_features, input_digest(movies))

    def read(self) -> DataFrame:
        return self._stored.read()


class MovieCatalogue:
    """A movie catalogue that keeps the latest update for each movie, regardless of arrival order.

    A withdrawn movie is stored as a timestamped tombstone, so an older update cannot restore it.
    Each movie's original record is also kept, so base catalogue corrections need no replay of updates.
    """

    def __init__(self, table: Table):
        self._stored = KeyedTable(table, ["movie_id"])

    def start_from(self, movies: DataFrame) -> None:
        """Set the base catalogue snapshot, applying any changes since the last run."""
        base_movies = movies.select("movie_id", "title", "genres")
        original_columns = dict(
            zip(_ORIGINAL_MOVIE_COLUMNS, (F.lit(True), F.col("title"), F.col("genres")))
        )
        null_update_columns = dict.fromkeys(
            ["title", "genres"], F.lit(None).cast("string")
        )
        states = (
            _initial_movie_states(base_movies)
            .withColumns(original_columns)
            .withColumns(null_update_columns)
        )
        self._stored.rebase(states, _ORIGINAL_MOVIE_COLUMNS, input_digest(base_movies))

    def merge(self, updates: DataFrame) -> None:
        null_original_exprs = (
            "boolean(NULL) AS is_listed",
            "string(NULL) AS listed_title",
            "string(NULL) AS listed_genres",
        )
        batch = updates.selectExpr(
            "movie_id", *_MOVIE_STATE_COLUMNS, *null_original_exprs
        )
        self._stored.merge(
            batch, lambda states: _latest_states(states, _ORIGINAL_MOVIE_COLUMNS)
        )

    def read(self) -> DataFrame:
        value_exprs = (
            f"IF(update_id IS NULL, listed_{name}, {name}) AS {name}"
            for name in ("title", "genres")
        )
        active_movies = self._stored.read().where(
            "IF(update_id IS NULL, is_listed, NOT withdrawn)"
        )
        return active_movies.selectExpr("movie_id", *value_exprs, "update_id")


def apply_movie_updates(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates with the same rules as :class:`MovieCatalogue`, without storing the result."""
    states = _latest_states(
        _initial_movie_states(movies).union(
            updates.select("movie_id", *_MOVIE_STATE_COLUMNS)
        )
    )
    return states.where(~F.col("withdrawn")).select("movie_id", "title", "genres")


def month_received() -> Column:
    """Return the first day of the UTC month of ``received_at`` as a string."""
    return F.trunc(timestamp_to_utc_date(F.col("received_at")), "month").cast("string")


class MovieTotals:
    """Per-movie rating counts and sums, which give the same effects as a refit without rescanning the ratings.

    Totals are stored per named batch. Resubmitting a batch overwrites it, so nothing is double-counted and a
    partially loaded month can be completed later.
    """

    _HISTORY = ""

    def __init__(self, table: Table):
        self._stored = KeyedTable(table, ["movie_id", "batch"])

    def start_from(self, valid_history: DataFrame) -> None:
        """Initialize the table if it does not exist. Use :meth:`replace_history` to load a corrected history."""
        if not self._stored.table.exists():
            self.replace_history(valid_history)

    def replace_history(self, valid_history: DataFrame) -> None:
        """Overwrite the history totals, preserving the named batches."""
        self._put(
            rating_totals(
                valid_history, "movie_id", F.lit(self._HISTORY).alias("batch")
            ),
            self._HISTORY,
        )

    def add_batch(self, valid_ratings: DataFrame, name: str) -> None:
        """Insert or overwrite the totals for batch ``name``."""
        if name == self._HISTORY:
            raise ValueError("A batch needs a name")
        self._put(
            rating_totals(valid_ratings, "movie_id", F.lit(name).alias("batch")), name
        )

    def add_months(self, valid_events: DataFrame) -> None:
        """Deduplicate events and write one batch per UTC month of receipt. Pass all of a month's events to date."""
        events = valid_events.select(
            "event_id", "movie_id", "rating", month_received().alias("batch")
        ).distinct()
        by_month = rating_totals(events, "movie_id", "batch")
        totals, metrics = materialize_with_metrics(
            by_month, months=F.collect_set("batch")
        )
        for month in sorted(metrics["months"]):
            self._put(totals.where(F.col("batch") == month), month)

    def effects(self, penalty: float = STANDARD_PENALTIES[MOVIE]) -> DataFrame:
        """Return each movie's current regularized ``effect`` and its history-only ``old_effect``."""
        is_history = (F.col("batch") == self._HISTORY).cast("int")
        sum_exprs = {"n_ratings": "n_ratings", "rating_sum": "rating_sum"}
        sum_exprs |= {
            "n_old": is_history * F.col("n_ratings"),
            "old_sum": is_history * F.col("rating_sum"),
        }
        by_movie = (
            self._stored.read()
            .groupBy("movie_id")
            .agg(*(F.sum(sum_exprs[name]).alias(name) for name in sum_exprs))
        )
        totals, means = materialize_with_metrics(
            by_movie.where("n_ratings > 0").withColumn(
                "n_new", F.expr("n_ratings - n_old")
            ),
            rating_sum=F.expr("try_divide(sum(rating_sum), sum(n_ratings))"),
            old_sum=F.expr("try_divide(sum(old_sum), sum(n_old))"),
        )
        effect, old_effect = (
            regularized_effect(
                F.col(sum_col) - F.col(count_col) * means[sum_col],
                F.col(count_col),
                penalty,
            )
            for sum_col, count_col in (
                ("rating_sum", "n_ratings"),
                ("old_sum", "n_old"),
            )
        )
        return totals.select(
            "movie_id",
            "n_ratings",
            "n_new",
            effect.alias("effect"),
            old_effect.alias("old_effect"),
        )

    def _put(self, totals: DataFrame, batch: str) -> None:
        if self._stored.table.exists():
            existing = self._stored.read().where(F.col("batch") == batch)
            zeroed = existing.withColumns(
                {"n_ratings": F.lit(0), "rating_sum": F.lit(0.0)}
            )
            totals = add_up(totals.unionByName(zeroed), "movie_id", "batch")
        self._stored.upsert(totals)


def _latest_ratings(valid_history: DataFrame) -> DataFrame:
    # Pack the timestamp and rating into one integer so Spark can use hash aggregation; a struct would need a sort.
    packed = F.expr("max(ts * 16 + int(rating * 2)) AS packed")
    latest = valid_history.groupBy("user_id", "movie_id").agg(
        packed, F.count("*").alias("n_ratings")
    )
    return latest.selectExpr(
        "user_id",
        "movie_id",
        "packed % 16 / 2 AS rating",
        "packed DIV 16 AS ts",
        "n_ratings",
    )


def _initial_movie_states(movies: DataFrame) -> DataFrame:
    default_exprs = (
        "CAST(NULL AS TIMESTAMP) AS updated_at",
        "bigint(NULL) AS update_id",
        "false AS withdrawn",
    )
    return movies.selectExpr("movie_id", *default_exprs, "title", "genres")


def _latest_states(states: DataFrame, carry_columns: Sequence[str] = ()) -> DataFrame:
    latest = states.groupBy("movie_id").agg(
        F.max(F.struct(*_MOVIE_STATE_COLUMNS)).alias("state"),
        *_carry_forward_aggregates(carry_columns),
    )
    return latest.select("movie_id", "state.*", *carry_columns)


def _carry_forward_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that preserve columns set only in a key's stored row and null in incoming batches."""
    return [F.max(name).alias(name) for name in columns]
