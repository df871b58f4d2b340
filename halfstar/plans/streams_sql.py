"""DuckDB SQL reference queries for the final output tables of the streaming jobs."""

from halfstar.plans.common_sql import (
    PARSED_RATING_LINES,
    RATING_DATE,
    SCORED_REQUESTS,
    STANDARD_MODEL,
    VALID,
    VALID_EVENTS,
    WEEK,
    catalogue,
    featured,
    model,
    build_query,
    rmse,
    scored,
)

STREAM_INGEST_RATING_FILES = build_query(
    PARSED_RATING_LINES,
    f"SELECT user_id, movie_id, rating, ts, {RATING_DATE} AS rating_date FROM accepted",
)

STREAM_ENRICH_FEED = build_query(
    VALID_EVENTS,
    catalogue(),
    featured("featured", "valid_events"),
    f"""SELECT event_id, user_id, movie_id, rating, title, genres, {RATING_DATE} AS rating_date, release_year,
               years_after_release
        FROM featured""",
)

STREAM_WEEKLY_SERIES = build_query(
    VALID_EVENTS,
    f"""SELECT {WEEK} AS week, count(*) AS n_ratings, avg(rating) AS mean_rating,
               count(*) FILTER (epoch_us(received_at) > (ts + 604800) * 1000000) AS n_late
        FROM valid_events GROUP BY week""",
)

STREAM_LATEST_RATINGS = build_query(
    VALID_EVENTS,
    """SELECT user_id, movie_id, event_id, rating, ts, count(*) OVER pair AS n_events
       FROM valid_events WINDOW pair AS (PARTITION BY user_id, movie_id)
       QUALIFY row_number() OVER (pair ORDER BY ts DESC, event_id DESC) = 1""",
)

STREAM_MOVIE_EFFECTS = build_query(
    VALID_EVENTS,
    """SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, global_mean,
              sum(rating - global_mean) / (count(*) + 2.25) AS effect
       FROM (SELECT *, avg(rating) OVER () AS global_mean FROM valid_events) GROUP BY movie_id, global_mean""",
)

STREAM_USER_EFFECTS = build_query(
    VALID,
    VALID_EVENTS,
    "everything AS (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM valid_events)",
    model("frozen", "valid", {"movie": "2.25"}),
    scored("scored", "frozen", "everything", ("movie",)),
    """SELECT user_id, count(*) - count(event_id) AS n_history, count(event_id) AS n_events,
              sum(rating - fallback_prediction) / (count(*) + 4.75) AS effect
       FROM scored GROUP BY user_id HAVING n_events > 0""",
)

STREAM_SCORE_REQUESTS = build_query(
    SCORED_REQUESTS,
    "SELECT request_id, user_id, movie_id, fallback_prediction AS prediction, n_unseen FROM scored",
)

STREAM_ERROR_MONITOR = build_query(
    STANDARD_MODEL,
    VALID_EVENTS,
    featured("live", "valid_events"),
    scored("scored", "standard", "live"),
    f"""SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS n_events,
               count(*) FILTER (n_unseen > 0) AS n_unseen, {rmse("fallback_prediction")} AS rmse,
               rmse < 0.8649 AS meets_target
        FROM scored GROUP BY received_date""",
)
