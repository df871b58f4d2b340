"""DuckDB SQL reference queries for the incremental update jobs."""

from halfstar.plans.common_sql import (
    RATING_DATE,
    STANDARD_MODEL,
    VALID,
    VALID_EVENTS,
    catalogue,
    featured,
    model,
    build_query,
    rmse,
    scored,
)

UPSERT_LATEST_RATINGS = build_query(
    VALID,
    VALID_EVENTS,
    """SELECT user_id, movie_id, rating, ts,
              CASE WHEN NOT bool_or(event_id IS NULL) OVER pair THEN 'inserted'
                   WHEN event_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
       FROM (SELECT * FROM valid UNION ALL BY NAME SELECT * FROM valid_events)
       WINDOW pair AS (PARTITION BY user_id, movie_id)
       QUALIFY row_number() OVER (pair ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC) = 1""",
)

CURRENT_RATINGS_OF_REQUESTS = f"""
    SELECT request_id, user_id, movie_id, rating AS current_rating, current.ts AS rated_at
    FROM score_requests LEFT JOIN ({UPSERT_LATEST_RATINGS}) current USING (user_id, movie_id)"""

FEED_RATING_CHANGES = build_query(
    VALID,
    VALID_EVENTS,
    """SELECT event_id, user_id, movie_id, e.rating, e.ts, count(h.ts) AS n_history,
              first(h.rating ORDER BY h.ts DESC, h.rating DESC) AS history_rating, e.rating - history_rating AS change
       FROM valid_events e LEFT JOIN valid h USING (user_id, movie_id)
       GROUP BY event_id, user_id, movie_id, e.rating, e.ts""",
)

BACKFILL_RATING_FEATURES = build_query(
    VALID,
    VALID_EVENTS,
    catalogue(),
    """everything AS (
        SELECT *, false AS is_new FROM valid
        UNION ALL
        SELECT user_id, movie_id, rating, ts, true
        FROM valid_events ANTI JOIN valid USING (user_id, movie_id, rating, ts))""",
    featured("featured", "everything"),
    f"""SELECT strftime({RATING_DATE}, '%Y%m')::BIGINT AS rating_month,
               CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'rebuilt' ELSE 'kept' END AS action,
               count(*) AS n_ratings, avg(years_after_release) AS mean_age
        FROM featured GROUP BY rating_month""",
)

MERGE_MOVIE_UPDATES = build_query(
    """latest AS (
        SELECT * FROM movie_updates
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC, update_id DESC) = 1)""",
    """SELECT movie_id, title, genres, update_id FROM latest WHERE NOT withdrawn
       UNION ALL SELECT movie_id, title, genres, NULL FROM movies ANTI JOIN latest USING (movie_id)""",
)

REFRESH_MOVIE_EFFECTS = build_query(
    VALID,
    VALID_EVENTS,
    "everything AS (SELECT movie_id, rating FROM valid UNION ALL SELECT movie_id, rating FROM valid_events)",
    model("earlier", "valid", {"movie": "2.25"}),
    model("refitted", "everything", {"movie": "2.25"}),
    """SELECT level AS movie_id, r.n AS n_ratings, r.n - coalesce(e.n, 0) AS n_new, r.effect, e.effect AS old_effect
       FROM refitted_movie r LEFT JOIN earlier_movie e USING (level)""",
)


def _model_evaluation_sql(model_label: str, cte_prefix: str) -> str:
    return f"""(
        WITH {scored("scored", cte_prefix, "latest_month")}
        SELECT '{model_label}' AS model, (SELECT n FROM {cte_prefix}_mean) AS n_fit, (SELECT mean FROM {cte_prefix}_mean) AS fit_mean,
               count(*) AS n_check, count(*) FILTER (n_unseen > 0) AS n_unseen, {rmse("fallback_prediction")} AS rmse
        FROM scored)"""


RETRAIN_AND_PROMOTE = build_query(
    STANDARD_MODEL,
    VALID_EVENTS,
    f"corrected AS ({MERGE_MOVIE_UPDATES})",
    """everything AS (
        SELECT *, false AS is_latest FROM valid
        UNION ALL
        SELECT user_id, movie_id, rating, ts, month = max(month) OVER ()
        FROM (SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at))) AS month FROM valid_events))""",
    f"redone AS ({build_query(catalogue('corrected'), featured('keyed', 'everything'), 'SELECT * FROM keyed')})",
    "before_latest_month AS (SELECT * FROM redone WHERE NOT is_latest)",
    "latest_month AS (SELECT * FROM redone WHERE is_latest)",
    model("retrained", "before_latest_month"),
    f"""SELECT *, row_number() OVER (ORDER BY round(rmse, 12), model) = 1 AS is_current
        FROM ({_model_evaluation_sql("deployed", "standard")} UNION ALL {_model_evaluation_sql("retrained", "retrained")})""",
)
