"""DuckDB SQL reference queries for the dataset splitting jobs."""

from halfstar.plans.common_sql import (
    HOLDOUT,
    KEYS,
    RATING_DATE,
    SPLITS,
    VALID,
    VALID_PROBE,
    catalogue,
    holdout_draw_cte,
    featured,
    occurs_in,
    build_query,
    coverage_repair_cte,
)
from halfstar.plans.profiling_sql import column_summaries

STRATIFIED_HOLDOUT = build_query(
    VALID, holdout_draw_cte("draw", "valid", seed=755, one_in=5), "SELECT * FROM draw"
)

VALIDATION_HOLDOUT = build_query(
    HOLDOUT, "SELECT user_id, movie_id, rating, ts, title, genres, split FROM holdout"
)

HOLDOUT_OVERVIEW = build_query(
    HOLDOUT,
    """SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
              count(*) - count(title) AS n_missing_title, count(*) - count(genres) AS n_missing_genres,
              min(rating) AS min_rating, quantile_cont(rating, 0.25) AS q1_rating,
              quantile_cont(rating, 0.5) AS median_rating, avg(rating) AS mean_rating,
              quantile_cont(rating, 0.75) AS q3_rating, max(rating) AS max_rating,
              min(ts) AS min_ts, max(ts) AS max_ts
       FROM holdout GROUP BY split""",
)

HOLDOUT_COLUMN_SUMMARY = build_query(
    HOLDOUT,
    "validation AS (SELECT * FROM holdout WHERE split = 'validation')",
    f"""SELECT 'dev' AS split, * FROM ({column_summaries("dev")})
        UNION ALL SELECT 'validation', * FROM ({column_summaries("validation")})""",
)

HOLDOUT_PREVIEWS = build_query(
    HOLDOUT,
    f"""SELECT split, row_number() OVER (PARTITION BY split ORDER BY user_id, movie_id, ts, rating)::INT AS position,
               user_id, movie_id, rating, title, genres, {RATING_DATE} AS rating_date, release_year,
               years_after_release
        FROM holdout QUALIFY position <= 10""",
)

THREE_WAY_SPLIT = build_query(
    SPLITS,
    "SELECT user_id, movie_id, rating, ts, genres, years_after_release, split FROM splits",
)

SPLIT_LEAKAGE_AUDIT = build_query(
    SPLITS,
    f"""marked AS (
        SELECT *, {", ".join(f"{occurs_in('train', key, 'splits')} AS seen_{term}" for term, key in KEYS.items())},
               EXISTS (SELECT 1 FROM train WHERE user_id = splits.user_id AND movie_id = splits.movie_id) AS seen_pair
        FROM splits)""",
    f"""SELECT split, count(*) AS n_rows, count(*) / (SELECT count(*) FROM splits) AS share,
               avg(rating) AS mean_rating,
               {", ".join(f"count(*) FILTER (NOT seen_{term}) AS n_unseen_{term}" for term in KEYS)},
               count(*) FILTER (seen_pair) AS n_pair_in_train
        FROM marked GROUP BY split""",
)

COVERED_PROBE_RATINGS = f"""
    SELECT * FROM probe_ratings probe
    WHERE {occurs_in("ratings", "user_id", "probe")} AND {occurs_in("ratings", "movie_id", "probe")}"""

FEED_ROWS_NOT_IN_HISTORY = """
    SELECT event_id, user_id, movie_id, rating, ts
    FROM rating_feed f ANTI JOIN ratings r
      ON f.user_id IS NOT DISTINCT FROM r.user_id AND f.movie_id IS NOT DISTINCT FROM r.movie_id
     AND f.rating IS NOT DISTINCT FROM r.rating AND f.ts IS NOT DISTINCT FROM r.ts"""

REPAIR_COVERAGE = build_query(
    VALID,
    VALID_PROBE,
    catalogue(),
    """both_sides AS (
        SELECT *, 'history' AS origin, false AS held_out FROM valid
        UNION ALL SELECT * EXCLUDE (probe_id), 'probe', true FROM valid_probe)""",
    featured("featured", "both_sides"),
    coverage_repair_cte("labelled", "featured", list(KEYS.values()), "test", "train"),
    "SELECT user_id, movie_id, rating, ts, origin, split FROM labelled",
)
