"""DuckDB reference queries for the profiling jobs."""

from halfstar.plans.common_sql import (
    DISTINCT_TAGS,
    FEATURE_CTES,
    HALF_STARS,
    RATING_DATE,
    VALID,
    build_query,
)

_NUMERIC_COLUMNS = ("user_id", "movie_id", "rating", "ts")
_TEXT_COLUMNS = ("title", "genres")

_RAW_ENRICHED = "enriched AS (SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id))"
_PAIRS = f"{VALID}, pairs AS (SELECT DISTINCT user_id, movie_id FROM valid)"


def column_summaries(source: str) -> str:
    return " UNION ALL ".join(
        _summary(source, column) for column in _NUMERIC_COLUMNS + _TEXT_COLUMNS
    )


def _summary(source: str, column: str) -> str:
    is_numeric = column in _NUMERIC_COLUMNS
    finite_expr = (
        f"IF(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"
        if is_numeric
        else "NULL::DOUBLE"
    )
    missing_predicate = (
        f"{column} IS NULL" + f" OR isnan({column}::DOUBLE)" * is_numeric
    )
    return f"""
        SELECT '{column}' AS column_name, '{"numeric" if is_numeric else "text"}' AS kind, count(*) AS n_rows,
               count(*) FILTER ({missing_predicate}) AS n_missing, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
               quantile_cont(x, 0.5) AS median, avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT *, {finite_expr} AS x FROM {source})"""


def sampled_cells(source: str) -> str:
    return f"""
        WITH users AS (
            SELECT user_id, row_number() OVER (ORDER BY user_id)::INT AS user_index
            FROM (SELECT user_id FROM {source} GROUP BY user_id ORDER BY md5('1|' || user_id) LIMIT 500)),
        cells AS (SELECT DISTINCT user_id, movie_id, user_index FROM {source} JOIN users USING (user_id)),
        films AS (
            SELECT movie_id, row_number() OVER (ORDER BY movie_id)::INT AS movie_index
            FROM (SELECT movie_id FROM cells GROUP BY movie_id ORDER BY md5('1|' || movie_id) LIMIT 500))
        SELECT user_id, movie_id, user_index, movie_index FROM cells JOIN films USING (movie_id)"""


MATRIX_SHAPE = """
    SELECT count(*) AS n_rows, 4 AS n_columns, count(DISTINCT [user_id]) AS n_users,
           count(DISTINCT [movie_id]) AS n_movies, count(DISTINCT [user_id, movie_id]) AS n_pairs,
           n_pairs / nullif(n_users * n_movies, 0) AS density
    FROM ratings"""

COLUMN_SUMMARY = build_query(_RAW_ENRICHED, column_summaries("enriched"))

MISSING_VALUE_COUNTS = f"SELECT column_name, n_missing, n_rows FROM ({COLUMN_SUMMARY})"

RATING_QUALITY_AUDIT = build_query(
    FEATURE_CTES,
    f"""issues(issue, n_rows) AS (
        SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
        UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
        UNION ALL SELECT 'missing_rating', count(*) FROM ratings WHERE rating IS NULL OR isnan(rating)
        UNION ALL SELECT 'off_scale_rating', count(*)
                  FROM ratings WHERE NOT isnan(rating) AND rating NOT IN {HALF_STARS}
        UNION ALL SELECT 'bad_ts', count(*) FROM ratings WHERE ts IS NULL OR ts <= 0 OR ts >= 4294967296
        UNION ALL SELECT 'unlisted_movie', count(*) FROM valid ANTI JOIN movies USING (movie_id)
        UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) FROM valid
        UNION ALL SELECT 'repeated_pair',
                         count(DISTINCT (user_id, movie_id, rating, ts)) - count(DISTINCT (user_id, movie_id))
                  FROM valid
        UNION ALL SELECT 'before_release', count(*) FROM featured WHERE years_after_release < 0)""",
    "SELECT issue, n_rows, (SELECT count(*) FROM ratings) AS n_total FROM issues",
)

PREVIEW_RATINGS = build_query(
    FEATURE_CTES,
    """SELECT row_number() OVER (ORDER BY user_id, movie_id, ts, rating)::INT AS position,
              user_id, movie_id, rating, ts, title, genres
       FROM featured QUALIFY position <= 10""",
)

SAMPLED_USER_RATINGS = build_query(
    VALID,
    """SELECT * FROM valid
       WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id ORDER BY md5('1|' || user_id) LIMIT 500)""",
)

SPARSITY_SAMPLE = build_query(VALID, f"SELECT * FROM ({sampled_cells('valid')})")

SPREAD_USER_MOVIE_MATRIX = build_query(
    VALID,
    """most_rated AS (
        SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS k FROM valid GROUP BY movie_id)""",
    f"""SELECT user_id, {", ".join(f"max(rating) FILTER (k = {k}) AS movie_{k}" for k in range(1, 11))}
        FROM valid JOIN most_rated USING (movie_id) WHERE k <= 10 GROUP BY user_id""",
)

SUPPORT_CORE = build_query(
    _PAIRS,
    """peeled AS (
        SELECT user_id, movie_id, 0::BIGINT AS user_degree, 0::BIGINT AS movie_degree, false AS final FROM pairs
        UNION ALL
        SELECT *, bool_and(least(user_degree, movie_degree) >= 10) OVER ()
        FROM (SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS user_degree,
                     count(*) OVER (PARTITION BY movie_id) AS movie_degree
              FROM peeled WHERE NOT final)
        QUALIFY least(user_degree, movie_degree) >= 10)""",
    "SELECT user_id, movie_id, user_degree, movie_degree FROM peeled WHERE final",
)

RATING_GRAPH_COMPONENTS = build_query(
    _PAIRS,
    """spreading AS (
        SELECT user_id, movie_id, movie_id AS label, false AS final FROM pairs
        UNION ALL
        SELECT user_id, movie_id, by_movie, bool_and(by_movie = label) OVER ()
        FROM (SELECT *, min(by_user) OVER (PARTITION BY movie_id) AS by_movie
              FROM (SELECT *, min(label) OVER (PARTITION BY user_id) AS by_user FROM spreading WHERE NOT final)))""",
    """nodes AS (
        SELECT 'user' AS node_type, user_id AS node_id, label AS component FROM spreading WHERE final
        UNION SELECT 'movie', movie_id, label FROM spreading WHERE final)""",
    """SELECT *, count(*) FILTER (node_type = 'user') OVER (PARTITION BY component) AS n_users,
              count(*) FILTER (node_type = 'movie') OVER (PARTITION BY component) AS n_movies
       FROM nodes""",
)

EXACT_AUDIENCE_SIZES = build_query(
    FEATURE_CTES,
    f"""SELECT tag, rating_year, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
        FROM (SELECT *, year({RATING_DATE})::INT AS rating_year, unnest({DISTINCT_TAGS}) AS tag FROM featured)
        GROUP BY GROUPING SETS ((tag, rating_year), (tag))""",
)
