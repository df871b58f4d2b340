"""DuckDB reference queries for the ingestion jobs."""

from halfstar.plans.common_sql import (
    FEATURE_CTES,
    PARSED_RATING_LINES,
    RATING_DATE,
    catalogue,
    build_query,
)

_PARSED_MOVIE_LINES = """
    parsed_movies AS (
        SELECT line_id,
               TRY_CAST(regexp_extract(trim(f[1], ' ' || chr(9)), '^[0-9]{1,18}$') AS BIGINT) AS movie_id,
               coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
        FROM (SELECT line_id, string_split(line_text, '::') AS f FROM movie_lines))"""

INGEST_TEXT_EXPORTS = build_query(
    PARSED_RATING_LINES,
    _PARSED_MOVIE_LINES,
    "listed AS (SELECT * FROM parsed_movies QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))",
    """SELECT accepted.line_id, user_id, movie_id, rating, ts, title, genres
       FROM accepted LEFT JOIN listed USING (movie_id)""",
)

READ_RATING_FILES = build_query(
    PARSED_RATING_LINES, "SELECT user_id, movie_id, rating, ts FROM accepted"
)

REJECTED_RATING_LINES = build_query(
    PARSED_RATING_LINES,
    "SELECT line_id, file_name, line_text, reason FROM parsed_ratings WHERE reason IS NOT NULL",
)

READ_MOVIE_FILES = build_query(
    _PARSED_MOVIE_LINES, "SELECT movie_id, title, genres FROM parsed_movies"
)

ENRICH_RATINGS = build_query(
    FEATURE_CTES,
    """SELECT user_id, movie_id, rating, ts, title, genres, movie_id IN (SELECT movie_id FROM movies) AS listed
       FROM featured""",
)

DERIVE_RATING_FEATURES = build_query(
    FEATURE_CTES,
    f"""SELECT user_id, movie_id, rating, title, genres, {RATING_DATE} AS rating_date, release_year,
               years_after_release
        FROM featured""",
)

PARSE_RELEASE_YEARS = build_query(
    catalogue(), "SELECT movie_id, name, year_text, release_year FROM catalogue"
)

EXPLODE_GENRE_TAGS = build_query(
    FEATURE_CTES,
    "SELECT user_id, movie_id, rating, ts, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM featured",
)
