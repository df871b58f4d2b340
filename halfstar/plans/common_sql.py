"""Shared SQL fragments for the jobs' DuckDB reference queries.

The SQL favours readability over speed: whole-table windows, cross joins, and a separate fit for every model.
It shares no code or constants with the Spark jobs, so it is an independent check of their results.
"""

from __future__ import annotations

HALF_STARS = "(0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
IS_VALID = f"user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN {HALF_STARS} AND ts > 0 AND ts < 4294967296"

RATING_DATE = "(DATE '1970-01-01' + (CASE WHEN ts > 0 AND ts < 4294967296 THEN ts // 86400 END)::INT)"
WEEK = f"({RATING_DATE} + 3 - dayofweek({RATING_DATE} + 3)::INT)"
AGE = f"(isoyear({RATING_DATE}) - release_year)::INT"
DISTINCT_TAGS = (
    "list_distinct(list_filter(string_split(genres, '|'), lambda piece: piece <> ''))"
)

KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "age": "years_after_release",
}
STANDARD_PENALTIES = {"movie": "2.25", "user": "4.75", "genres": "4.75", "age": "5"}

VALID = f"valid AS (SELECT * FROM ratings WHERE {IS_VALID})"
VALID_PROBE = f"valid_probe AS (SELECT * FROM probe_ratings WHERE {IS_VALID})"
VALID_EVENTS = f"valid_events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"


def build_query(*parts: str) -> str:
    """Build a query from common table expressions (CTEs) followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def catalogue(movies: str = "movies") -> str:
    """Build the ``catalogue`` CTE: movies with ``name``, ``year_text`` and ``release_year`` parsed from the title."""
    return rf"""
    trimmed AS (
        SELECT *, regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare FROM {movies}),
    titled AS (
        SELECT *, CASE WHEN regexp_full_match(bare, '[^\n\r\x85\x{{2028}}\x{{2029}}]* \([0-9 -]*\)')
                       THEN regexp_extract(bare, '\(([^(]*)\)$', 1) END AS year_text
        FROM trimmed),
    catalogue AS (
        SELECT movie_id, title, genres, left(bare, length(bare) - length(year_text) - 3) AS name, year_text,
               TRY_CAST(regexp_extract(IF(length(year_text) > 4, split_part(year_text, '-', 1), year_text),
                                       '^ *(-?[0-9]+) *$', 1) AS INT) AS release_year
        FROM titled)"""


def featured(name: str, source: str) -> str:
    """Build the CTE ``name``: ``source`` enriched with movie attributes and years since release."""
    return f"""{name} AS (
        SELECT {source}.*, title, genres, release_year, {AGE} AS years_after_release
        FROM {source} LEFT JOIN catalogue USING (movie_id))"""


def occurs_in(table: str, key: str, outer_alias: str) -> str:
    return f"EXISTS (SELECT 1 FROM {table} other WHERE other.{key} IS NOT DISTINCT FROM {outer_alias}.{key})"


def holdout_draw_cte(name: str, source: str, seed: int, one_in: int) -> str:
    """Build the CTE ``name``: ``source`` with ``stratum`` and ``held_out`` columns."""
    return f"""
    {name}_edges AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM {source}),
    {name}_strata AS (
        SELECT *, greatest(1, (SELECT count(*) FROM {name}_edges WHERE edge < rating))::INT AS stratum FROM {source}),
    {name} AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY stratum
                                     ORDER BY md5(concat_ws('|', {seed}, user_id, movie_id, ts, (rating * 2)::INT)))
                  <= (count(*) OVER (PARTITION BY stratum) + {one_in - 1}) // {one_in} AS held_out
        FROM {name}_strata)"""


def coverage_repair_cte(
    name: str, source: str, keys: list[str], holdout_label: str, default_label: str
) -> str:
    """Build the CTE ``name``, labelling covered held-out rows ``holdout_label`` and all others ``default_label``."""
    is_covered = " AND ".join(occurs_in(f"{name}_known", key, source) for key in keys)
    return f"""
    {name}_known AS (SELECT * FROM {source} WHERE NOT held_out),
    {name} AS MATERIALIZED (
        SELECT * EXCLUDE (held_out), IF(held_out AND {is_covered}, '{holdout_label}', '{default_label}') AS split FROM {source})"""


def model(
    name: str,
    train: str,
    penalties: dict[str, str] = STANDARD_PENALTIES,
    fit: str = "0",
) -> str:
    """Build the CTEs ``<name>_mean`` and ``<name>_<term>`` for each term, fitting one model per value of ``fit``."""
    ctes = [
        f"{name}_rows AS (SELECT *, {fit} AS fit FROM {train})",
        f"{name}_mean AS (SELECT fit, count(*) AS n, avg(rating) AS mean FROM {name}_rows GROUP BY fit)",
        f"""{name}_left0 AS (
            SELECT r.*, rating - mean AS residual FROM {name}_rows r JOIN {name}_mean USING (fit))""",
    ]
    for step, (term, penalty) in enumerate(penalties.items()):
        ctes += [
            f"""{name}_{term} AS (
                SELECT fit, {KEYS[term]} AS level, count(*) AS n, ({penalty})::DOUBLE AS penalty,
                       sum(residual) / (count(*) + {penalty}) AS effect
                FROM {name}_left{step} GROUP BY fit, {KEYS[term]})""",
            f"""{name}_left{step + 1} AS (
                SELECT r.* REPLACE (residual - effect AS residual)
                FROM {name}_left{step} r JOIN {name}_{term} e
                  ON e.fit = r.fit AND e.level IS NOT DISTINCT FROM r.{KEYS[term]})""",
        ]
    return ",\n".join(ctes)


def scored(
    name: str,
    model_name: str,
    source: str,
    terms: tuple[str, ...] = tuple(KEYS),
    fit: str = "0",
) -> str:
    """Build the CTE ``name``: ``source`` with the mean, effects, support counts and predictions of ``model_name``."""
    columns = ", ".join(
        f"e_{term}.effect AS {term}_effect, e_{term}.n AS {term}_support"
        for term in terms
    )
    joins = "\n".join(
        f"""LEFT JOIN {model_name}_{term} e_{term}
              ON e_{term}.fit = r.fit AND e_{term}.level IS NOT DISTINCT FROM r.{KEYS[term]}"""
        for term in terms
    )
    return f"""{name} AS (
        SELECT r.*, mean, {columns},
               mean + {" + ".join(f"{term}_effect" for term in terms)} AS prediction,
               mean + {" + ".join(f"coalesce({term}_effect, 0)" for term in terms)} AS fallback_prediction,
               {" + ".join(f"({term}_effect IS NULL)::INT" for term in terms)} AS n_unseen
        FROM (SELECT *, {fit} AS fit FROM {source}) r LEFT JOIN {model_name}_mean m ON m.fit = r.fit {joins})"""


def rmse(prediction: str) -> str:
    return f"sqrt(avg((rating - ({prediction})) ** 2))"


FEATURE_CTES = f"{VALID}, {catalogue()}, {featured('featured', 'valid')}"

HOLDOUT_FROM_FEATURES = f"""
    {holdout_draw_cte("first_draw", "featured", seed=1, one_in=10)},
    {coverage_repair_cte("holdout", "first_draw", ["movie_id", "user_id"], "validation", "dev")},
    dev AS (SELECT * EXCLUDE (stratum, split) FROM holdout WHERE split = 'dev')"""

SPLITS_FROM_FEATURES = f"""
    {HOLDOUT_FROM_FEATURES},
    {holdout_draw_cte("second_draw", "dev", seed=755, one_in=5)},
    {coverage_repair_cte("dev_splits", "second_draw", list(KEYS.values()), "test", "train")},
    splits AS (SELECT * FROM dev_splits UNION ALL SELECT * FROM holdout WHERE split = 'validation'),
    train AS (SELECT * FROM splits WHERE split = 'train'),
    test AS (SELECT * FROM splits WHERE split = 'test'),
    validation AS (SELECT * FROM splits WHERE split = 'validation')"""

HOLDOUT = f"{FEATURE_CTES}, {HOLDOUT_FROM_FEATURES}"
SPLITS = f"{FEATURE_CTES}, {SPLITS_FROM_FEATURES}"
STANDARD_MODEL = f"{FEATURE_CTES}, {model('standard', 'featured')}"
SCORED_REQUESTS = f"""
    {STANDARD_MODEL}, {featured("requests", "score_requests")}, {scored("scored", "standard", "requests")}"""

PARSED_RATING_LINES = rf"""
    rating_fields AS (
        SELECT *, list_transform(string_split(line_text, '::'), lambda piece: trim(piece, ' ' || chr(9))) AS f
        FROM rating_lines),
    parsed_ratings AS (
        SELECT line_id, file_name, line_text,
               TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
               TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts,
               CASE WHEN f = [''] THEN 'blank'
                    WHEN len(f) <> 4 THEN 'field_count'
                    WHEN NOT (f[1] ~ '^[0-9]{{1,18}}$' AND f[2] ~ '^[0-9]{{1,18}}$'
                              AND f[3] ~ '^[0-9]+(\.[0-9]+)?$' AND f[4] ~ '^[0-9]{{1,18}}$') THEN 'bad_number'
                    WHEN rating NOT IN {HALF_STARS} THEN 'bad_rating'
                    WHEN NOT (ts > 0 AND ts < 4294967296) THEN 'bad_ts' END AS reason
        FROM rating_fields),
    accepted AS (SELECT * FROM parsed_ratings WHERE reason IS NULL)"""
