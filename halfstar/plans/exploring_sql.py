"""DuckDB reference queries for the exploratory analysis jobs."""

from halfstar.plans.common_sql import (
    FEATURE_CTES,
    HOLDOUT,
    RATING_DATE,
    SPLITS,
    VALID,
    WEEK,
    build_query,
)
from halfstar.plans.profiling_sql import sampled_cells

_STATS = "count(*) AS n_ratings, avg(rating) AS mean_rating"


def _histograms(points_sql: str, chart_col: str, edge_template: str = "{}") -> str:
    """Build a histogram query. ``points_sql`` must return the chart name, bin count and ``x``."""
    return f"""
        WITH points(chart, bins, x) AS ({points_sql}),
        ranges AS (
            SELECT chart, IF(min(x) = max(x), 1, bins) AS n_bins, (max(x) - min(x)) / (bins - 1) AS w,
                   IF(w = 0, min(x), w / 2 + floor((min(x) - w / 2) / w) * w) AS o
            FROM points GROUP BY chart, bins),
        counts AS (
            SELECT chart, IF(w = 0, 0, greatest(0, ceil((x - o) / w - 1e-8) - 1)) AS bin, count(*) AS n
            FROM points JOIN ranges USING (chart) GROUP BY ALL)
        SELECT chart AS {chart_col}, bin::INT AS bin, {edge_template.format("(o + bin * w)")} AS lo,
               {edge_template.format("(o + (bin + 1) * w)")} AS hi, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(n_bins)) AS bin FROM ranges) LEFT JOIN counts USING (chart, bin)"""


def _rating_histogram(source: str) -> str:
    ratings_sql = f"SELECT 'rating', 10, rating FROM {source}"
    return f"SELECT bin, lo, hi, n FROM ({_histograms(ratings_sql, 'chart')})"


def _dimension_histograms(source: str, agg_expr: str, edge_template: str = "{}") -> str:
    keys = {"movie": "movie_id", "user": "user_id", "genres": "genres"}
    queries = (
        f"SELECT '{name}', 30, {agg_expr} FROM {source} GROUP BY {key}"
        for name, key in keys.items()
    )
    return _histograms(" UNION ALL ".join(queries), "dimension", edge_template)


def _count_histograms(source: str) -> str:
    return _dimension_histograms(source, "log10(count(*))", "10 ** {}")


def _mean_histograms(source: str) -> str:
    return _dimension_histograms(source, "avg(rating)")


def _tag_stats(source: str) -> str:
    return f"""SELECT tag, {_STATS}
               FROM (SELECT rating, unnest(coalesce(string_split(genres, '|'), [NULL])) AS tag FROM {source})
               GROUP BY tag"""


def _weekly_stats(source: str) -> str:
    return f"SELECT {WEEK} AS week, {_STATS} FROM {source} GROUP BY week"


def _age_stats(source: str) -> str:
    return f"SELECT years_after_release, {_STATS} FROM {source} GROUP BY years_after_release"


def _unpivot_series(stats_sql: str, x_expr: str) -> str:
    return f"""SELECT unnest(['n_ratings', 'mean_rating']) AS series, {x_expr} AS x,
                      unnest([n_ratings::DOUBLE, mean_rating]) AS y
               FROM ({stats_sql})"""


def _trends(observations_sql: str, span: float = 0.75) -> str:
    """Build a quadratic LOESS query, solved by Cramer's rule.

    ``observations_sql`` must return the series name, ``x`` and ``y``.
    """
    moments = ", ".join(
        f"sum(w * u ** {power}) OVER target AS m{power}" for power in range(5)
    )
    return f"""
        WITH observed(series, x, y) AS ({observations_sql}),
        targets AS (
            SELECT series, point, first_x + point * ((last_x - first_x) / 79) AS at_x
            FROM (SELECT series, min(x) AS first_x, max(x) AS last_x, unnest(range(80)) AS point
                  FROM observed GROUP BY series)
            UNION ALL SELECT series, -1, x FROM observed),
        placed AS (
            SELECT series, point, at_x, count(*) FILTER (x <= at_x) AS at_place,
                   floor({span}::DOUBLE * count(*)) AS n_nearest
            FROM targets JOIN observed USING (series) GROUP BY ALL),
        distances AS (
            SELECT *, abs(x - at_x) AS d, row_number() OVER (target ORDER BY abs(x - at_x)) AS nearness
            FROM placed
            JOIN (SELECT *, row_number() OVER (PARTITION BY series ORDER BY x) AS place FROM observed) USING (series)
            WHERE abs(place - at_place) <= n_nearest WINDOW target AS (PARTITION BY series, point, at_x)),
        weighted AS (
            SELECT *, IF(d < h, (1 - (d / h) ** 3) ** 3, 0) AS w, IF(d < h, (x - at_x) / h, 0) AS u
            FROM (SELECT *, max(d) FILTER (nearness = n_nearest) OVER (PARTITION BY series, point, at_x) AS h
                  FROM distances)),
        coefficients AS (
            SELECT *, m2 * m4 - m3 * m3 AS c0, m2 * m3 - m1 * m4 AS c1, m1 * m3 - m2 * m2 AS c2,
                   IF(n_positive >= 3, w * (c0 + c1 * u + c2 * u * u) / (c0 * m0 + c1 * m1 + c2 * m2), NULL) AS l
            FROM (SELECT *, {moments}, count(*) FILTER (w > 0) OVER target AS n_positive
                  FROM weighted WINDOW target AS (PARTITION BY series, point, at_x))),
        fits AS (
            SELECT series, point, at_x, sum(l * y) AS fit, sum(l * l) AS l2,
                   sum(l) FILTER (d = 0) AS leverage, max(y) FILTER (d = 0) AS own_y
            FROM coefficients GROUP BY ALL),
        noise AS (
            SELECT series, sum(1 - 2 * leverage + l2) AS freedom,
                   IF(count(fit) = count(*) AND freedom > 1e-9, sqrt(abs(sum((own_y - fit) ** 2) / freedom)), NULL) AS s
            FROM fits WHERE point = -1 GROUP BY series)
        SELECT series, point::INT AS point, at_x AS x, fit,
               fit - 1.96 * s * sqrt(l2) AS lo, fit + 1.96 * s * sqrt(l2) AS hi
        FROM fits JOIN noise USING (series) WHERE point >= 0"""


def _weekly_trends(source: str) -> str:
    return _trends(
        _unpivot_series(_weekly_stats(source), "(week - DATE '1970-01-01')::DOUBLE")
    )


def _daily_trends(source: str) -> str:
    stats_sql = f"SELECT {RATING_DATE} AS day, {_STATS} FROM {source} GROUP BY day"
    return _trends(
        _unpivot_series(stats_sql, "(day - DATE '1970-01-01')::DOUBLE"), span=0.1
    )


def _age_trend(source: str) -> str:
    stats_sql = (
        f"SELECT * FROM ({_age_stats(source)}) WHERE years_after_release IS NOT NULL"
    )
    return _trends(
        f"SELECT 'mean_rating', years_after_release::DOUBLE, mean_rating FROM ({stats_sql})"
    )


def _chart_points(chart: str, series: str, point: str, y: str, subquery: str) -> str:
    return f"""SELECT '{chart}' AS chart, {series} AS series, ({point})::VARCHAR AS point, {y}::DOUBLE AS y
               FROM ({subquery})"""


EXPLORATION_REPORT = build_query(
    HOLDOUT,
    " UNION ALL ".join(
        [
            _chart_points(
                "rating_histogram", "'rating'", "bin", "n", _rating_histogram("dev")
            ),
            _chart_points(
                "rating_count_histograms",
                "dimension",
                "bin",
                "n",
                _count_histograms("dev"),
            ),
            _chart_points(
                "mean_rating_histograms",
                "dimension",
                "bin",
                "n",
                _mean_histograms("dev"),
            ),
            _chart_points(
                "genre_tag_stats",
                "series",
                "x",
                "y",
                _unpivot_series(_tag_stats("dev"), "tag"),
            ),
            _chart_points(
                "weekly_rating_series",
                "series",
                "x",
                "y",
                _unpivot_series(_weekly_stats("dev"), "week"),
            ),
            _chart_points(
                "rating_age_series",
                "series",
                "x",
                "y",
                _unpivot_series(_age_stats("dev"), "years_after_release"),
            ),
            _chart_points(
                "weekly_trends", "series", "point", "fit", _weekly_trends("dev")
            ),
            _chart_points(
                "rating_age_trend", "series", "point", "fit", _age_trend("dev")
            ),
            _chart_points(
                "sparsity_sample",
                "'cells'",
                "user_index || ':' || movie_index",
                "1",
                sampled_cells("dev"),
            ),
        ]
    ),
)

RATING_FREQUENCY = build_query(
    VALID,
    """SELECT rating, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, rating)::INT AS position
       FROM valid GROUP BY rating""",
)

MOVIE_RATING_STATS = build_query(
    FEATURE_CTES, f"SELECT movie_id, title, {_STATS} FROM featured GROUP BY ALL"
)

USER_RATING_STATS = build_query(
    VALID,
    """SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
       FROM valid GROUP BY user_id""",
)

GENRE_STRING_STATS = build_query(
    FEATURE_CTES,
    """SELECT genres, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
       FROM featured GROUP BY genres""",
)

GENRE_TAG_STATS = build_query(FEATURE_CTES, _tag_stats("featured"))

WEEKLY_RATING_SERIES = build_query(VALID, _weekly_stats("valid"))

RATING_AGE_SERIES = build_query(FEATURE_CTES, _age_stats("featured"))

ACTIVE_USER_RATINGS = build_query(
    VALID,
    "SELECT *, count(*) OVER (PARTITION BY user_id) AS n_user_ratings FROM valid QUALIFY n_user_ratings >= 100",
)

SUPPORTED_GROUP_MEANS = build_query(
    FEATURE_CTES,
    f"""SELECT 'user' AS dimension, user_id::VARCHAR AS level, {_STATS}
        FROM featured GROUP BY user_id HAVING n_ratings >= 100
        UNION ALL SELECT 'genres', genres, {_STATS} FROM featured GROUP BY genres HAVING n_ratings >= 1000""",
)

MOVIE_RESIDUAL_STATS = build_query(
    VALID,
    """SELECT movie_id, count(*) AS n_ratings, sum(rating - global_mean) AS residual_sum, global_mean
       FROM (SELECT *, avg(rating) OVER () AS global_mean FROM valid) GROUP BY movie_id, global_mean""",
)

RATING_HISTOGRAM = build_query(VALID, _rating_histogram("valid"))

RATING_COUNT_HISTOGRAMS = build_query(
    FEATURE_CTES, f"SELECT * FROM ({_count_histograms('featured')})"
)

MEAN_RATING_HISTOGRAMS = build_query(
    FEATURE_CTES, f"SELECT * FROM ({_mean_histograms('featured')})"
)

_TRAINING_POINTS = """
    SELECT 'movie_effect', 10, avg(rating) - (SELECT avg(rating) FROM train) FROM train GROUP BY movie_id
    UNION ALL SELECT 'user_mean', 30, avg(rating) FROM train GROUP BY user_id HAVING count(*) >= 100
    UNION ALL SELECT 'genres_mean', 30, avg(rating) FROM train GROUP BY genres HAVING count(*) >= 1000"""

TRAINING_DIAGNOSTIC_HISTOGRAMS = build_query(
    SPLITS, f"SELECT * FROM ({_histograms(_TRAINING_POINTS, 'chart')})"
)

WEEKLY_TRENDS = build_query(VALID, f"SELECT * FROM ({_weekly_trends('valid')})")
DAILY_TRENDS = build_query(VALID, f"SELECT * FROM ({_daily_trends('valid')})")

RATING_AGE_TREND = build_query(
    FEATURE_CTES, f"SELECT * EXCLUDE (series) FROM ({_age_trend('featured')})"
)
