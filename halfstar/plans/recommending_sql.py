"""DuckDB SQL reference queries for the recommendation jobs."""

from halfstar.plans.common_sql import (
    DISTINCT_TAGS,
    FEATURE_CTES,
    STANDARD_MODEL,
    VALID,
    VALID_PROBE,
    featured,
    build_query,
    scored,
)

_SHRUNK_MEANS = f"""
    {FEATURE_CTES},
    shrunk AS (
        SELECT movie_id, title, genres, count(*) AS n_ratings, avg(rating) AS mean_rating,
               m + sum(rating - m) / (count(*) + 2.25) AS shrunk_mean
        FROM (SELECT *, avg(rating) OVER () AS m FROM featured) GROUP BY movie_id, title, genres, m)"""

BEST_AND_WORST_MOVIES = build_query(
    _SHRUNK_MEANS,
    """SELECT side, row_number() OVER (PARTITION BY side ORDER BY direction * round(shrunk_mean, 9), movie_id)::INT
                    AS position,
              movie_id, title, n_ratings, mean_rating, shrunk_mean
       FROM (SELECT *, unnest(['best', 'worst']) AS side, unnest([-1, 1]) AS direction FROM shrunk)
       QUALIFY position <= 25""",
)

TOP_MOVIES_PER_TAG = build_query(
    _SHRUNK_MEANS,
    f"""SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY round(shrunk_mean, 9) DESC, movie_id)::INT AS position,
               movie_id, title, n_ratings, shrunk_mean
        FROM (SELECT *, unnest({DISTINCT_TAGS}) AS tag FROM shrunk) QUALIFY position <= 10""",
)

_SIMILARITIES = """
    cells AS (
        SELECT user_id, movie_id, avg(rating) - user_mean AS cell
        FROM (SELECT *, avg(rating) OVER (PARTITION BY user_id) AS user_mean FROM valid)
        GROUP BY user_id, movie_id, user_mean QUALIFY count(*) OVER (PARTITION BY movie_id) >= 100),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
               sum(a.cell * b.cell) / sqrt(sum(a.cell ** 2) * sum(b.cell ** 2)) * n_common / (n_common + 100)
                   AS similarity
        FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id HAVING n_common >= 5 AND least(sum(a.cell ** 2), sum(b.cell ** 2)) >= 1e-12)"""

SIMILAR_MOVIES = build_query(
    VALID,
    _SIMILARITIES,
    """SELECT movie_id,
              row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT
                  AS position,
              neighbour_id, n_common, similarity
       FROM pairs QUALIFY position <= 10""",
)

RECOMMEND_UNRATED_MOVIES = build_query(
    STANDARD_MODEL,
    """offered AS (
        SELECT movie_id, (SELECT max(ts) FROM valid) AS ts FROM movies SEMI JOIN valid USING (movie_id))""",
    featured("candidates", "offered"),
    scored("scored", "standard", "candidates", ("movie", "genres", "age")),
    """ranking AS (
        SELECT movie_id, fallback_prediction,
               row_number() OVER (ORDER BY round(movie_effect + genres_effect + coalesce(age_effect, 0), 9) DESC,
                                           movie_id) AS place
        FROM scored)""",
    """unrated AS (
        SELECT u.level AS user_id, place, movie_id, fallback_prediction + u.effect AS prediction
        FROM standard_user u JOIN ranking ON place <= u.n + 10
        WHERE NOT EXISTS (SELECT 1 FROM valid WHERE user_id = u.level AND movie_id = ranking.movie_id))""",
    """SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS position, movie_id, prediction
       FROM unrated QUALIFY position <= 10""",
)

NEIGHBOURHOOD_PREDICTIONS = build_query(
    STANDARD_MODEL,
    _SIMILARITIES,
    VALID_PROBE,
    featured("probe", "valid_probe"),
    scored("baselines", "standard", "probe"),
    scored("history", "standard", "featured"),
    """residuals AS (
        SELECT user_id, movie_id AS neighbour_id, avg(rating - prediction) AS residual FROM history GROUP BY ALL)""",
    """neighbours AS (
        SELECT probe_id, similarity, residual
        FROM probe JOIN residuals USING (user_id) JOIN pairs USING (movie_id, neighbour_id)
        WHERE round(similarity, 9) > 0
        QUALIFY row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, neighbour_id) <= 10)""",
    """SELECT probe_id, rating, fallback_prediction AS baseline, count(similarity)::INT AS n_neighbours,
              baseline + coalesce(sum(similarity * residual) / (sum(similarity) + 0.5), 0) AS prediction
       FROM baselines LEFT JOIN neighbours USING (probe_id) GROUP BY probe_id, rating, baseline""",
)

RECOMMENDATION_HIT_RATES = build_query(
    VALID,
    VALID_PROBE,
    "raters AS (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id)",
    """popularity AS (
        SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
        FROM valid SEMI JOIN movies USING (movie_id) GROUP BY movie_id)""",
    f"""lists AS (
        SELECT 'effects' AS method, user_id, position, movie_id FROM ({RECOMMEND_UNRATED_MOVIES})
        UNION ALL
        SELECT 'popular', user_id, row_number() OVER (PARTITION BY user_id ORDER BY place), movie_id
        FROM (SELECT * FROM raters JOIN popularity ON place <= n + 10) ANTI JOIN valid USING (user_id, movie_id))""",
    """liked AS (
        SELECT DISTINCT user_id, movie_id
        FROM valid_probe SEMI JOIN raters USING (user_id) SEMI JOIN popularity USING (movie_id)
                         ANTI JOIN valid USING (user_id, movie_id)
        WHERE rating >= 4)""",
    "cuts AS (SELECT method, unnest(range(1, 11))::INT AS k FROM (VALUES ('effects'), ('popular')) methods(method))",
    "shown AS (SELECT * FROM cuts JOIN lists USING (method) WHERE position <= k)",
    """per_user AS (
        SELECT method, k, user_id, count(*) AS n_liked, count(position) AS hits
        FROM (SELECT * FROM cuts, liked) LEFT JOIN shown USING (method, k, user_id, movie_id) GROUP BY ALL)""",
    "variety AS (SELECT method, k, count(DISTINCT movie_id) AS n_movies FROM shown GROUP BY ALL)",
    """SELECT method, k, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
              avg(hits / k) AS mean_precision, avg(hits / n_liked) AS mean_recall, avg(sign(hits)) AS hit_rate,
              coalesce(max(n_movies), 0) AS n_movies_shown
       FROM cuts LEFT JOIN per_user USING (method, k) LEFT JOIN variety USING (method, k) GROUP BY method, k""",
)
