"""DuckDB SQL reference queries for the scoring jobs."""

from itertools import combinations, permutations

from halfstar.plans.common_sql import (
    FEATURE_CTES,
    KEYS,
    RATING_DATE,
    SCORED_REQUESTS,
    STANDARD_MODEL,
    STANDARD_PENALTIES,
    VALID_PROBE,
    featured,
    model,
    build_query,
    rmse,
    scored,
)

_PROBE = f"{VALID_PROBE}, {featured('probe', 'valid_probe')}"
_SCORED_PROBE = f"{STANDARD_MODEL}, {_PROBE}, {scored('scored', 'standard', 'probe')}"


def _errors_at_depth(depth: int) -> str:
    effect_columns = [f"{term}_effect" for term in list(KEYS)[:depth]]
    strict_expr = " + ".join(["mean", *effect_columns])
    fallback_expr = " + ".join(
        ["mean", *(f"coalesce({column}, 0)" for column in effect_columns)]
    )
    return f"""
        SELECT {depth} AS depth, count(*) AS n_rows, count(*) - count({strict_expr}) AS n_missing,
               IF(n_missing = 0, {rmse(strict_expr)}, NULL) AS rmse, {rmse(strict_expr)} AS scored_rmse,
               {rmse(fallback_expr)} AS fallback_rmse
        FROM scored"""


def _error_for_order(order: tuple[str, ...]) -> str:
    model_ctes = model(
        "ordered", "featured", {term: STANDARD_PENALTIES[term] for term in order}
    )
    return f"""(
        WITH {model_ctes}, {scored("scored", "ordered", "probe", order)}
        SELECT '{">".join(order)}' AS effect_order, {len(order)} AS n_terms, {rmse("fallback_prediction")} AS rmse
        FROM scored)"""


PREDICT_REQUESTS = build_query(
    SCORED_REQUESTS,
    """SELECT request_id, movie_effect, user_effect, genres_effect, age_effect, prediction, fallback_prediction
       FROM scored""",
)

PROBE_PREDICTIONS = build_query(
    _SCORED_PROBE,
    "SELECT probe_id, rating, fallback_prediction AS baseline FROM scored",
)

SCORE_PROBE_RATINGS = build_query(
    _SCORED_PROBE, " UNION ALL ".join(map(_errors_at_depth, range(5)))
)

ERROR_BY_SUPPORT = build_query(
    _SCORED_PROBE,
    model("plain", "featured", dict.fromkeys(KEYS, "0")),
    scored("plainly_scored", "plain", "probe"),
    """stacked AS (
        SELECT s.rating, p.fallback_prediction AS plain, s.fallback_prediction AS regularized,
               unnest(['movie', 'user']) AS dimension, unnest([s.movie_support, s.user_support]) AS support
        FROM scored s JOIN plainly_scored p USING (probe_id))""",
    f"""SELECT dimension, coalesce((10 ** (length(support::VARCHAR) - 1))::BIGINT, 0) AS min_support,
               count(*) AS n_rows, {rmse("plain")} AS plain_rmse, {rmse("regularized")} AS regularized_rmse
        FROM stacked GROUP BY ALL""",
)

PREDICTION_CALIBRATION = build_query(
    _SCORED_PROBE,
    f"""SELECT floor(2 * fallback_prediction + 0.5) / 2 AS band, count(*) AS n_rows,
               avg(fallback_prediction) AS mean_prediction, avg(rating) AS mean_rating,
               {rmse("fallback_prediction")} AS rmse
        FROM scored GROUP BY band""",
)

LARGEST_PREDICTION_ERRORS = build_query(
    _SCORED_PROBE,
    """SELECT row_number() OVER (ORDER BY round(abs(rating - fallback_prediction), 9) DESC, probe_id)::INT AS position,
              probe_id, user_id, movie_id, title, rating, fallback_prediction AS prediction,
              rating - fallback_prediction AS residual
       FROM scored QUALIFY position <= 100""",
)

USER_RANKING_QUALITY = build_query(
    _SCORED_PROBE,
    """ranked AS (
        SELECT user_id, rating, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS ideal,
               row_number() OVER (PARTITION BY user_id ORDER BY round(fallback_prediction, 9) DESC, probe_id) AS actual
        FROM scored)""",
    """SELECT user_id, count(*) AS n_rows,
              sum(rating / log2(actual + 1)) FILTER (actual <= 10)
              / sum(rating / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
       FROM ranked GROUP BY user_id HAVING n_rows >= 2""",
)

EFFECT_ORDER_COMPARISON = build_query(
    FEATURE_CTES,
    _PROBE,
    " UNION ALL ".join(
        map(_error_for_order, [*permutations(KEYS), *combinations(KEYS, 3)])
    ),
)

YEARLY_BACKTEST = build_query(
    FEATURE_CTES,
    f"dated AS (SELECT *, year({RATING_DATE})::INT AS rating_year FROM featured)",
    """earlier AS (
        SELECT * FROM dated JOIN (SELECT DISTINCT rating_year AS tested FROM dated) ON rating_year < tested)""",
    model("past", "earlier", fit="tested"),
    scored("scored", "past", "dated", fit="rating_year"),
    f"""SELECT rating_year AS test_year, past_mean.n AS n_train, count(*) AS n_test,
               count(*) FILTER (n_unseen > 0) AS n_unseen, {rmse("scored.mean")} AS baseline_rmse,
               {rmse("fallback_prediction")} AS rmse
        FROM scored JOIN past_mean USING (fit) GROUP BY ALL""",
)
