"""DuckDB reference queries for the modelling jobs."""

from halfstar.plans.common_sql import (
    DISTINCT_TAGS,
    FEATURE_CTES,
    KEYS,
    SPLITS,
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

_MODEL_COLUMNS = f"{', '.join(KEYS.values())}, rating"
_PENALTY_GRID = "unnest(range(41)) / 4 AS shared_penalty"


def _model_rows(model_name: str, train_table: str) -> str:
    mean_query = f"""SELECT 'mean' AS term, NULL::VARCHAR AS level, count(*) AS n_ratings, NULL::DOUBLE AS penalty,
                      avg(rating) AS effect FROM {train_table}"""
    effect_queries = (
        f"SELECT '{term}', level::VARCHAR, n, penalty, effect FROM {model_name}_{term}"
        for term in KEYS
    )
    return " UNION ALL ".join([mean_query, *effect_queries])


def _prediction_at_depth(depth: int) -> str:
    return " + ".join(["mean", *(f"{term}_effect" for term in list(KEYS)[:depth])])


_TUNING_CURVE_CTES = f"""
    {SPLITS},
    train_grid AS (SELECT {_MODEL_COLUMNS}, {_PENALTY_GRID} FROM train),
    test_grid AS (SELECT {_MODEL_COLUMNS}, {_PENALTY_GRID} FROM test),
    {model("swept", "train_grid", dict.fromkeys(KEYS, "fit"), fit="shared_penalty")},
    {scored("swept_test", "swept", "test_grid", fit="shared_penalty")},
    curves AS (
        SELECT unnest([1, 2, 3, 4]) AS depth, shared_penalty AS penalty, count(rating) AS n_test,
               unnest([{", ".join(rmse(_prediction_at_depth(depth)) for depth in (1, 2, 3, 4))}]) AS rmse
        FROM (SELECT {_PENALTY_GRID}) LEFT JOIN swept_test USING (shared_penalty) GROUP BY shared_penalty)"""

_CHOSEN_PENALTY_CTES = f"""
    {_TUNING_CURVE_CTES},
    chosen AS MATERIALIZED (
        SELECT depth, ['movie', 'user', 'genres', 'age'][depth] AS term,
               IF(rmse IS NULL, NULL, curves.penalty) AS penalty, rmse,
               max(rmse) FILTER (curves.penalty = 0) OVER (PARTITION BY depth) AS plain_rmse
        FROM curves QUALIFY row_number() OVER (PARTITION BY depth ORDER BY round(rmse, 12), curves.penalty) = 1)"""

_CHOSEN_PENALTY_BY_TERM = {
    term: f"(SELECT penalty FROM chosen WHERE term = '{term}')" for term in KEYS
}
_TUNED_MODEL_CTES = (
    f"{_CHOSEN_PENALTY_CTES}, {model('tuned', 'train', _CHOSEN_PENALTY_BY_TERM)}"
)

PENALTY_SWEEP = build_query(_TUNING_CURVE_CTES, "SELECT * FROM curves")

SELECT_PENALTIES = build_query(_CHOSEN_PENALTY_CTES, "SELECT * FROM chosen")

MODEL_LEADERBOARD = build_query(
    _CHOSEN_PENALTY_CTES,
    """named AS (
        SELECT *, array_to_string(['Movie', 'User', 'Genre', 'Rate Time'][:depth], ' + ') AS terms FROM chosen)""",
    f"""board AS (
        SELECT 1 AS position, 'Just the average' AS method, 0 AS depth, NULL::DOUBLE AS penalty,
               {rmse("SELECT avg(rating) FROM train")} AS rmse
        FROM test
        UNION ALL SELECT 1 + depth, terms || IF(depth = 1, ' Effect', ' Effects') || ' Model', depth, 0, plain_rmse
                  FROM named
        UNION ALL SELECT 5 + depth, 'Regularized ' || terms || ' Effect Model', depth, penalty, rmse FROM named)""",
    "SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 12), position) = 1 AS is_best FROM board",
)

TUNED_FINAL_MODEL = build_query(_TUNED_MODEL_CTES, _model_rows("tuned", "train"))

FINAL_VALIDATION_SCORE = build_query(
    _TUNED_MODEL_CTES,
    scored("scored", "tuned", "validation"),
    f"""SELECT {", ".join(f"{penalty} AS {term}_penalty" for term, penalty in _CHOSEN_PENALTY_BY_TERM.items())},
               count(*) AS n_validation, count(*) - count(prediction) AS n_missing,
               IF(n_missing = 0, {rmse("prediction")}, NULL) AS rmse, {rmse("prediction")} AS scored_rmse,
               rmse < 0.8649 AS meets_target
        FROM scored""",
)

RATINGS_TO_FINAL_SCORE = build_query(
    SPLITS,
    f"""SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test, n_validation,
               (SELECT avg(rating) FROM train) AS train_mean, * EXCLUDE (n_validation)
        FROM ({FINAL_VALIDATION_SCORE})""",
)

CROSS_VALIDATED_PENALTIES = build_query(
    FEATURE_CTES,
    f"""folded AS (
        SELECT {_MODEL_COLUMNS}, ('0x' || md5(concat_ws('|', 755, user_id, movie_id))[:8])::BIGINT % 5 AS fold,
               {_PENALTY_GRID}
        FROM featured)""",
    "other_folds AS (SELECT * FROM (SELECT *, unnest(range(5)) AS tested FROM folded) WHERE tested <> fold)",
    model(
        "folds",
        "other_folds",
        dict.fromkeys(KEYS, "fit % 100"),
        fit="100 * tested + shared_penalty",
    ),
    scored("scored", "folds", "folded", fit="100 * fold + shared_penalty"),
    f"""fold_errors AS (
        SELECT shared_penalty, {rmse("fallback_prediction")} AS rmse FROM scored GROUP BY shared_penalty, fold)""",
    f"""SELECT shared_penalty AS penalty, avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, max(rmse) AS max_rmse,
               count(rmse) > 0 AND row_number() OVER (ORDER BY round(avg(rmse), 12), shared_penalty) = 1 AS is_best
        FROM (SELECT {_PENALTY_GRID}) LEFT JOIN fold_errors USING (shared_penalty) GROUP BY shared_penalty""",
)

PLAIN_EFFECTS = build_query(
    FEATURE_CTES,
    model("plain", "featured", dict.fromkeys(KEYS, "0")),
    f"SELECT * EXCLUDE (penalty) FROM ({_model_rows('plain', 'featured')})",
)

REGULARIZED_EFFECTS = build_query(
    STANDARD_MODEL,
    f"SELECT * EXCLUDE (penalty) FROM ({_model_rows('standard', 'featured')})",
)

REFIT_WITH_FEED = build_query(
    VALID,
    VALID_EVENTS,
    catalogue(),
    "everything AS (SELECT * FROM valid UNION ALL SELECT user_id, movie_id, rating, ts FROM valid_events)",
    featured("featured", "everything"),
    model("refitted", "featured"),
    _model_rows("refitted", "featured"),
)

USER_TAG_INTERACTIONS = build_query(
    STANDARD_MODEL,
    """SELECT user_id, tag, count(*) AS n_ratings, sum(residual) / (count(*) + 4.75) AS effect"""
    f" FROM (SELECT *, unnest({DISTINCT_TAGS}) AS tag FROM standard_left4) GROUP BY user_id, tag",
)

_TERM_VALUES = {
    **{term: f"{term}_effect" for term in KEYS},
    "residual": "rating - prediction",
}

EFFECT_DEPENDENCE = build_query(
    STANDARD_MODEL,
    scored("scored", "standard", "featured"),
    " UNION ALL ".join(
        f"""SELECT '{term_a}' AS term_a, '{term_b}' AS term_b, count(*) AS n_ratings, covar_pop({x}, {y}) AS covariance,
                   IF(least(var_pop({x}), var_pop({y})) >= 1e-12, corr({x}, {y}), NULL) AS correlation,
                   IF(min(rating) < max(rating), covariance / var_pop(rating), NULL) AS variance_share
            FROM scored HAVING count(*) > 0"""
        for term_a, x in _TERM_VALUES.items()
        for term_b, y in _TERM_VALUES.items()
    ),
)

USER_FIT_FROM_BUCKETS = build_query(
    STANDARD_MODEL,
    scored("scored", "standard", "featured"),
    f"""SELECT user_id, count(*) AS n_ratings, any_value(user_effect) AS effect,
               avg(rating - prediction) AS mean_residual, {rmse("prediction")} AS rmse,
               {rmse("mean + movie_effect + genres_effect + age_effect")} AS rmse_without_effect
        FROM scored GROUP BY user_id""",
)

_PRIOR_RATINGS_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_FEATURES = build_query(
    VALID,
    f"""by_movie AS (
        SELECT *, avg(rating) OVER ({_PRIOR_RATINGS_WINDOW}) AS prior_mean, count(*) OVER movie AS n_movie_ratings,
               coalesce((sum(rating) OVER movie - n_movie_ratings * prior_mean) / (n_movie_ratings + 2.25), 0)
                   AS movie_effect
        FROM valid WINDOW movie AS (PARTITION BY movie_id {_PRIOR_RATINGS_WINDOW}))""",
    f"""SELECT * EXCLUDE (movie_effect), count(*) OVER rater AS n_user_ratings, movie_effect,
               coalesce(sum(rating - prior_mean - movie_effect) OVER rater, 0) / (n_user_ratings + 4.75) AS user_effect
        FROM by_movie WINDOW rater AS (PARTITION BY user_id {_PRIOR_RATINGS_WINDOW})""",
)
