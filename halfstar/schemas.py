"""Explicit schemas for the input tables. Schema inference is not used."""

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")

RATINGS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIES = "movie_id BIGINT, title STRING, genres STRING"

INPUT_TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "movie_lines": "line_id BIGINT, line_text STRING",
    "rating_archives": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
    "rating_feed": f"event_id BIGINT, {RATINGS}, received_at TIMESTAMP",
    "movie_updates": f"update_id BIGINT, {MOVIES}, withdrawn BOOLEAN, updated_at TIMESTAMP",
    "probe_ratings": f"probe_id BIGINT, {RATINGS}",
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, ts BIGINT",
}
