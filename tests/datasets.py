"""Synthetic input tables for the tests. Much of the text is deliberately malformed."""

from __future__ import annotations

import io
import math
import random
import zipfile
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.schemas import INPUT_TABLES
from tests.brute_force import rating_hash

Tables = dict[str, list[tuple]]

DAY = 86_400
FEED_START = 1_704_067_200

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}

_EDGE_CASE_TITLES = [
    None,
    "",
    "No Year",
    "Range (2005-2007)",
    "\N{NO-BREAK SPACE}Padded (1999)\t",
    "a::b (2001)",
    "Two\nLines (1990)",
]
_EDGE_CASE_GENRES = [None, "", "A|A", "A|", " A|B", "B|A", "360", "Épopée|A"]
_INVALID_RATINGS = [
    (None, 17, 4.0, 1_500_000_000),
    (1, None, 4.0, 1_500_000_000),
    (None, None, None, None),
    *(
        (1, 17, rating, 1_500_000_000)
        for rating in (None, math.nan, math.inf, -0.0, -1.0, 3.3, 5.5)
    ),
    *((2, 17, 4.0, ts) for ts in (None, 0, -1, 2**32, 1_500_000_000_000, 2**63 - 1)),
]
_EDGE_CASE_RATING_LINES = [
    "\N{ZERO WIDTH NO-BREAK SPACE}1::17::4::1500000000",
    "",
    " \t",
    "user::movie::stars::time",
    " 007 ::\t17:: 4.50 ::1500000000 ",
    "1::17::4",
    "1::17::4::1500000000::",
    "1:::17::4::1500000000",
    '1::"17"::4::1500000000',
    "-1::17::4::1500000000",
    "1::17::4e0::1500000000",
    "1::17::4.::1500000000",
    "1::17::٤::1500000000",
    "1234567890123456789::17::4::1500000000",
    "1::17::3.3::0",
    "1::17::4::4294967296",
    "1::17::4::1500000000\N{LINE SEPARATOR}",
]
_EDGE_CASE_MOVIE_LINES = [
    "\N{ZERO WIDTH NO-BREAK SPACE}3::Marked (2000)::A",
    "",
    "movie::title::genres",
    "5::x",
    " 06\t::a::b::c",
    "7",
    "::x::y",
]


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in INPUT_TABLES[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def read_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    ]


def build_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_edge_case_tables() -> Tables:
    """Build small tables with nulls, duplicates, huge and negative IDs, and skew on one user, movie and rating row."""
    rng = random.Random(7)
    user_ids = [-5, 0, 2**40, 2**62 + 1, *range(1, 140)]
    movie_ids = [-3, 2**35, *range(1, 80)]
    titles = [*_EDGE_CASE_TITLES, *(f"Film ({1960 + 3 * i})" for i in range(22))]
    genres = [*_EDGE_CASE_GENRES, "A", "B", "A|B", "C", "B|C"]
    movies = [
        (movie, titles[i % len(titles)], genres[i % len(genres)])
        for i, movie in enumerate(movie_ids[:-3])
    ]
    movies += [(5000, "Never Rated (2020)", "D")]

    def make_rating(user=None, movie=None, start=1_420_000_000, days=1400):
        user = rng.choice(user_ids) if user is None else user
        movie = rng.choice(movie_ids) if movie is None else movie
        half_stars = 3 + movie % 4 + user % 3 + rng.randint(-2, 3)
        return user, movie, min(half_stars, 10) / 2, start + rng.randrange(days * DAY)

    ratings = [make_rating() for _ in range(900)]
    ratings += [
        make_rating(user, movie) for movie in (1, 2, 3, 17) for user in user_ids[:125]
    ]
    ratings += [make_rating(movie=17) for _ in range(400)]
    ratings += [make_rating(7, movie) for movie in movie_ids[6:] * 5]
    ratings += [
        make_rating(1000 + i, 1000 + i + offset) for i in range(40) for offset in (0, 1)
    ]
    ratings += [_find_low_hash_rating()] * 1100 + ratings[:20] + _INVALID_RATINGS
    rng.shuffle(ratings)

    new_ratings = [make_rating(start=FEED_START - 9 * DAY, days=80) for _ in range(200)]
    new_ratings += [
        make_rating(9000, 9000),
        make_rating(9001, 17),
        *ratings[:30],
        *_INVALID_RATINGS,
    ]
    new_ratings += [(1, 1, stars, FEED_START + 90 * DAY) for stars in (5.0, 1.0)]
    feed = [
        (i, *row, utc_datetime(FEED_START + rng.uniform(0, 80 * DAY)))
        for i, row in enumerate(new_ratings)
    ]
    feed += [
        (900 + i, 2, 2, 3.0, FEED_START, utc_datetime(FEED_START + 7 * DAY + i / 1000))
        for i in (0, 1)
    ]
    feed += feed[:10] + feed[-20:] + feed[:1] * 120
    rng.shuffle(feed)

    updated_ids = [1, 2, 3, 17, 6000, 6001, 6002, 6003]
    updates = [
        (
            update_id,
            rng.choice(updated_ids),
            rng.choice(titles),
            rng.choice(genres),
            rng.random() < 0.3,
            updated_at,
        )
        for update_id, updated_at in enumerate(
            utc_datetime(FEED_START + rng.randrange(3) * DAY) for _ in range(30)
        )
    ]
    probe = (
        [make_rating() for _ in range(500)]
        + [make_rating(7) for _ in range(60)]
        + new_ratings[195:]
        + ratings[:5] * 2
    )
    rating_lines = (
        _EDGE_CASE_RATING_LINES
        + ["::".join(map(str, row)) for row in ratings[:900]]
        + _EDGE_CASE_RATING_LINES
    )
    movie_lines = (
        _EDGE_CASE_MOVIE_LINES
        + [f"{m}::{t}::{g}".replace("\n", " ") for m, t, g in movies[4:]]
        + ["9::New::Z"]
    )
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_lines": [
            (line_no, f"part_{line_no % 3}.dat", text)
            for line_no, text in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines)),
        "rating_archives": _make_edge_case_archives(rating_lines, movie_lines),
        "rating_feed": feed,
        "movie_updates": updates,
        "probe_ratings": [(i, *row) for i, row in enumerate(probe)],
        "score_requests": [
            (i, user, movie, ts) for i, (user, movie, _, ts) in enumerate(probe[450:])
        ],
    }


def _find_low_hash_rating() -> tuple:
    """Find a rating with a low hash in both holdout samples, so both quota cutoffs fall among its duplicates."""
    candidates = ((9, 3, 4.0, ts) for ts in count(1_500_000_000))
    return next(
        row
        for row in candidates
        if max(rating_hash(1, row), rating_hash(755, row)) < "1"
    )


def _make_edge_case_archives(
    rating_lines: list[str], movie_lines: list[str]
) -> list[tuple]:
    large_zip = build_zip(
        {
            "a/ratings.dat": "\r\n".join(rating_lines[:700]),
            "a/movies.dat": "\n".join(movie_lines) + "\n",
        }
    )
    stored_zip = build_zip(
        {"ratings.dat": "1::17::4::1500000000\n" * 9, "movies.dat": "17::Lost::Z"},
        zipfile.ZIP_STORED,
    )
    contents = [
        large_zip,
        build_zip(
            {
                "ratings.dat": "\r".join(rating_lines[700:]) + "\r\r",
                "old_ratings.dat": "x",
                "Ratings.dat": "x",
            }
        ),
        build_zip(
            {
                "b/movies.dat": b"17::Bad \xff Byte (2001)::A\n\n",
                "a/movies.dat": "17::Loses::B",
                "ratings.dat": "",
            }
        ),
        large_zip[:-30],
        stored_zip.replace(b"Lost", b"List"),
        None,
        b"",
        b"not a zip file",
        build_zip({}),
        build_zip(
            {"ratings.dat": "1::2::3::4", "notes.txt": "Lost"}, zipfile.ZIP_STORED
        ).replace(b"Lost", b"List"),
    ]
    return [
        (archive_id, f"upload_{archive_id}.zip", content)
        for archive_id, content in enumerate(contents, start=1)
    ]
