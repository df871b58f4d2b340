"""Brute-force reference implementations of the library's computations, on lists of tuples."""

from __future__ import annotations

import hashlib
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

import numpy as np

HALF_STARS = [half_stars / 2 for half_stars in range(1, 11)]
PENALTY_GRID = [step * 0.25 for step in range(41)]
KEYS = ("movie_id", "user_id", "genres", "age")


class FeaturedRating(NamedTuple):
    user_id: int
    movie_id: int
    rating: float
    ts: int
    genres: str | None
    age: int | None


def valid(ratings: Sequence[tuple]) -> list[tuple]:
    return [
        row
        for row in ratings
        if None not in row and row[2] in HALF_STARS and 0 < row[3] < 2**32
    ]


def rating_hash(seed: int, row: tuple) -> str:
    return hashlib.md5(
        f"{seed}|{row[0]}|{row[1]}|{row[3]}|{int(2 * row[2])}".encode()
    ).hexdigest()


def release_year(title: str | None) -> int | None:
    match = re.fullmatch(r".* \(([0-9 -]*)\)", (title or "").strip())
    if not match:
        return None
    year_text = match[1].split("-")[0] if len(match[1]) > 4 else match[1]
    return (
        int(year_text)
        if re.fullmatch(r" *-?[0-9]+ *", year_text) and int(year_text) < 2**31
        else None
    )


def featured(ratings: Sequence[tuple], movies: Sequence[tuple]) -> list[FeaturedRating]:
    catalogue = {
        movie_id: (genres, release_year(title)) for movie_id, title, genres in movies
    }
    rows = []
    for row in ratings:
        genres, year = catalogue.get(row[1], (None, None))
        age = (
            None
            if year is None
            else datetime.fromtimestamp(row[3], UTC).isocalendar().year - year
        )
        rows.append(FeaturedRating(*row, genres, age))
    return rows


def draw(rows: Sequence[tuple], seed: int, holdout_divisor: int) -> tuple[list, list]:
    """Split rows into training and holdout sets, stratified by rating quartile."""
    edges = sorted(set(np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1])))
    strata = defaultdict(list)
    for row in sorted(rows, key=lambda row: rating_hash(seed, row)):
        strata[max(1, sum(edge < row[2] for edge in edges))].append(row)
    train, holdout = [], []
    for stratum in strata.values():
        n_holdout = -(-len(stratum) // holdout_divisor)
        holdout += stratum[:n_holdout]
        train += stratum[n_holdout:]
    return train, holdout


def split_with_coverage(
    rows: Sequence[FeaturedRating], seed: int, holdout_divisor: int, keys: Sequence[str]
) -> tuple[list, list]:
    train, holdout = draw(rows, seed, holdout_divisor)
    train_levels = {(key, getattr(row, key)) for row in train for key in keys}
    covered = {
        row
        for row in holdout
        if all((key, getattr(row, key)) in train_levels for key in keys)
    }
    return train + [row for row in holdout if row not in covered], [
        row for row in holdout if row in covered
    ]


def split_train_test_validation(
    rows: Sequence[FeaturedRating],
) -> tuple[list, list, list]:
    dev, validation = split_with_coverage(rows, 1, 10, KEYS[:2])
    return *split_with_coverage(dev, 755, 5, KEYS), validation


class Experiment:
    """Fits a separate model on ``train`` for each set of penalties and evaluates it on ``rows``."""

    def __init__(self, train: Sequence[FeaturedRating], rows: Sequence[FeaturedRating]):
        self._ratings = np.array([row.rating for row in [*train, *rows]])
        self._trains = np.arange(len(self._ratings)) < len(train)
        self._levels = [
            np.unique(
                [repr(getattr(row, key)) for row in [*train, *rows]],
                return_inverse=True,
            )[1]
            for key in KEYS
        ]

    def residuals(self, penalties: Sequence[float]) -> np.ndarray:
        """Return each row's residual after the first ``len(penalties)`` effects, or NaN for unseen levels."""
        residuals = self._ratings - self._ratings[self._trains].mean()
        for levels, penalty in zip(self._levels, penalties):
            counts = np.bincount(levels, self._trains)
            sums = np.bincount(levels, np.where(self._trains, residuals, 0))
            residuals = (
                residuals
                - (sums / np.where(counts > 0, counts + penalty, math.nan))[levels]
            )
        return residuals[~self._trains]

    def error(self, penalties: Sequence[float]) -> float:
        """Return the RMSE over the rows that have a prediction."""
        return math.sqrt(np.nanmean(self.residuals(penalties) ** 2))


def fitted(
    train: Sequence[FeaturedRating], penalties: Sequence[float]
) -> Callable[[FeaturedRating], float]:
    """Fit a model on ``train`` and return its prediction function. Unseen levels contribute zero."""
    mean, effects = np.mean([row.rating for row in train]), {}

    def predict(row: FeaturedRating) -> float:
        return mean + sum(effects.get((key, getattr(row, key)), 0) for key in KEYS)

    for key, penalty in zip(KEYS, penalties):
        residuals = defaultdict(list)
        for row in train:
            residuals[key, getattr(row, key)].append(row.rating - predict(row))
        effects |= {
            level: sum(values) / (len(values) + penalty)
            for level, values in residuals.items()
        }
    return predict


def extract_zip(content: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None


def read_archive_lines(archives: Sequence[tuple]) -> list[tuple]:
    lines = []
    for archive_id, _, content in archives:
        for name, data in (extract_zip(content) or {}).items():
            if name.split("/")[-1] in ("ratings.dat", "movies.dat"):
                numbered_lines = enumerate(data.splitlines(), start=1)
                lines += [
                    (archive_id, name, line_no, line.decode(errors="replace"))
                    for line_no, line in numbered_lines
                ]
    return lines


def expected_ingested_rows(archives: Sequence[tuple]) -> list[tuple]:
    """Return ``(archive_id, user_id, movie_id, rating, ts, title, genres)`` for each valid rating line."""
    movies, ratings = {}, []
    field_patterns = ("[0-9]{1,18}", "[0-9]{1,18}", r"[0-9]+(\.[0-9]+)?", "[0-9]{1,18}")
    for archive_id, member, _, text in sorted(read_archive_lines(archives)):
        fields = [field.strip(" \t") for field in text.split("::")]
        if member.endswith("movies.dat"):
            if re.fullmatch(field_patterns[0], fields[0]):
                movies[int(fields[0])] = (*text.split("::", 2), "", "")[1:3]
        elif len(fields) == 4 and all(map(re.fullmatch, field_patterns, fields)):
            row = int(fields[0]), int(fields[1]), float(fields[2]), int(fields[3])
            ratings += [(archive_id, *valid_row) for valid_row in valid([row])]
    return [(*row, *movies.get(row[2], (None, None))) for row in ratings]


def expected_study_result(archives: Sequence[tuple]) -> tuple:
    rows = expected_ingested_rows(archives)
    train, test, validation = split_train_test_validation(
        featured([row[1:5] for row in rows], [(row[2], *row[5:]) for row in rows])
    )
    test_experiment = Experiment(train, test)
    validation_experiment = Experiment(train, validation)
    penalties = [
        min(
            PENALTY_GRID,
            key=lambda penalty: round(test_experiment.error([penalty] * n_terms), 12),
        )
        for n_terms in (1, 2, 3, 4)
    ]
    n_missing = int(np.isnan(validation_experiment.residuals(penalties)).sum())
    rmse = validation_experiment.error(penalties)
    split_stats = (
        len(train),
        len(test),
        len(validation),
        np.mean([row.rating for row in train]),
    )
    return (
        *split_stats,
        *penalties,
        n_missing,
        *((None, rmse, None) if n_missing else (rmse, rmse, rmse < 0.8649)),
    )


def solve_ridge(
    design: np.ndarray, targets: Sequence[float], penalties: Sequence[float]
) -> np.ndarray:
    return np.linalg.solve(design.T @ design + np.diag(penalties), design.T @ targets)
