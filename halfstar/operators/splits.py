"""Exact, deterministic, stratified splits of valid ratings.

Ratings are stratified by quartile. In each stratum the rows with the lowest seeded hashes are held out, so input
order and partitioning don't matter. The rows are never sorted or shuffled: counting passes find each stratum's
cutoff hash, and rows are then flagged by comparing their hash with that cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.hashing import hex_prefix_to_int, rating_hash
from halfstar.functions.literals import sql_lookup
from halfstar.functions.validity import is_valid_rating
from halfstar.operators.coverage import repair_coverage
from halfstar.operators.selection import (
    MAX_LISTED_VALUES,
    SUB_RANGES,
    Span,
    locate_rank,
    narrow_to_ranks,
    quantile_ranks,
)
from halfstar.runtime import materialize, materialize_columnar, observe_metrics

# A row's draw value is its hash prefix as an integer. It determines row order except for rare collisions.
_DRAW_HEX_DIGITS = 7
_N_DRAW_VALUES = 16**_DRAW_HEX_DIGITS

_STRATUM_QUANTILES = (0, 0.25, 0.5, 0.75, 1)
_BAND_STANDARD_ERRORS = 10

# Optional callback for invalid rows. With it, a split accepts raw ratings, avoiding a second scan to find those rows.
type SetAside = Callable[[DataFrame], object] | None


@dataclass(frozen=True)
class Holdout:
    """The fraction of each stratum to hold out, and the keys whose values must also occur in the remaining rows."""

    seed: int
    share: float
    covered_keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError(
                f"The held-out share must lie between 0 and 1, not {self.share}"
            )

    def quota(self, n_rows: int) -> int:
        """Return ``share * n_rows`` rounded up, using exact arithmetic: with floats, 7% of 100 rows would be 8."""
        return math.ceil(Fraction(str(self.share)) * n_rows)


# The study's two holdouts: 10% for final validation, then 20% of the remainder for tuning.
VALIDATION = Holdout(seed=1, share=0.1, covered_keys=("movie_id", "user_id"))
TEST = Holdout(
    seed=755,
    share=0.2,
    covered_keys=("movie_id", "user_id", "genres", "years_after_release"),
)


def stratified_split(ratings: DataFrame, holdout: Holdout) -> DataFrame:
    """Add ``stratum`` and a ``held_out`` flag that is true for exactly the quota of each stratum."""
    sampler = _StratifiedSampler(ratings, [holdout])
    return sampler.draw(sampler.rows, holdout).select(
        *ratings.columns, "stratum", "held_out"
    )


def split_two_ways(
    ratings: DataFrame, validation: Holdout = VALIDATION, set_aside: SetAside = None
) -> DataFrame:
    """Add ``split``: 'validation' for held-out rows whose keys are covered, and 'dev' for all others."""
    sampler = _StratifiedSampler(ratings, [validation], set_aside)
    flagged = repair_coverage(
        sampler.draw(sampler.rows, validation), validation.covered_keys
    )
    return flagged.select(
        *ratings.columns, F.expr("IF(held_out, 'validation', 'dev') AS split")
    )


def split_three_ways(
    ratings: DataFrame,
    validation: Holdout = VALIDATION,
    test: Holdout = TEST,
    set_aside: SetAside = None,
) -> DataFrame:
    """Add ``split``: 'validation' as in :func:`split_two_ways`, with the rest divided into 'test' and 'train'."""
    sampler = _StratifiedSampler(ratings, [validation, test], set_aside)
    validation_flagged = repair_coverage(
        sampler.draw(sampler.rows, validation), validation.covered_keys
    )
    dev_flagged = validation_flagged.withColumn("_dev", ~F.col("held_out"))
    test_flagged = repair_coverage(
        sampler.draw(dev_flagged, test, among="_dev"), test.covered_keys
    )
    split = F.expr(
        "CASE WHEN NOT _dev THEN 'validation' WHEN held_out THEN 'test' ELSE 'train' END AS split"
    )
    return test_flagged.select(*ratings.columns, split)


def select_split(labelled: DataFrame, split: str) -> DataFrame:
    return labelled.where(F.col("split") == split).drop("split")


def compute_stratum_edges(rating_counts: Mapping[float, int]) -> list[float]:
    """Return the distinct quartiles, excluding the min and max rating. Each edge is an inclusive upper bound."""
    counts = sorted(rating_counts.items())
    n_rows = sum(rating_counts.values())

    def quantile(probability: float) -> float:
        lower, upper, weight = quantile_ranks(n_rows, probability)
        return (1 - weight) * locate_rank(counts, lower)[0] + weight * locate_rank(
            counts, upper
        )[0]

    return sorted(set(map(quantile, _STRATUM_QUANTILES)))[1:-1] if counts else []


class _StratifiedSampler:
    """Samples from ratings materialized with a row ID and one draw value per holdout, to avoid rehashing each pass."""

    def __init__(
        self,
        ratings: DataFrame,
        holdouts: Sequence[Holdout],
        set_aside: SetAside = None,
    ):
        self._lots = {
            holdout.seed: f"_lot_{index}" for index, holdout in enumerate(holdouts)
        }
        is_valid = is_valid_rating().eqNullSafe(True) if set_aside else F.lit(True)
        draw_cols = {
            name: F.when(
                is_valid,
                hex_prefix_to_int(rating_hash(seed), _DRAW_HEX_DIGITS).cast("int"),
            )
            for seed, name in self._lots.items()
        }
        hashed, metrics = observe_metrics(
            ratings.withColumns(
                {
                    "_serial": F.monotonically_increasing_id(),
                    **draw_cols,
                    "takes_part": is_valid,
                }
            ),
            n_rows=F.count_if("takes_part"),
        )
        materialized = materialize_columnar(hashed, ["takes_part"] if set_aside else [])
        if set_aside:
            set_aside(materialized.where("NOT takes_part").select(*ratings.columns))
        self.rows = materialized.where("takes_part").drop("takes_part")
        self._n_rows = metrics.get["n_rows"]

    def draw(self, df: DataFrame, holdout: Holdout, among: str = "true") -> DataFrame:
        """Set ``stratum`` and ``held_out`` for rows matching the predicate ``among``; the flag is null otherwise."""
        draw_col = self._lots[holdout.seed]
        counts = self._count_lots(df.where(among), draw_col, holdout.share)
        edges = compute_stratum_edges(counts.groupby("rating")["n"].sum().to_dict())
        boundaries = [
            _find_quota_boundary(int(stratum), buckets, holdout)
            for stratum, buckets in counts.groupby(
                1 + np.searchsorted(edges, counts["rating"])
            )
        ]
        stratified = df.withColumn(
            "stratum",
            F.expr(" + ".join(["1", *(f"int(rating > {e}D)" for e in edges)])),
        )
        eligible = stratified.where(among)
        cutoffs = narrow_to_ranks(
            eligible.selectExpr("stratum AS group", f"{draw_col} AS value"), boundaries
        )
        held_out = F.expr(f"{draw_col} <= {_stratum_cutoff_sql(cutoffs, 'INT')}")

        if tied_cutoffs := [(span, rank) for span, rank in cutoffs if rank < span.size]:
            # The cutoff falls among rows with equal draw values. Break ties by full hash, then row ID for duplicates.
            is_tied = F.expr(f"{draw_col} = {_stratum_cutoff_sql(tied_cutoffs, 'INT')}")
            tiebreaker = F.when(
                is_tied,
                F.concat(rating_hash(holdout.seed), F.lpad(F.hex("_serial"), 16, "0")),
            )
            ties = materialize(
                eligible.where(is_tied).select(
                    F.col("stratum").alias("group"), tiebreaker.alias("value")
                )
            )
            tie_ranges = [
                (replace(span, low="0", high="g"), rank) for span, rank in tied_cutoffs
            ]
            tiebreaker_cutoff = F.expr(
                _stratum_cutoff_sql(narrow_to_ranks(ties, tie_ranges), "STRING")
            )
            held_out = F.coalesce(tiebreaker <= tiebreaker_cutoff, held_out)
        return stratified.withColumn("held_out", F.when(F.expr(among), held_out))

    def _count_lots(
        self, eligible: DataFrame, draw_col: str, share: float
    ) -> pd.DataFrame:
        """Count rows by rating and draw-value bucket, using a bounded number of buckets.

        Draw values are uniform, so a cutoff almost always falls in a narrow band around ``share`` of their range.
        Fine-grained buckets inside that band usually determine the cutoff; each side of it gets a single bucket.
        """
        margin = _BAND_STANDARD_ERRORS * math.sqrt(
            share * (1 - share) / max(self._n_rows, 1)
        )
        lower, upper = (
            round((share + sign * margin) * _N_DRAW_VALUES) for sign in (-1, 1)
        )
        width = (
            1
            if 2 * margin * self._n_rows <= MAX_LISTED_VALUES
            else (upper - lower) // SUB_RANGES + 1
        )
        return (
            eligible.groupBy(
                "rating",
                F.expr(
                    f"least(greatest({draw_col}, {lower}), {upper}) DIV {width} AS bucket"
                ),
            )
            .agg(
                F.min(draw_col).alias("low"),
                F.max(draw_col).alias("high"),
                F.count("*").alias("n"),
            )
            .toArrow()
            .to_pandas()
        )


def _find_quota_boundary(
    stratum: int, counts: pd.DataFrame, holdout: Holdout
) -> tuple[Span, int]:
    """Return the bucket containing a stratum's cutoff and the number of its rows to hold out."""
    buckets = counts.groupby("bucket").agg({"low": "min", "high": "max", "n": "sum"})
    spans = (
        (Span(stratum, low, high, n), n)
        for low, high, n in buckets.itertuples(index=False)
    )
    return locate_rank(spans, holdout.quota(int(buckets["n"].sum())))


def _stratum_cutoff_sql(cutoffs: Sequence[tuple[Span, int]], result_type: str) -> str:
    return sql_lookup(
        "stratum", {span.group: span.low for span, _ in cutoffs}, result_type
    )
