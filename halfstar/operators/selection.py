"""Exact order statistics without sorting or shuffling the data.

Each pass builds a histogram with a few thousand buckets over the range containing the target rank, then narrows to
the bucket that contains it. Only the histogram leaves the executors, and a trillion rows take about four passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_double, sql_literal

_HEX_DIGITS_PER_PASS = 3
SUB_RANGES = 16**_HEX_DIGITS_PER_PASS
MAX_LISTED_VALUES = 4 * SUB_RANGES

Item = TypeVar("Item")


@dataclass(frozen=True)
class Span:
    """An inclusive value range from ``low`` to ``high`` that contains ``size`` rows of one group."""

    group: Any
    low: Any
    high: Any
    size: int


def locate_rank(counts: Iterable[tuple[Item, int]], rank: int) -> tuple[Item, int]:
    """Given ordered (item, count) pairs, return the item containing the 1-based ``rank`` and the rank within it."""
    for item, count in counts:
        if rank <= count:
            return item, rank
        rank -= count
    raise IndexError("The rank lies beyond the last row")


def quantile_ranks(n_values: int, probability: float) -> tuple[int, int, float]:
    """Return the lower and upper 1-based ranks of a linearly interpolated quantile, and the upper rank's weight."""
    position = probability * (n_values - 1)
    return (
        math.floor(position) + 1,
        math.ceil(position) + 1,
        position - math.floor(position),
    )


def narrow_to_ranks(
    df: DataFrame, targets: Sequence[tuple[Span, int]]
) -> list[tuple[Span, int]]:
    """Narrow each span to the value at its 1-based target rank, and return it with the rank among tied rows.

    ``df`` has the columns ``group`` and ``value``. Values must be numbers or fixed-length hexadecimal strings.
    Spans in the same group must be equal or disjoint.
    """
    searches = list(targets)
    while active_spans := list(
        dict.fromkeys(span for span, _ in searches if span.low != span.high)
    ):
        sub_spans = _subdivide(df, active_spans)
        searches = [
            (
                locate_rank(((sub, sub.size) for sub in sub_spans[span]), rank)
                if span in active_spans
                else (span, rank)
            )
            for span, rank in searches
        ]
    return searches


def exact_quantiles(
    df: DataFrame, spans: Sequence[Span], probabilities: Sequence[float]
) -> dict[Any, list[float]]:
    """Compute linearly interpolated quantiles for each group, given a span covering all its values."""
    ranks = [
        (span, *quantile_ranks(span.size, p)) for span in spans for p in probabilities
    ]
    targets = [
        (span, rank) for span, lower, upper, _ in ranks for rank in (lower, upper)
    ]
    rank_values = {
        target: span.low
        for target, (span, _) in zip(targets, narrow_to_ranks(df, targets))
    }
    quantiles = defaultdict(list)
    for span, lower, upper, weight in ranks:
        quantiles[span.group].append(
            (1 - weight) * rank_values[span, lower] + weight * rank_values[span, upper]
        )
    return dict(quantiles)


def _subdivide(df: DataFrame, spans: Sequence[Span]) -> Mapping[Span, list[Span]]:
    """Split each span into sorted, non-empty sub-ranges in one pass over the data."""
    predicates = [
        f"group = {sql_literal(span.group)} AND value >= {sql_literal(span.low)} AND value <= {sql_literal(span.high)}"
        for span in spans
    ]
    span_cases = " ".join(
        f"WHEN {pred} THEN {index}" for index, pred in enumerate(predicates)
    )
    sub_range_cases = " ".join(
        f"WHEN {pred} THEN {_sub_range_sql(span)}"
        for span, pred in zip(spans, predicates)
    )
    histogram_df = (
        df.where(" OR ".join(predicates))
        .groupBy(
            F.expr(f"CASE {span_cases} END AS span"),
            F.expr(f"CASE {sub_range_cases} END AS sub_range"),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
    )
    sub_spans = defaultdict(list)
    for row in sorted(histogram_df.toArrow().to_pylist(), key=lambda row: row["low"]):
        span = spans[row["span"]]
        sub_spans[span].append(Span(span.group, row["low"], row["high"], row["size"]))
    return sub_spans


def _sub_range_sql(span: Span) -> str:
    """Build SQL for a bucket key that is non-decreasing in ``value`` and differs between the span's endpoints."""
    if span.size <= MAX_LISTED_VALUES:
        return "value"
    if isinstance(span.low, str):
        return f"left(value, {len(commonprefix([span.low, span.high])) + _HEX_DIGITS_PER_PASS})"
    # Scale before subtracting to avoid overflow for values of any magnitude.
    scale = 2.0 ** (math.frexp(max(abs(span.low), abs(span.high)))[1] - 1)
    low, high = span.low / scale, span.high / scale
    return f"rint((value / {sql_double(scale)} - {sql_double(low)}) * {sql_double(SUB_RANGES / (high - low))})"
