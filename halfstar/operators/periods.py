"""Time-range filters for data skipping on history tables.

History is written roughly in time order, and an incoming batch covers only a few days. A filter on those days is
pushed down to the Parquet scan, which uses min/max statistics to skip other row groups and pages. No index or special
layout is needed, and a late-arriving row adds one period to the scan instead of all the years since.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PERIODS = 64

# Time buckets span about 18 hours. Out-of-range timestamps are clamped to the outer two to bound the bucket count.
_CELL_BITS = 16
_LAST_CELL = 1 << (32 - _CELL_BITS)

type Period = tuple[int, int]


def build_period_filter(
    df: DataFrame, ts_col: str, max_periods: int = MAX_PERIODS
) -> Column:
    """Build a predicate on ``ts_col`` (epoch seconds) matching all of ``df``, including null and out-of-range values.

    The predicate has at most ``max_periods`` periods. If there are more, the closest are merged, so no row is missed.
    """
    bucket = F.least(
        F.greatest(F.shiftright(ts_col, _CELL_BITS), F.lit(-1)), F.lit(_LAST_CELL)
    )
    bounds = (
        df.groupBy(F.isnull(ts_col), bucket)
        .agg(F.min(ts_col).alias("first"), F.max(ts_col).alias("last"))
        .collect()
    )
    periods = sorted((row.first, row.last) for row in bounds if row.first is not None)
    condition = F.expr(
        _in_periods_sql(ts_col, merge_nearest_periods(periods, max_periods))
        if periods
        else "false"
    )
    return condition | F.isnull(ts_col) if len(periods) < len(bounds) else condition


def merge_nearest_periods(periods: Sequence[Period], max_periods: int) -> list[Period]:
    """Merge ascending ``periods`` into at most ``max_periods``, keeping the widest gaps to minimize total length."""
    gap_indices = sorted(
        range(1, len(periods)), key=lambda i: periods[i - 1][1] - periods[i][0]
    )
    split_points = [0, *sorted(gap_indices[: max_periods - 1]), len(periods)]
    return [
        (periods[start][0], periods[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]


def _in_periods_sql(ts_col: str, periods: Sequence[Period]) -> str:
    """Build the SQL predicate as a binary tree of range checks, so each row needs O(log n) comparisons."""
    range_sql = f"`{ts_col}` >= {periods[0][0]}L AND `{ts_col}` <= {periods[-1][1]}L"
    if len(periods) == 1:
        return range_sql
    mid = len(periods) // 2
    return f"{range_sql} AND (({_in_periods_sql(ts_col, periods[:mid])}) OR ({_in_periods_sql(ts_col, periods[mid:])}))"
