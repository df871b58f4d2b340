"""Equal-width histograms as tables."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.runtime import materialize_with_metrics, small_frame

# How far a value may exceed a bin's right edge and still be assigned to it, as a fraction of the bin width.
EDGE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class Bins:
    """Right-closed bins centred on multiples of their width. A width of 0 means a single bin for all values."""

    origin: float
    width: float
    count: int

    @classmethod
    def covering(cls, low: float, high: float, n_bins: int) -> Bins:
        if low == high or n_bins == 1:
            return cls(low, 0.0, 1)
        width = (high - low) / (n_bins - 1)
        return cls(
            width / 2 + math.floor((low - width / 2) / width) * width, width, n_bins
        )

    def index(self, x: Column) -> Column:
        if not self.width:
            return F.lit(0)
        return F.greatest(
            F.ceil((x - self.origin) / self.width - EDGE_TOLERANCE) - 1, F.lit(0)
        ).cast("int")

    def edges(self) -> list[float]:
        return [self.origin + index * self.width for index in range(self.count + 1)]


def histograms(
    df: DataFrame,
    group_col: str,
    value_col: str,
    bins: Mapping[str, int],
    log_scale: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Compute one histogram per group as ``(group_col, bin, lo, hi, n)``, including empty bins.

    ``bins`` maps each value of ``group_col`` to its number of bins. With ``log_scale``, bins have equal width in log
    space, and edges are reported in the original units. ``weight`` names a column of frequency weights. Missing and
    infinite values are excluded, as are non-positive values on a log scale.
    """
    group = F.col(group_col)
    raw = F.col("raw")
    x = F.col("x")
    points = df.select(
        group_col,
        F.col(value_col).cast("double").alias("raw"),
        F.expr(f"bigint({weight or 1}) AS n"),
    )
    points = points.withColumn("x", F.log10(raw) if log_scale else raw).where(
        group.isin(*bins) & (F.abs(x) < math.inf)
    )
    range_exprs = {
        f"range_{index}": F.struct(
            *(
                agg_fn(F.when(group == name, c))
                for c in (x, raw)
                for agg_fn in (F.min, F.max)
            )
        )
        for index, name in enumerate(bins)
    }
    points, ranges = materialize_with_metrics(points, **range_exprs)

    bin_rows, bin_exprs = [], []
    for index, (name, n_bins) in enumerate(bins.items()):
        low, high, *raw_range = ranges[f"range_{index}"]
        if low is None:
            continue
        bin_spec = Bins.covering(low, high, n_bins)
        edges = (
            [10**edge if log_scale else edge for edge in bin_spec.edges()]
            if bin_spec.width
            else raw_range
        )
        bin_rows += [
            (name, i, edges[i], edges[i + 1], 0) for i in range(bin_spec.count)
        ]
        bin_exprs.append(F.when(group == name, bin_spec.index(x)))

    empty_bins = small_frame(
        df.sparkSession,
        bin_rows,
        f"`{group_col}` STRING, bin INT, lo DOUBLE, hi DOUBLE, n BIGINT",
    )
    binned_df = points.select(
        group_col, F.coalesce(*bin_exprs, F.lit(0)).alias("bin"), "n"
    )
    return (
        empty_bins.unionByName(binned_df, allowMissingColumns=True)
        .groupBy(group_col, "bin")
        .agg(F.max("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"))
    )


def histogram(
    df: DataFrame, value_col: str, n_bins: int, log_scale: bool = False
) -> DataFrame:
    """Compute one histogram as ``(bin, lo, hi, n)``, scanning the input once to count each distinct value."""
    counts = (
        df.groupBy(value_col)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_chart", F.lit(value_col))
    )
    return histograms(
        counts, "_chart", value_col, {value_col: n_bins}, log_scale, weight="_copies"
    ).drop("_chart")
