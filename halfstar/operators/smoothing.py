"""Fit trend lines to series of any length using local quadratic regression (LOESS).

Each local fit spans most of its series, and the confidence band needs a fit at every observation. To scale, a series
is sorted into blocks, each with an exact summary (see :mod:`halfstar.operators.local_fits`). A fit then needs raw
observations from only three blocks: the one containing its target and the two at its window boundaries. With a block
size of about the square root of the series length, this also bounds task memory, and shuffle volume stays linear.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import Lookup, attach
from halfstar.operators.local_fits import (
    SUMMARY_NODES,
    WeightedNodes,
    compute_local_fits,
    summarise,
)
from halfstar.runtime import fixed_partitions, materialize, materialize_with_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Smoother defaults: the fraction of observations per local fit, the grid size, and the z-score of the 95% band.
SPAN = 0.75
N_POINTS = 80
BAND_Z = 1.96
# Inputs with at most this many observations in total are not worth splitting into blocks.
ROWS_PER_TASK = 2048

_MIN_DEGREES_OF_FREEDOM = 1e-9

_SUMMARY = "nodes ARRAY<DOUBLE>, counts ARRAY<DOUBLE>, sums ARRAY<DOUBLE>"
_BLOCKS = f"series STRING, size BIGINT, first DOUBLE, last DOUBLE, {_SUMMARY}, x ARRAY<DOUBLE>, y ARRAY<DOUBLE>"
_TASK = ("start", "stop", "own", "left", "right")
_OUTLINES = (
    f"series STRING, block ARRAY<BIGINT>, size ARRAY<BIGINT>, first ARRAY<DOUBLE>, last ARRAY<DOUBLE>, {_SUMMARY}, "
    + ", ".join(f"{name} ARRAY<BIGINT>" for name in _TASK)
)
_LOCAL_FITS = "series STRING, point INT, x DOUBLE, fit DOUBLE, norm DOUBLE, rss DOUBLE, freedom DOUBLE"


def smooth(
    observations: DataFrame,
    span: float = SPAN,
    n_points: int = N_POINTS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Smooth each ``series`` of ``(x, y)`` into ``(series, point, x, fit, lo, hi)`` on an evenly spaced grid.

    Observations with a null ``x`` or ``y`` are dropped, and duplicate ``x`` values are allowed. A fit is null where
    fewer than three distinct ``x`` values have nonzero weight.
    """
    points, metrics = materialize_with_metrics(
        observations.selectExpr("series", "double(x) AS x", "double(y) AS y").dropna(
            subset=["x", "y"]
        ),
        n=F.count("*"),
    )
    smoother = _Smoother(span, n_points, block_rows=2 * math.isqrt(metrics["n"]))
    if metrics["n"] > rows_per_task:
        fits = _fit_by_blocks(points, smoother, metrics["n"])
    else:
        fits = points.groupBy("series").applyInPandas(
            lambda series: smoother.fit_whole(series), _LOCAL_FITS
        )

    sigma = f"IF(sum(freedom) > {_MIN_DEGREES_OF_FREEDOM}, sqrt(sum(rss) / sum(freedom)), NULL)"
    trends = fits.groupBy("series").agg(
        F.expr(
            f"IF(bool_and(point IS NOT NULL OR fit IS NOT NULL), {sigma}, NULL) AS sigma"
        ),
        F.expr(
            "collect_list(struct(point, x, fit, norm)) FILTER (WHERE point IS NOT NULL) AS line"
        ),
    )
    margin = BAND_Z * F.col("sigma") * F.col("norm")
    return trends.select("series", "sigma", F.inline("line")).select(
        "series",
        "point",
        "x",
        "fit",
        (F.col("fit") - margin).alias("lo"),
        (F.col("fit") + margin).alias("hi"),
    )


def _fit_by_blocks(
    points: DataFrame, smoother: _Smoother, n_observations: int
) -> DataFrame:
    n_partitions = min(
        fixed_partitions(points.sparkSession),
        math.ceil(n_observations / smoother.block_rows),
    )
    # The source partition ID is a tiebreaker that lets range partitioning split up duplicate observations.
    sort_keys = "series", "x", "y", "origin"
    partitioned = points.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(n_partitions, *sort_keys)
    raw_blocks = partitioned.sortWithinPartitions(*sort_keys).mapInPandas(
        lambda pdfs: smoother.cut_blocks(pdfs), _BLOCKS
    )
    blocks = materialize(
        raw_blocks.withColumn("block", F.monotonically_increasing_id())
    )
    metadata = (
        blocks.drop("x", "y")
        .groupBy("series")
        .applyInPandas(lambda pdf: smoother.outline(pdf), _OUTLINES)
    )
    metadata_lookup = Lookup.of(metadata, "series")

    required_blocks = (
        metadata_lookup.rows.select("series", "block", F.inline(F.arrays_zip(*_TASK)))
        .withColumn(
            "number", F.explode(F.array_distinct(F.array("own", "left", "right")))
        )
        .withColumn("block", F.expr("block[int(number)]"))
    )
    # The fits are CPU-bound despite the small data size, so small partitions must not be coalesced.
    task_blocks = required_blocks.join(
        blocks.select("block", "x", "y"), "block"
    ).repartition(n_partitions, "series", *_TASK)
    tasks = task_blocks.groupBy("series", *_TASK).agg(
        F.collect_list(F.struct("number", "x", "y")).alias("known")
    )
    enriched_tasks = attach(
        tasks, metadata_lookup.select("size", "first", "last", *WeightedNodes._fields)
    )
    return enriched_tasks.mapInPandas(
        lambda pdfs: smoother.fit_tasks(pdfs), _LOCAL_FITS
    )


class _BlockIndex:
    """Index of a series' sorted blocks, holding each block's ``size`` and its ``first`` and ``last`` x.

    A window is ``n_nearest`` consecutive observations, identified by the rank of the first. It slides forward when
    the target passes the midpoint between the outgoing and the incoming observation.
    """

    def __init__(self, blocks: Mapping[str, np.ndarray], span: float):
        self.size, self.first, self.last = (
            np.asarray(blocks[name]) for name in ("size", "first", "last")
        )
        self.starts = self.size.cumsum() - self.size
        self.n_nearest = max(1, int(min(span, 1) * self.size.sum()))
        self.n_windows = self.size.sum() - self.n_nearest + 1

    def block_of(self, rank: int) -> int:
        return int(np.searchsorted(self.starts, rank, "right")) - 1

    def takes_over_at(self, window: int, get_x: Callable[[int], float]) -> float:
        """Return the target x above which ``window`` replaces the previous one. ``get_x`` maps a rank to its x."""
        if 0 < window < self.n_windows:
            return (get_x(window - 1) + get_x(window + self.n_nearest - 1)) / 2
        return math.inf if window else -math.inf

    def tasks(self) -> Iterator[tuple[int, ...]]:
        """Yield one task per candidate target block for each range of windows with the same two boundary blocks."""
        boundaries = np.concatenate(
            [self.starts, self.starts - self.n_nearest + 1, [self.n_windows]]
        )
        upper_bounds = np.append(self.first[1:], math.inf)
        for start, stop in pairwise(np.unique(boundaries.clip(0, self.n_windows))):
            min_target = self.takes_over_at(
                start, lambda rank: self.first[self.block_of(rank)]
            )
            max_target = self.takes_over_at(
                stop, lambda rank: self.last[self.block_of(rank)]
            )
            for target_block in np.flatnonzero(
                (upper_bounds > min_target) & (self.first <= max_target)
            ):
                yield start, stop, target_block, self.block_of(start), self.block_of(
                    start + self.n_nearest - 1
                )


@dataclass(frozen=True)
class _Smoother:
    span: float
    n_points: int
    block_rows: int

    def fit_whole(self, series: pd.DataFrame) -> pd.DataFrame:
        x, y = series.x.to_numpy(), series.y.to_numpy()
        grid = pd.Series(np.linspace(x.min(), x.max(), self.n_points))
        index = _BlockIndex(
            {"size": [len(x)], "first": [x.min()], "last": [x.max()]}, self.span
        )
        return _build_fit_frame(
            series.series.iloc[0],
            x,
            y,
            grid,
            WeightedNodes.of(x, y),
            x,
            index.n_nearest,
        )

    def cut_blocks(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = []
            for _, series in batch.groupby("series", dropna=False, sort=False):
                n_blocks = math.ceil(len(series) / self.block_rows)
                for x, y in np.array_split(
                    series[["x", "y"]].to_numpy().T, n_blocks, axis=1
                ):
                    blocks.append(
                        (
                            series.series.iloc[0],
                            len(x),
                            x[0],
                            x[-1],
                            *summarise(x, y),
                            x,
                            y,
                        )
                    )
            yield pd.DataFrame(blocks)

    def outline(self, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        metadata = {
            name: np.hstack(blocks[name].to_numpy())
            for name in blocks.columns.drop("series")
        }
        tasks = np.array(list(_BlockIndex(metadata, self.span).tasks())).T
        return pd.DataFrame(
            [{"series": blocks.series.iloc[0], **metadata, **dict(zip(_TASK, tasks))}]
        )

    def fit_tasks(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            self._fit_task(task)
            for batch in batches
            for task in batch.to_dict("records")
        )

    def _fit_task(self, task: dict) -> pd.DataFrame:
        """Fit the observations and grid points in the target block that the task's window range covers."""
        index = _BlockIndex(task, self.span)
        loaded_blocks = {
            block["number"]: np.array([block["x"], block["y"]])
            for block in task["known"]
        }

        def get_x(rank: int) -> float:
            block = index.block_of(rank)
            offset = rank - index.starts[block]
            return (
                loaded_blocks[block][0][offset]
                if block in loaded_blocks
                else (index.last if offset else index.first)[block]
            )

        low, high = (
            index.takes_over_at(task[bound], get_x) for bound in ("start", "stop")
        )
        grid = pd.Series(np.linspace(index.first[0], index.last[-1], self.n_points))
        in_target_block = np.searchsorted(index.first, grid, "right") - 1 == task["own"]
        grid = grid[in_target_block & grid.between(low, high, "right")]
        x, y = loaded_blocks[task["own"]]
        in_range = (x > low) & (x <= high)

        inner_blocks = np.setdiff1d(
            np.arange(task["left"], task["right"]), list(loaded_blocks)
        )
        summaries = WeightedNodes(
            *(
                task[name].reshape(-1, SUMMARY_NODES)[inner_blocks].ravel()
                for name in WeightedNodes._fields
            )
        )
        raw_x, raw_y = np.hstack(list(loaded_blocks.values()))
        nodes = WeightedNodes.united(summaries, WeightedNodes.of(raw_x, raw_y))
        n_nearest = index.n_nearest - index.size[inner_blocks].sum()
        return _build_fit_frame(
            task["series"], x[in_range], y[in_range], grid, nodes, raw_x, n_nearest
        )


def _build_fit_frame(
    series: str | None,
    x: np.ndarray,
    y: np.ndarray,
    grid: pd.Series,
    nodes: WeightedNodes,
    raw_x: np.ndarray,
    n_nearest: int,
) -> pd.DataFrame:
    """Compute local fits at the given observations, to estimate residual variance, and at the indexed grid points."""
    targets = np.append(x, grid)
    padding = np.zeros(len(grid))
    fit, squared_norm, leverage = compute_local_fits(targets, nodes, raw_x, n_nearest)
    return pd.DataFrame(
        {
            "series": series,
            "point": pd.array([*[None] * len(x), *grid.index], "Int32"),
            "x": targets,
            "fit": fit,
            "norm": np.sqrt(squared_norm),
            "rss": np.append((y - fit[: len(x)]) ** 2, padding),
            "freedom": np.append((1 - 2 * leverage + squared_norm)[: len(x)], padding),
        }
    )
