"""Single-task NumPy routines for local quadratic regression with tricube weights (Cleveland and Devlin, 1988)."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_NODES = 12

_WEIGHTS_PER_STEP = 30_000


class WeightedNodes(NamedTuple):
    """Aggregated observations: x values (``nodes``) with their possibly fractional ``counts`` and ``sums`` of y."""

    nodes: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> WeightedNodes:
        return cls.united(cls(x, np.ones(len(x)), y))

    @classmethod
    def united(cls, *node_sets: WeightedNodes) -> WeightedNodes:
        """Merge node sets, aggregating duplicate nodes and dropping those with no observations."""
        nodes, counts, sums = map(np.concatenate, zip(*node_sets))
        unique_nodes, inverse = np.unique(nodes[counts > 0], return_inverse=True)
        return cls(
            unique_nodes,
            np.bincount(inverse, counts[counts > 0]),
            np.bincount(inverse, sums[counts > 0]),
        )


def summarise(x: np.ndarray, y: np.ndarray) -> WeightedNodes:
    """Compress the observations into twelve weighted nodes.

    The summary is exact for any fit where all of them lie on one side of the target and within the bandwidth. There
    the weights are a polynomial of degree 9, so a fit needs only the sums of polynomials of degree 22 in ``x``,
    and of degree 11 times ``y``. Gaussian quadrature nodes (Golub and Welsch, 1969) give both exactly.
    """
    data = WeightedNodes.of(x, y)
    if len(data.nodes) <= SUMMARY_NODES:
        return WeightedNodes(
            *(np.pad(values, (0, SUMMARY_NODES - len(values))) for values in data)
        )
    centre = np.median(data.nodes)
    sqrt_counts = np.sqrt(data.counts)
    basis = sqrt_counts[:, None]
    while basis.shape[1] < SUMMARY_NODES:
        basis = np.linalg.qr(
            np.column_stack([basis, (data.nodes - centre) * basis[:, -1]])
        )[0]
    nodes, eigenvectors = np.linalg.eigh(basis.T * (data.nodes - centre) @ basis)
    sqrt_weights, scaled_y = (
        np.array([sqrt_counts, data.sums / sqrt_counts]) @ basis @ eigenvectors
    )
    return WeightedNodes(
        (centre + nodes).clip(data.nodes[0], data.nodes[-1]),
        sqrt_weights**2,
        sqrt_weights * scaled_y,
    )


def compute_local_fits(
    targets: np.ndarray, data: WeightedNodes, neighbours: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return a three-row array with the fitted value, squared coefficient norm and leverage at each target.

    The bandwidth is the distance to the ``n_nearest``-th closest point in ``neighbours``. Undefined fits are NaN.
    """
    results = [np.zeros((3, 0))]
    batch_size = max(_WEIGHTS_PER_STEP // len(data.nodes), 1)
    for start in range(0, len(targets), batch_size):
        batch = targets[start : start + batch_size, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            results.append(
                _fit_quadratics(
                    batch,
                    data,
                    np.partition(np.abs(neighbours - batch), n_nearest - 1)[
                        :, [n_nearest - 1]
                    ],
                )
            )
    return np.hstack(results)


def _fit_quadratics(
    targets: np.ndarray, data: WeightedNodes, bandwidths: np.ndarray
) -> np.ndarray:
    """Fit a quadratic at each target using weighted orthogonal polynomials.

    Unlike the normal equations, this is numerically stable when the observations are tightly clustered far from the
    target.
    """
    scaled_dist = np.abs(data.nodes - targets) / bandwidths
    kernel = np.where(scaled_dist < 1, 1 - scaled_dist * scaled_dist * scaled_dist, 0.0)
    kernel *= kernel * kernel
    weights = kernel * data.counts
    centre = (weights @ data.nodes / weights.sum(axis=1))[:, None]
    coefficients = np.zeros_like(kernel)
    leverage = 0
    basis = []
    for degree in range(3):
        values = (data.nodes - centre) ** degree
        at_target = (targets - centre) ** degree
        # Run Gram-Schmidt twice to remove lower-degree components left by rounding error in the first pass.
        for prev_values, prev_at_target in basis * 2:
            projection = (weights * values * prev_values).sum(axis=1, keepdims=True)
            values = values - projection * prev_values
            at_target = at_target - projection * prev_at_target
        norm = np.sqrt((weights * values**2).sum(axis=1, keepdims=True))
        basis.append((values / norm, at_target / norm))
        coefficients += kernel * values * (at_target / norm**2)
        leverage += (at_target / norm)[:, 0] ** 2
    results = np.array(
        [coefficients @ data.sums, coefficients**2 @ data.counts, leverage]
    )
    return np.where(np.count_nonzero(kernel, axis=1) >= 3, results, np.nan)
