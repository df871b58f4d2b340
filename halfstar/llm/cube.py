"""The cube method of balanced sampling (Deville and Tillé, 2004), applied to one bounded cell of documents.

Inclusion probabilities follow a random walk to 0 or 1 within the null space of two balancing constraints. This
preserves each document's probability in expectation and keeps the expected row count and total size constant. Each
document represents ``n_rows`` rows, usually one, whose mean size is given in ``sizes``.
"""

from __future__ import annotations

from itertools import product

import numpy as np

LANDING_UNITS = 8

_N_CONSTRAINTS = 2
_ROUNDING_TOLERANCE = 1e-9
# In the landing phase, a size error of this fraction of the mean document size costs as much as being off by one row.
_SIZE_TOLERANCE = 0.02


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, n_rows: np.ndarray, rng: np.random.Generator
) -> None:
    """Move probabilities to 0 or 1 in place until at most ``LANDING_UNITS`` are undecided.

    Documents must be sorted by ascending total size. Each triple has one degree of freedom and moves along it until one
    probability reaches 0 or 1; all triples are updated at once. The largest documents are left for the landing phase
    because they can only be balanced against each other.
    """
    while len(units := undecided_indices(probs)) > LANDING_UNITS:
        n_triples = (len(units) - LANDING_UNITS + _N_CONSTRAINTS) // 3
        triples = units[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = 1, -1, 0
        direction /= n_rows[triples]
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = probs[triples] + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, n_rows: np.ndarray, rng: np.random.Generator
) -> None:
    """Round the remaining probabilities in place, sampling from all roundings weighted by likelihood and balance."""
    units = undecided_indices(probs)
    if not len(units):
        return
    unit_probs = probs[units]
    unit_sizes = sizes[units]
    roundings = np.array(list(product((0.0, 1.0), repeat=len(units))))
    errors = (roundings - unit_probs) * n_rows[units]
    imbalance = (
        errors.sum(axis=1) ** 2
        + (errors @ unit_sizes / (_SIZE_TOLERANCE * unit_sizes.mean() or 1)) ** 2
    )
    log_likelihood = roundings @ np.log(unit_probs / (1 - unit_probs))
    probs[units] = roundings[
        np.argmax(log_likelihood - imbalance + rng.gumbel(size=len(roundings)))
    ]


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple inside the unit cube."""
    distance = np.where(direction > 0, 1 - probs, probs)
    return np.divide(
        distance,
        np.abs(direction),
        out=np.full_like(distance, np.inf),
        where=direction != 0,
    ).min(axis=1)
