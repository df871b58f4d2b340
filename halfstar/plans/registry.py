"""Registry for looking up built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from halfstar.plans import exploring, loading, modelling, profiling, splitting, updating

JOB_MODULES = (
    loading,
    profiling,
    exploring,
    splitting,
    modelling,
    updating,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
