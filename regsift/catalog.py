"""Catalog of the built-in jobs that the CLI can run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from regsift.queries import (
    cleansing,
    dedup,
    exports,
    learning,
    mappings,
    matching,
    migration,
    profiling,
    register,
    reports,
    streams,
    user_steps,
    validation,
)

# Listed in the order a migration project uses them.
JOB_MODULES = (
    exports,
    profiling,
    cleansing,
    mappings,
    dedup,
    matching,
    learning,
    validation,
    migration,
    reports,
    register,
    streams,
    user_steps,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_description(job: Callable[..., DataFrame]) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_output(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job accepts an ``output`` directory parameter."""
    return "output" in inspect.signature(job).parameters
