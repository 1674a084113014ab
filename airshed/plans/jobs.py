"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airshed.plans import (
    housekeeping,
    ingestion,
    layers,
    modelling,
    monitoring,
    places,
    quality,
    reports,
)

JOB_MODULES = (
    ingestion,
    layers,
    housekeeping,
    quality,
    reports,
    places,
    monitoring,
    modelling,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of a job's docstring as plain text."""
    return inspect.getdoc(JOBS[name]).splitlines()[0].replace("``", "")
