"""Job registry. A job is a function that takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_JOB_MODULES = (
    "sources.jobs",
    "plans.jobs",
    "plans.steps",
    "quality.jobs",
    "history.jobs",
    "resolution.jobs",
    "analytics.jobs",
    "streaming.jobs",
    "sketches.jobs",
    "learning.jobs",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    jobs = {}
    for module in (import_module(f"evenkeel.{name}") for name in _JOB_MODULES):
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and name[0] != "_"
            ):
                jobs[name] = member
    return jobs
