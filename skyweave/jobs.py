"""Registry of jobs: functions ``job(spark, data_dir, ...)`` that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyweave.sources.scratch import scratch_scope

Job = Callable[..., DataFrame]

_PACKAGES = ("skyweave.plans", "skyweave.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a job and return it unchanged."""
    _jobs[function.__name__] = function
    return function


def publishing_job(function: Job) -> Job:
    """Register a job whose result reads from its published output, so scratch tables can be deleted on return."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark):
            return function(spark, *args, **kwargs)

    return job(wrapper)


def all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
