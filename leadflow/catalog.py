"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("leadflow.plans", "leadflow.streaming", "leadflow.models")


def discover_jobs() -> dict[str, Job]:
    """Return the job packages' public ``(spark, data_dir, ...)`` functions, keyed by name in module order."""
    jobs = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            jobs |= {
                name: job
                for name, job in members.items()
                if _is_job(job) and job.__module__ == module.name
            }
    return jobs


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
