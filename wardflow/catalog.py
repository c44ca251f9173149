"""Registry of the jobs that run on raw source tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "plans",
    "preparation",
    "cleaning",
    "cohorts",
    "series",
    "treatments",
    "diagnoses",
    "quality",
    "models",
    "steps",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return public functions defined in an area's `jobs` module; each takes a session and source."""
    module = import_module(f"wardflow.{area}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Job]:
    """Return the jobs from every area in `AREAS`, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
