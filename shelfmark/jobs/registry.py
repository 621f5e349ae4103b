"""Registry that maps job names to job functions."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from shelfmark.jobs import (
    catalog,
    diagnostics,
    lookups,
    preparation,
    streams,
    upkeep,
    worksets,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        lookups,
        preparation,
        worksets,
        diagnostics,
        catalog,
        upkeep,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(job_name: str) -> str:
    """Return a job's independent DuckDB reference query. Only the few jobs that SQL can express exactly have one."""
    return (
        resources.files(__package__)
        .joinpath(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
