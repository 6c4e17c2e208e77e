"""Registry of all jobs by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.audits import copies, fleet, sources
from tidemark.jobs.derived import accounts, activity
from tidemark.jobs.loads import bulk, database, scheduled
from tidemark.jobs.payloads import reading, writing
from tidemark.jobs.planning import offsets, sizing, windows
from tidemark.jobs.streams import backtests, copying, restarts

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = {
    **discover_jobs(copying, restarts, backtests),
    **discover_jobs(accounts, activity),
    **discover_jobs(bulk, database, scheduled),
    **discover_jobs(offsets, windows, sizing),
    **discover_jobs(sources, copies, fleet),
    **discover_jobs(reading, writing),
}


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB query for a job's expected result, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
