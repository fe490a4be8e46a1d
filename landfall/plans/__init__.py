"""Built-in jobs that run on a directory of archived tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame; its keyword arguments
are its options. Jobs that write output use a new directory under ``spark.checkpoint.dir``. If a job's
result for the default options can be expressed in plain SQL, a DuckDB query of the same name is stored
in its package, and the tests compare the job's output against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    "ingestion.jobs",
    "ingestion.listed",
    "drills.jobs",
    "tables.jobs",
    "upkeep.jobs",
    "topics.jobs",
    "payloads.jobs",
    "audits.jobs",
    "monitors.jobs",
    "operations.jobs",
)


def discover_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _JOB_MODULES]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_options(job: Job) -> dict[str, object]:
    """Return the job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def get_expected_sql(job: Job) -> str | None:
    """Return the SQL query that defines the expected output of ``job``, if there is one."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
