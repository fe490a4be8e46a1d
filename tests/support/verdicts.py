"""Run built-in jobs and validate each against its reference SQL, reference model or property checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from landfall.plans import discover_jobs, get_expected_sql
from tests.support.models import MODELS
from tests.support.properties import PROPERTY_CHECKS
from tests.support.tables import Tables, assert_same_rows, named_rows, to_tuples

JOBS = discover_jobs()


def run_job(spark: SparkSession, name: str, tables: Tables) -> pa.Table:
    return JOBS[name](spark, str(tables.folder)).toArrow()


@contextmanager
def running(
    spark: SparkSession, names: Iterable[str], tables: Tables
) -> Iterator[dict[str, Future]]:
    """Yield futures keyed by job name. Jobs on small tables spend most of their time waiting, so run concurrently."""
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, spark, name, tables) for name in names}
        pool.shutdown(cancel_futures=True)


def assert_expected_result(name: str, result: pa.Table, tables: Tables) -> None:
    if statement := get_expected_sql(JOBS[name]):
        expected = tables.query(statement)
        assert result.column_names == expected.column_names
        assert_same_rows(result, to_tuples(expected))
    elif name in MODELS:
        assert_same_rows(result, MODELS[name](tables))
    else:
        PROPERTY_CHECKS[name](named_rows(result), tables)
