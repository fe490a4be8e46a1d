"""Look at query plans."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as text:
        rows.explain("formatted")
    return text.getvalue()


def get_executed_plan(rows: DataFrame) -> str:
    """Run a query and return the plan that adaptive execution ended with."""
    rows.collect()
    with redirect_stdout(StringIO()) as text:
        rows.explain()
    return text.getvalue().partition("== Initial Plan ==")[0]
