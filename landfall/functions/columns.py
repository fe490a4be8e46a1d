"""Small helpers for naming columns and for exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with the literal name ``name``."""
    return F.col(quote_identifier(name))


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so downstream filters cannot inline and re-evaluate it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("long")


def null_to_zero(value: Column | str) -> Column:
    """Return a count or sum as a long, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast("long")


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``F.greatest``, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)
