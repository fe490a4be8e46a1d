"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words. Null text gives an empty array."""
    return F.regexp_extract_all(
        null_to_empty(text), F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )


def word_count(text: Column | str) -> Column:
    """Count the words that ``split_words`` would return, without using a regular expression."""
    normalized = null_to_empty(text)
    for char in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.size(F.array_remove(F.split(normalized, " "), "")).cast("long")


def split_words_with_whitespace(text: Column | str) -> Column:
    """Split text into words, keeping the surrounding whitespace so that concatenating them restores the text."""
    return F.regexp_extract_all(
        null_to_empty(text),
        F.lit(
            rf"\G{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}+{WHITESPACE_PATTERN}*"
        ),
        0,
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if array lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def stash_columns(
    rows: DataFrame, *required_cols: str, **derived_cols: Column
) -> DataFrame:
    """Select ``required_cols`` and ``derived_cols``, then all input columns, aliased to avoid name collisions."""
    stashed_names = (f"input_{i}" for i in range(len(rows.columns)))
    return rows.select(*required_cols, *derived_cols.values(), "*").toDF(
        *required_cols, *derived_cols, *stashed_names
    )


def restore_columns(
    rows: DataFrame, original_df: DataFrame, *result_cols: str, **overrides: Column
) -> DataFrame:
    """Undo ``stash_columns`` and append ``result_cols``, which replace input columns of the same name.

    Input columns named in ``overrides`` keep their position and get new values.
    """
    restored_cols = [
        overrides.get(name, F.col(f"input_{i}")).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in result_cols
    ]
    return rows.select(*restored_cols, *result_cols)


def skew_join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate grouped by the same integer ``join_key``, letting hot keys be split across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    Joining on the key's bitwise complement stops Spark from fusing the join with the aggregation.
    """
    complement = F.bitwise_not(join_key)
    agg_df = agg_df.withColumn("complement", complement).drop(join_key)
    return (
        rows.withColumn("complement", complement)
        .join(agg_df, "complement", how)
        .drop("complement")
    )
