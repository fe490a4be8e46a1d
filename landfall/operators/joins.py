"""Joins that tolerate skewed join keys on the large side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import named

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
NUM_SALT_BUCKETS = 64


class LookupTable:
    """A table of settings, or of metrics per partition, directory or table, to join to a large DataFrame.

    Such join keys are low-cardinality and skewed, so a plain shuffle would send most rows to a few
    tasks. The table is measured once and broadcast if it is within the row and byte limits. Otherwise
    the join is salted, with the table replicated across the salt buckets. A caller that built the
    table from a few small values can pass the row ``count`` to skip the job that measures it.
    """

    def __init__(self, rows: DataFrame, count: int | None = None) -> None:
        is_known_small = count is not None and count <= MAX_BROADCAST_ROWS
        self.rows = F.broadcast(rows) if is_known_small else broadcast_if_small(rows)
        self._is_small = self.rows is not rows

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table. The join type must drop the lookup table's unmatched rows.

        ``spread`` is the column hashed for the salt and should vary within a join key (default: all columns).
        """
        if self._is_small:
            return rows.join(self.rows, list(on), how)
        salted = rows.withColumn(
            "_salt", F.pmod(F.hash(spread or "*"), F.lit(NUM_SALT_BUCKETS))
        )
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: str | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` through a single-use ``LookupTable``."""
    return LookupTable(lookup).join(rows, on, how, spread=spread)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Return a broadcast copy of ``rows`` if it is within the row and byte limits, else ``rows`` itself.

    The size is measured on an executor. If either limit is exceeded, the driver collects only nulls.
    """
    row = F.struct(*map(named, rows.columns))
    window = Window.partitionBy(F.spark_partition_id())
    total_bytes = F.sum(F.octet_length(row.cast("string"))).over(window)
    within_limits = (F.count("*").over(window) <= MAX_BROADCAST_ROWS) & (
        total_bytes <= MAX_BROADCAST_BYTES
    )
    collected = (
        rows.limit(MAX_BROADCAST_ROWS + 1)
        .select(F.when(within_limits, row).alias("row"))
        .toArrow()
    )
    if collected["row"].null_count:
        return rows
    arrow_table = collected.flatten().rename_columns(rows.columns)
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a chain of outer joins with one pre-aggregated shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
