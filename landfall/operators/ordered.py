"""Skew-resistant window operations that never process a whole group in one task.

A window partitioned by topic and partition sends the largest partition, which can be a third of
all data, to a single task. These operators compute the same results from bounded chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import floor_div, named, null_to_zero
from landfall.operators.joins import join_lookup, union_by_name
from landfall.workspace import materialize

BLOCK_WIDTH = 16_384
TOP_N_SALT_BUCKETS = 1024

_EXCLUSIVE_FRAME = (Window.unboundedPreceding, -1)
_INCLUSIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``F.sum``, ``F.min`` or ``F.max`` of ``value``."""

    combine: Callable[[str], Column]
    value: Column
    inclusive: bool = True


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Column,
    *,
    ties: Sequence[str] = (),
    width: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, sorted ascending by ``order_by``, a non-null integer.

    Each group is split into blocks of ``width`` sort key values. Each block is aggregated to one row,
    a window over those rows aggregates all preceding blocks, and that result is prepended to the
    block as a seed row. The window over the data is then partitioned by block.

    Seed rows keep all input columns so that both branches of the plan require the same input. If
    that input comes from a shuffle, Spark computes it once and reuses the exchange.
    """
    inputs = rows.withColumns(
        {name: agg.value for name, agg in aggregates.items()}
        | {"_order": order_by, "_block": floor_div(order_by, width or BLOCK_WIDTH)}
    )
    passthrough_cols = [
        name for name in inputs.columns if name not in (*group, "_block", *aggregates)
    ]
    block_totals = inputs.groupBy(*group, "_block").agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items()),
        *(F.first(named(name)).alias(name) for name in passthrough_cols),
        F.lit(True).alias("_is_seed"),
    )
    preceding_blocks = (
        Window.partitionBy(*group).orderBy("_block").rowsBetween(*_EXCLUSIVE_FRAME)
    )
    seed_rows = block_totals.withColumns(
        {
            name: agg.combine(name).over(preceding_blocks)
            for name, agg in aggregates.items()
        }
    )
    block_window = Window.partitionBy(*group, "_block").orderBy(
        F.asc_nulls_last("_is_seed"), "_order", *ties
    )
    frames = {
        True: block_window.rowsBetween(*_INCLUSIVE_FRAME),
        False: block_window.rowsBetween(*_EXCLUSIVE_FRAME),
    }
    aggregated = union_by_name(inputs, seed_rows).withColumns(
        {
            name: agg.combine(name).over(frames[agg.inclusive])
            for name, agg in aggregates.items()
        }
    )
    return aggregated.filter(F.col("_is_seed").isNull()).drop(
        "_order", "_block", "_is_seed"
    )


def with_as_of_aggregates(
    rows: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    row_order: Column,
    fact_order: Column,
    *,
    width: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """As-of join: for each row, aggregate the matching facts ordered at or before it."""
    value_cols = [agg.value.alias(name) for name, agg in aggregates.items()]
    combined = union_by_name(
        rows.withColumns({"_at": row_order, "_is_row": F.lit(True)}),
        facts.select(
            *on, *value_cols, fact_order.alias("_at"), F.lit(False).alias("_is_row")
        ),
    )
    running_aggs = {
        name: RunningAggregate(agg.combine, F.col(name))
        for name, agg in aggregates.items()
    }
    aggregated = with_running_aggregates(
        combined, on, F.col("_at"), ties=["_is_row"], width=width, **running_aggs
    )
    return aggregated.filter("_is_row").drop("_at", "_is_row")


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    limit: Column,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, ranked from 1 in ``rank_col``.

    Rows are first ranked within salt buckets, so the final ranking reads at most ``limit`` per bucket.
    """
    salt = F.pmod(F.hash(*order_by), F.lit(TOP_N_SALT_BUCKETS))
    for window in (Window.partitionBy(*group, salt), Window.partitionBy(*group)):
        ranked = rows.withColumn(
            rank_col, F.row_number().over(window.orderBy(*order_by))
        )
        rows = ranked.filter(F.col(rank_col) <= limit)
    return rows


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, which must have no ties.

    Range partitioning distributes rows evenly regardless of key skew. Rows are numbered within each
    Spark partition, then offset by the counts of preceding partitions. Group keys must not be null.
    """
    sorted_rows = rows.repartitionByRange(*group, *order_by).sortWithinPartitions(
        *group, *order_by
    )
    indexed = materialize(
        sorted_rows.withColumns(
            {
                "_slice": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    preceding_partitions = (
        Window.partitionBy(*group).orderBy("_slice").rowsBetween(*_EXCLUSIVE_FRAME)
    )
    row_offset = (
        null_to_zero(F.sum(F.count("*")).over(preceding_partitions))
        - F.min(output_col)
        + 1
    )
    row_offsets = indexed.groupBy(*group, "_slice").agg(row_offset.alias("_shift"))
    joined = join_lookup(indexed, row_offsets, [*group, "_slice"], spread=output_col)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        "_slice", "_shift"
    )
