"""Tests for operators that split large groups, using tiny blocks so that small inputs exercise every stage."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions.records import PARTITION
from landfall.operators import batching, joins
from landfall.operators.chains import resolve_chains
from landfall.operators.ordered import (
    RunningAggregate,
    top_n_per_group,
    with_row_number,
    with_as_of_aggregates,
    with_running_aggregates,
)
from landfall.operators.ranges import find_contiguous_ranges
from landfall.operators.tally import BitmapAggregator, messages
from landfall.session import defaults
from landfall.sources.local import local_rows
from tests.support import models
from tests.support.plans import get_query_plan
from tests.support.tables import (
    NOON,
    assert_same_rows,
    to_dataframe,
    named_rows,
    record,
)

groups = st.sampled_from(["hot", "hot", "cold", None])
places = st.tuples(groups, st.integers(-30, 30))
entries = st.dictionaries(places, st.none() | st.integers(-9, 9), min_size=20)


def make_values_df(spark, values: dict):
    return local_rows(
        spark,
        [(*key, value) for key, value in values.items()],
        "g string, at long, v long",
    )


def expected_running_extreme(
    agg_func: Callable, values: dict, group: str | None, max_position: int
) -> int | None:
    window_values = (
        value
        for (g, position), value in values.items()
        if g == group and position <= max_position
    )
    return agg_func(
        (value for value in window_values if value is not None), default=None
    )


@given(values=entries)
def test_running_aggregates_carry_across_blocks(spark, values):
    aggregates = {
        "low": RunningAggregate(F.min, F.col("v")),
        "high_before": RunningAggregate(F.max, F.col("v"), inclusive=False),
    }
    expected = [
        (
            g,
            position,
            v,
            expected_running_extreme(min, values, g, position),
            expected_running_extreme(max, values, g, position - 1),
        )
        for (g, position), v in values.items()
    ]
    assert_same_rows(
        with_running_aggregates(
            make_values_df(spark, values), ["g"], F.col("at"), width=4, **aggregates
        ),
        expected,
    )


@given(rows=entries, facts=entries)
def test_as_of_join_aggregates_facts_at_or_before_each_row(spark, rows, facts):
    order_col = F.col("at")
    running_max = RunningAggregate(F.max, F.col("v"))
    left_df = make_values_df(spark, rows)
    right_df = make_values_df(spark, facts)
    joined_df = with_as_of_aggregates(
        left_df, right_df, ["g"], order_col, order_col, width=4, best=running_max
    )
    assert_same_rows(
        joined_df,
        [
            (*key, v, expected_running_extreme(max, facts, *key))
            for key, v in rows.items()
        ],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).select(F.least(F.col("id") % 10, F.lit(2)).alias("g"), "id")
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(df, ["g"], [F.desc("id")], "place")
    ids_by_group = {
        g: [n for n in reversed(range(3000)) if min(n % 10, 2) == g] for g in range(3)
    }
    expected = [
        (g, n, row_number)
        for g in ids_by_group
        for row_number, n in enumerate(ids_by_group[g], start=1)
    ]
    assert_same_rows(numbered_df, expected)


def test_top_n_applies_per_group_limit(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), "id")
    assert_same_rows(
        top_n_per_group(df, ["g"], ["id"], F.col("g"), "rank"),
        [(1, 1, 1), (2, 2, 1), (2, 5, 2)],
    )


@given(
    offsets=st.lists(
        st.integers(0, 200) | st.integers(2**40 - 3, 2**40 + 3), min_size=150
    )
)
def test_finds_contiguous_ranges_in_offset_bitmap(spark, offsets):
    distinct_offsets = set(offsets) | set(range(250, 400))
    starts = sorted(n for n in distinct_offsets if n - 1 not in distinct_offsets)
    ends = sorted(n for n in distinct_offsets if n + 1 not in distinct_offsets)
    gap_sizes = [start - end - 1 for start, end in zip(starts[1:], ends)]
    bitmap_df = BitmapAggregator(PARTITION, bits=messages()).words(
        to_dataframe(spark, map(record, [*offsets, *distinct_offsets]))
    )
    assert_same_rows(
        find_contiguous_ranges(bitmap_df, "bits").drop(*PARTITION),
        zip(starts, ends, [*gap_sizes, None]),
    )


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(0, None, "end"), *((n, n - 1, None) for n in range(1, 300))]
    cycles = [
        (-1, -1, None),
        (-2, -3, None),
        (-3, -4, None),
        (-4, -2, None),
        (-5, -2, None),
    ]
    resolved_df = resolve_chains(
        local_rows(spark, chain + cycles, "node int, successor int, ending string")
    )
    assert_same_rows(
        resolved_df,
        [(n, "end", n) for n in range(300)] + [(-n, None, None) for n in range(1, 6)],
    )


@pytest.mark.parametrize("block_rows", [5, 13, 1000])
def test_batch_boundaries_are_independent_of_block_size(spark, monkeypatch, block_rows):
    monkeypatch.setattr(batching, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(batching, "FAN_IN", 7)
    rng = Random(block_rows)
    max_age = timedelta(seconds=3)
    topics = ["busy"] * 390 + ["quiet"] * 10
    timestamps = [NOON + timedelta(seconds=int(rng.triangular(0, 250))) for _ in topics]
    records_df = to_dataframe(
        spark,
        [
            record(n, topic=topic, msg_ts=timestamps[n])
            for n, topic in enumerate(topics)
        ],
    )
    assert_same_rows(
        batching.split_into_batches(records_df, 5, max_age),
        models.cut_batches(named_rows(records_df), 5, max_age),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("bound", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_above_broadcast_threshold_uses_salted_join(
    spark, monkeypatch, bound, how
):
    monkeypatch.setattr(joins, bound, 2)
    skewed_df = spark.range(300).select(F.least("id", F.lit(4)).alias("k"), "id")
    lookup_df = local_rows(
        spark, [(4, "a"), (4, "b"), (1, "c"), (9, "d")], "k long, label string"
    )
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["k"], how)
    assert "_salt" in get_query_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how).collect())
