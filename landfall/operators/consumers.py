"""Compute consumer group lag and partition ownership from committed offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import clamp_non_negative, null_to_zero
from landfall.functions.records import PARTITION, POSITION_COLUMNS
from landfall.functions.times import period_start
from landfall.operators.joins import LookupTable, join_lookup, union_by_name
from landfall.operators.ordered import RunningAggregate, with_running_aggregates
from landfall.operators.tally import BitmapAggregator, max_aggregate, least, messages

ASSIGNMENT_KEY = ["consumer_group", *PARTITION]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest ``committed_offset`` per partition, even if it was a rewind."""
    latest_offset = F.max_by("next_offset", "commit_id").alias("committed_offset")
    return commits.groupBy(*ASSIGNMENT_KEY).agg(latest_offset)


def summarize_offset_ranges(records: DataFrame, latest_commits: DataFrame) -> DataFrame:
    """Split each partition into ranges at its groups' committed offsets and aggregate each range.

    A group has consumed either all of a range or none of it, so records are counted once regardless
    of the number of groups. Each range has ``first_offset``, ``end_offset``, ``messages`` and
    ``oldest_ts``.
    """
    offset = F.col("msg_offset")
    boundaries = latest_commits.groupBy(*PARTITION).agg(
        F.collect_set("committed_offset").alias("cuts")
    )
    with_boundaries = join_lookup(
        records.select(*POSITION_COLUMNS, "msg_ts"), boundaries, PARTITION, "left"
    )
    aggregator = BitmapAggregator(
        [*PARTITION, "stretch"],
        first_offset=least(offset),
        end_offset=max_aggregate(offset + 1),
        messages=messages(),
        oldest_ts=least("msg_ts"),
    )
    range_index = F.array_size(F.filter("cuts", lambda boundary: boundary <= offset))
    return aggregator(with_boundaries.withColumn("stretch", range_index)).drop(
        "stretch"
    )


def lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each group's lag on every partition of its topics, in offsets, messages and time."""
    commit_lookup = LookupTable(get_latest_commits(commits))
    ranges = summarize_offset_ranges(records, commit_lookup.rows).join(
        _get_subscriptions(commit_lookup.rows), "topic"
    )
    is_unread = F.col("first_offset") >= F.coalesce("committed_offset", "first_offset")
    partitions = (
        commit_lookup.join(ranges, ASSIGNMENT_KEY, "left")
        .groupBy(*ASSIGNMENT_KEY, "committed_offset")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("end_offset").alias("end_offset"),
            null_to_zero(F.sum(F.when(is_unread, F.col("messages")))).alias(
                "unread_messages"
            ),
            F.min(F.when(is_unread, F.col("oldest_ts"))).alias("oldest_unread_ts"),
        )
    )
    return partitions.select(
        *ASSIGNMENT_KEY,
        "end_offset",
        "committed_offset",
        _offset_lag(F.coalesce("committed_offset", "first_offset")).alias("offset_lag"),
        "unread_messages",
        "oldest_unread_ts",
    )


def compute_lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each group's lag at the end of every UTC hour in which a partition has a message.

    Both inputs are pre-aggregated by hour, so the window size depends on the time span, not volume.
    """
    hour = timedelta(hours=1)
    hourly_max_offsets = (
        records.filter(F.col("msg_ts").isNotNull())
        .groupBy(*PARTITION, period_start("msg_ts", hour).alias("hour_start"))
        .agg(F.max("msg_offset").alias("head"))
    )
    hourly_commits = commits.groupBy(
        *ASSIGNMENT_KEY, period_start("committed_at", hour).alias("hour_start")
    ).agg(F.max(F.struct("commit_id", "next_offset", "committed_at")).alias("commit"))
    timeline = union_by_name(
        join_lookup(hourly_max_offsets, _get_subscriptions(commits), ["topic"]),
        hourly_commits,
    )
    running_window = Window.partitionBy(*ASSIGNMENT_KEY).orderBy("hour_start")
    forward_filled = timeline.withColumns(
        {
            "end_offset": F.max("head").over(running_window) + 1,
            "commit": F.max("commit").over(running_window),
        }
    )
    return forward_filled.filter(F.col("head").isNotNull()).select(
        *ASSIGNMENT_KEY,
        "hour_start",
        "end_offset",
        F.col("commit.next_offset").alias("committed_offset"),
        F.col("commit.committed_at").alias("last_commit_at"),
        _offset_lag(F.col("commit.next_offset")).alias("offset_lag"),
    )


def compute_ownership_periods(commits: DataFrame) -> DataFrame:
    """Return one row per run of consecutive commits by a member in a partition, with its rewind count."""
    commit_id = F.col("commit_id")
    previous_commit = RunningAggregate(
        F.max, F.struct("commit_id", "member_id", "next_offset"), inclusive=False
    )
    with_previous = with_running_aggregates(
        commits.repartition(commit_id),
        ASSIGNMENT_KEY,
        commit_id,
        before=previous_commit,
    )
    is_new_owner = F.col("before").isNull() | ~F.col("before.member_id").eqNullSafe(
        F.col("member_id")
    )
    first_commit_id = RunningAggregate(F.max, F.when(is_new_owner, commit_id))
    with_period = with_running_aggregates(
        with_previous, ASSIGNMENT_KEY, commit_id, first_commit_id=first_commit_id
    )
    return with_period.groupBy("first_commit_id", *ASSIGNMENT_KEY, "member_id").agg(
        F.min_by("committed_at", commit_id).alias("started_at"),
        F.max_by("committed_at", commit_id).alias("ended_at"),
        F.min_by("next_offset", commit_id).alias("first_offset"),
        F.max_by("next_offset", commit_id).alias("last_offset"),
        F.count("*").alias("commits"),
        F.count_if(F.col("next_offset") < F.col("before.next_offset")).alias("rewinds"),
    )


def _get_subscriptions(commits: DataFrame) -> DataFrame:
    return commits.select("consumer_group", "topic").distinct()


def _offset_lag(position: Column) -> Column:
    return clamp_non_negative(F.col("end_offset") - position)
