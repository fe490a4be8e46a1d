"""Resolve consumer start offsets and fetch pending messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import floor_div, null_to_zero
from landfall.functions.records import PARTITION, POSITION_COLUMNS, is_tombstone
from landfall.operators.consumers import (
    ASSIGNMENT_KEY,
    get_latest_commits,
    summarize_offset_ranges,
)
from landfall.operators.joins import LookupTable, join_lookup
from landfall.operators.table_logs import get_stream_progress
from landfall.operators.tally import BitmapAggregator, max_aggregate, least, messages

DEFAULT_POLL_RECORDS = 100
POLL_BLOCK_WIDTH = 4096

_STREAM_PARTITION_KEY = ["stream_id", "partition_id"]


def start_positions(
    streams: DataFrame,
    topic_partitions: DataFrame,
    commits: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return the ``start_offset``, its ``basis`` and the pending count per stream and listed partition.

    The group's latest commit is used if it is within the partition's offset range. Otherwise the
    stream's ``auto_offset_reset`` policy selects the earliest or the latest offset.
    """
    latest_commits = LookupTable(get_latest_commits(commits))
    consumers = streams.select(
        "stream_id", "topic", "consumer_group", "auto_offset_reset"
    )
    stream_partitions = consumers.join(
        topic_partitions.select(*PARTITION).dropna(), "topic"
    )
    assignments = latest_commits.join(stream_partitions, ASSIGNMENT_KEY, "left")
    committed = F.col("committed_offset")
    message_count = F.col("messages")
    partition_stats = (
        assignments.join(
            summarize_offset_ranges(records, latest_commits.rows), PARTITION, "left"
        )
        .groupBy(*assignments.columns)
        .agg(
            F.min("first_offset").alias("earliest"),
            F.max("end_offset").alias("latest"),
            F.sum(message_count).alias("held"),
            F.sum(F.when(F.col("first_offset") >= committed, message_count)).alias(
                "uncommitted"
            ),
        )
    )
    earliest = null_to_zero("earliest")
    latest = null_to_zero("latest")

    def build_start_position(
        basis: str, offset: Column, pending: Column | str
    ) -> Column:
        return F.struct(
            F.lit(basis).alias("basis"),
            offset.alias("start_offset"),
            null_to_zero(pending).alias("pending"),
        )

    start_position = (
        F.when(
            committed.between(earliest, latest),
            build_start_position("committed", committed, "uncommitted"),
        )
        .when(
            F.col("auto_offset_reset") == "latest",
            build_start_position("latest", latest, F.lit(0)),
        )
        .otherwise(build_start_position("earliest", earliest, "held"))
    )
    return partition_stats.withColumn("start", start_position).select(
        *_STREAM_PARTITION_KEY, "start.*"
    )


def fetch_next_poll(
    streams: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each stream's next ``max_poll_records`` messages, round-robin across its partitions.

    A first pass only counts pending messages per offset block, to bound the offsets a poll can
    read from each partition. Messages beyond that bound are not shuffled or sorted.
    """
    poll_limit = F.coalesce("max_poll_records", F.lit(DEFAULT_POLL_RECORDS)).alias(
        "quota"
    )
    consumers = streams.select("stream_id", "topic", "consumer_group", poll_limit)
    positions = records.select(*POSITION_COLUMNS, is_tombstone().alias("is_tombstone"))
    stream_messages = join_lookup(positions, consumers, ["topic"])
    with_commits = join_lookup(
        stream_messages, get_latest_commits(commits), ASSIGNMENT_KEY, "left"
    )
    offset = F.col("msg_offset")
    pending = with_commits.filter(offset >= F.coalesce("committed_offset", offset))

    poll_key = [*_STREAM_PARTITION_KEY, "topic", "quota"]
    block_stats = BitmapAggregator(
        [*poll_key, "block"],
        held=messages(),
        low=least(offset),
        high=max_aggregate(offset),
    )(pending.withColumn("block", floor_div(offset, POLL_BLOCK_WIDTH)))
    preceding_count = F.sum("held").over(
        Window.partitionBy(*_STREAM_PARTITION_KEY).orderBy("block")
    ) - F.col("held")
    offset_bounds = (
        block_stats.withColumn("ahead", preceding_count)
        .filter("ahead < quota")
        .groupBy(*poll_key)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    candidates = join_lookup(positions, offset_bounds, PARTITION).filter(
        "msg_offset BETWEEN low AND high"
    )
    rank_in_partition = F.row_number().over(
        Window.partitionBy(*_STREAM_PARTITION_KEY).orderBy("msg_offset")
    )
    poll_rank = F.row_number().over(
        Window.partitionBy("stream_id").orderBy("turn", "partition_id")
    )
    return (
        candidates.distinct()
        .withColumn("turn", rank_in_partition)
        .filter("turn <= quota")
        .withColumn("poll_rank", poll_rank)
        .filter("poll_rank <= quota")
        .select("stream_id", "poll_rank", "partition_id", "msg_offset", "is_tombstone")
    )


def fetch_offset_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the messages within ``ranges`` (a few per partition), with the ranges' other columns.

    A range spans offsets ``first`` (inclusive) to ``beyond`` (exclusive, or unbounded if null).
    """
    projected = records.select(*POSITION_COLUMNS, "msg_ts", "payload")
    joined = join_lookup(projected, ranges, PARTITION, spread="msg_offset")
    in_range = joined.filter(
        "msg_offset >= first AND (beyond IS NULL OR msg_offset < beyond)"
    )
    return in_range.dropDuplicates([*ranges.columns, "msg_offset"]).drop(
        "first", "beyond"
    )


def find_unstored_messages(
    streams: DataFrame, txns: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the messages after each stream's last offset in its table's log, or all if it has none.

    ``is_skipped`` flags those that the consumer group has already committed: a consumer that
    resumes from the group's offset rather than the table's would never read them.
    """
    resume_offsets = (
        get_stream_progress(txns, streams)
        .groupBy(*_STREAM_PARTITION_KEY)
        .agg((F.max_by("txn_version", "table_version") + 1).alias("first"))
    )
    assignments = records.select(PARTITION).distinct().join(streams, "topic")
    ranges = (
        assignments.join(resume_offsets, _STREAM_PARTITION_KEY, "left")
        .join(get_latest_commits(commits), ASSIGNMENT_KEY, "left")
        .select(
            "stream_id",
            *PARTITION,
            "committed_offset",
            null_to_zero("first").alias("first"),
            F.lit(None).cast("long").alias("beyond"),
        )
    )
    unstored = fetch_offset_ranges(records, ranges)
    is_skipped = (F.col("msg_offset") < F.col("committed_offset")).eqNullSafe(True)
    return unstored.select(
        *_STREAM_PARTITION_KEY,
        "msg_offset",
        "msg_ts",
        "payload",
        is_skipped.alias("is_skipped"),
    )


def fetch_time_range(records: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the messages between each partition's first offsets at or after ``start`` and ``end``.

    Timestamps can be out of order, so the range may include earlier or null ones, flagged ``is_stray``.
    """
    offset = F.col("msg_offset")
    timestamp = F.col("msg_ts")
    offset_bounds = (
        records.filter(timestamp >= start)
        .groupBy(*PARTITION)
        .agg(
            F.min(offset).alias("first"),
            F.min(F.when(timestamp >= end, offset)).alias("beyond"),
        )
    )
    return fetch_offset_ranges(records, offset_bounds).withColumn(
        "is_stray", timestamp.isNull() | (timestamp < start)
    )
