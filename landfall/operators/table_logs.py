"""Read and audit writer progress recorded in table transaction logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import floor_div
from landfall.functions.records import PARTITION, POSITION_COLUMNS, app_id
from landfall.functions.times import to_micros, utc_day
from landfall.operators.joins import join_lookup
from landfall.operators.offsets import Offsets
from landfall.operators.ordered import (
    RunningAggregate,
    with_as_of_aggregates,
    with_running_aggregates,
)
from landfall.workspace import materialize

_APP_KEY = ["sink_table", "app_id"]
_STREAM_PARTITION_KEY = ["stream_id", "partition_id"]
_APP_ID_PATTERN = r"(?s)\A(.*)-([0-9]{1,9})\z"


def get_stream_progress(txns: DataFrame, streams: DataFrame) -> DataFrame:
    """Return the log entries written by each stream, with ``stream_id``, ``topic`` and ``partition_id``."""
    writers = streams.select("stream_id", "topic", "consumer_group", "sink_table")
    return _filter_by_writer(
        join_lookup(txns, writers, ["sink_table"]), F.col("consumer_group")
    )


def get_stored_offsets(
    txns: DataFrame, sink_table: str, writer: str, topic: str
) -> Offsets:
    """Return the offset that ``writer`` last stored in a table's log for each partition of ``topic``."""
    entries = _filter_by_writer(
        txns.filter(F.col("sink_table") == sink_table), F.lit(writer)
    )
    latest_offsets = entries.groupBy("partition_id").agg(
        F.max_by("txn_version", "table_version")
    )
    return {
        (topic, partition): offset for partition, offset in latest_offsets.collect()
    }


def get_resume_positions(txns: DataFrame) -> DataFrame:
    """Return the resume offset and the count of non-advancing commits per table and application ID."""
    version = F.col("table_version")
    offset = F.col("txn_version")
    previous_max_offset = RunningAggregate(F.max, offset, inclusive=False)
    entries = with_running_aggregates(
        _parse_app_ids(txns), _APP_KEY, version, best_before=previous_max_offset
    )
    return entries.groupBy(*_APP_KEY, "writer", "partition_id").agg(
        F.max(version).alias("last_version"),
        F.max_by(offset, version).alias("stored_offset"),
        (F.max_by(offset, version) + 1).alias("resume_offset"),
        F.max(offset).alias("highest_offset"),
        F.count("*").alias("commits"),
        F.count_if(offset <= F.col("best_before")).alias("stale_commits"),
    )


def detect_fresh_starts(txns: DataFrame) -> DataFrame:
    """Find application IDs whose first commit did not exceed their partition's highest earlier offset."""
    entries = _parse_app_ids(txns)
    version = F.col("table_version")
    offset = F.col("txn_version")
    first_commits = entries.groupBy(*_APP_KEY, "partition_id").agg(
        F.min(version).alias("first_version"),
        F.min_by(offset, version).alias("first_offset"),
    )
    restarts = with_as_of_aggregates(
        first_commits,
        entries,
        ["sink_table", "partition_id"],
        F.col("first_version") - 1,
        version,
        earlier_offset=RunningAggregate(F.max, offset),
    ).filter("earlier_offset >= first_offset")
    return (
        join_lookup(txns.select(*_APP_KEY, offset), restarts, _APP_KEY)
        .groupBy(*restarts.columns)
        .agg(F.count_if(offset <= F.col("earlier_offset")).alias("repeated_commits"))
    )


def find_premature_commits(
    commits: DataFrame, txns: DataFrame, streams: DataFrame
) -> DataFrame:
    """Find broker commits that covered offsets not yet written to the stream's table."""
    consumers = streams.select("stream_id", "consumer_group", "topic")
    stream_commits = join_lookup(
        commits, consumers, ["consumer_group", "topic"]
    ).select("stream_id", "commit_id", "partition_id", "next_offset", "committed_at")
    commit_time = F.unix_micros("committed_at")
    with_stored_offsets = with_as_of_aggregates(
        stream_commits,
        get_stream_progress(txns, streams),
        _STREAM_PARTITION_KEY,
        commit_time,
        commit_time,
        width=to_micros(timedelta(minutes=1)),
        stored_offset=RunningAggregate(F.max, F.col("txn_version")),
    ).withColumn("exposed_offsets", F.col("next_offset") - 1 - F.col("stored_offset"))
    return with_stored_offsets.filter("exposed_offsets IS NULL OR exposed_offsets > 0")


def compute_landing_latency(
    streams: DataFrame,
    records: DataFrame,
    txns: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact percentiles of the latency from message to table commit, per stream and day.

    Percentiles come from a cumulative histogram of latencies, so a full day is never held in memory.
    """
    progress = get_stream_progress(txns, streams)
    timestamped_records = records.filter(F.col("msg_ts").isNotNull()).select(
        *POSITION_COLUMNS, "msg_ts"
    )
    high_watermarks = progress.groupBy(*_STREAM_PARTITION_KEY, "topic").agg(
        F.max("txn_version").alias("frontier")
    )
    stored_records = join_lookup(
        timestamped_records, high_watermarks, PARTITION
    ).filter("msg_offset <= frontier")
    with_commit_times = with_as_of_aggregates(
        stored_records.select(
            *_STREAM_PARTITION_KEY, "msg_offset", "msg_ts"
        ).distinct(),
        progress,
        _STREAM_PARTITION_KEY,
        -F.col("msg_offset"),
        -F.col("txn_version"),
        landed_at=RunningAggregate(F.min, F.unix_micros("committed_at")),
    )
    stream_day_key = ["stream_id", "msg_day"]
    latency_ms = floor_div(F.col("landed_at") - F.unix_micros("msg_ts"), 1000).alias(
        "latency"
    )
    histogram = materialize(
        with_commit_times.groupBy(
            "stream_id", utc_day("msg_ts").alias("msg_day"), latency_ms
        ).count()
    )
    cumulative_counts = with_running_aggregates(
        histogram,
        stream_day_key,
        F.col("latency"),
        within=RunningAggregate(F.sum, F.col("count")),
    )
    daily_totals = histogram.groupBy(*stream_day_key).agg(
        F.sum("count").alias("messages")
    )
    percentile_cols = (
        F.min(
            F.when(F.col("within") * 100 >= F.col("messages") * p, F.col("latency"))
        ).alias(f"p{p}_ms")
        for p in percentiles
    )
    return (
        join_lookup(cumulative_counts, daily_totals, stream_day_key)
        .groupBy(*stream_day_key, "messages")
        .agg(*percentile_cols, F.max("latency").alias("max_ms"))
    )


def _filter_by_writer(txns: DataFrame, writer: Column) -> DataFrame:
    """Keep the entries whose application ID exactly matches ``writer``'s ID for some ``partition_id``."""
    partition = F.substr("app_id", F.length(writer) + 2).try_cast("int")
    return txns.withColumn("partition_id", partition).filter(
        F.col("app_id") == app_id(writer, partition)
    )


def _parse_app_ids(txns: DataFrame) -> DataFrame:
    """Parse application IDs into ``writer`` and ``partition_id``, dropping entries that do not match."""
    return txns.filter(F.col("app_id").rlike(_APP_ID_PATTERN)).select(
        *_APP_KEY,
        F.regexp_extract("app_id", _APP_ID_PATTERN, 1).alias("writer"),
        F.substring_index("app_id", "-", -1).try_cast("int").alias("partition_id"),
        "table_version",
        "txn_version",
    )
