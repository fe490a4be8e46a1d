"""Jobs that run a monitor over a stream and return its report once it has caught up."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.records import POSITION_COLUMNS
from landfall.sources.archive import Archive
from landfall.sources.staging import (
    assign_polls_round_robin,
    rate_limited,
    staged_polls,
)
from landfall.streaming import monitors
from landfall.workspace import new_workspace_path

JSON_TOPICS = ("payments", "profiles", "telemetry")


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the offset to commit for each partition as records are consumed."""
    records_df = Archive(spark, data_dir).record_stream()
    return monitors.offset_progress(
        records_df, new_workspace_path(spark, "offset-progress")
    ).catch_up()


def offset_range_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track received offset ranges across micro-batches to show gaps as they appear and are filled."""
    positions_df = Archive(spark, data_dir).records().select(POSITION_COLUMNS)
    path = new_workspace_path(spark, "ranges")
    with staged_polls(assign_polls_round_robin(positions_df, polls=3)) as polls:
        tracker = monitors.received_ranges(polls.stream, path)
        for _ in polls.arrivals():
            tracker.state.start().awaitTermination()
    return tracker.report()


def rate_limited_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog, at most a quarter per micro-batch, and return each batch's counters."""
    payloads_df = Archive(spark, data_dir).records().select("payload")
    with rate_limited(payloads_df, math.ceil(payloads_df.count() / 4)) as stream_df:
        totals = monitors.track_running_totals(
            stream_df, new_workspace_path(spark, "batch-progress")
        )
        totals.start().awaitTermination()
    return monitors.batch_progress(totals)


def windowed_throughput(
    spark: SparkSession, data_dir: str, *, window_minutes: int = 5
) -> DataFrame:
    """Count deliveries, messages, tombstones and bytes per topic in event-time windows."""
    records_df = Archive(spark, data_dir).record_stream()
    path = new_workspace_path(spark, "throughput")
    return monitors.throughput(
        records_df, path, timedelta(minutes=window_minutes)
    ).catch_up()


def reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_messages: int = 20,
    max_share: float = 0.1,
) -> DataFrame:
    """Alert when a JSON topic's parse failure rate is too high in a one-hour sliding window."""
    return monitors.reject_alerts(
        Archive(spark, data_dir).record_stream(*JSON_TOPICS),
        new_workspace_path(spark, "reject-alerts"),
        window=timedelta(hours=1),
        slide=timedelta(minutes=15),
        min_messages=min_messages,
        max_share=max_share,
    ).catch_up()


def faults_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid payloads in the JSON topics by producer, to identify which producers need fixing."""
    records_df = Archive(spark, data_dir).record_stream(*JSON_TOPICS)
    return monitors.producer_faults(
        records_df, new_workspace_path(spark, "producer-faults")
    ).catch_up()


def failure_bursts(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 5
) -> DataFrame:
    """Sessionize closely spaced errors into incidents, so an outage raises a single alert."""
    errors_df = Archive(spark, data_dir).stream("ingest_errors")
    path = new_workspace_path(spark, "incidents")
    return monitors.incidents(
        errors_df, path, timedelta(minutes=gap_minutes)
    ).catch_up()


def table_freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the records and transaction logs, and report how far each table lags behind its topic."""
    archive = Archive(spark, data_dir)
    return monitors.monitor_table_freshness(
        archive.record_stream(),
        archive.stream("log_txns"),
        archive.table("stream_specs"),
        new_workspace_path(spark, "freshness"),
    ).catch_up()
