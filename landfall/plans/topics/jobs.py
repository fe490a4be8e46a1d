"""Jobs that read and profile topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import envelope, polling, sketches, traffic
from landfall.operators.batching import split_into_batches
from landfall.plans.common import start_of_utc_day
from landfall.sources.archive import Archive

# Midpoint between the 2 percent key share that must be reported and the 1 percent share that must not.
HOT_KEY_SHARE = 0.015


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record to text (lossily), with its timestamp in epoch milliseconds."""
    return envelope.decode(Archive(spark, data_dir).records())


def neutral_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize broker and shard records to a common schema with a sortable position."""
    archive = Archive(spark, data_dir)
    return envelope.normalize_records(archive.records(), archive.table("shard_records"))


def lossy_decode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss that text decoding would cause, to choose between string and binary storage."""
    return envelope.summarize_decoding_errors(Archive(spark, data_dir).records())


def start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting offset and backlog for each listed stream and partition."""
    read_table = Archive(spark, data_dir).table
    return polling.start_positions(
        read_table("stream_specs"),
        read_table("topic_partitions"),
        read_table("offset_commits"),
        read_table("kafka_records"),
    )


def next_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each listed stream's next bounded batch, split evenly across its partitions."""
    read_table = Archive(spark, data_dir).table
    return polling.fetch_next_poll(
        read_table("stream_specs"),
        read_table("offset_commits"),
        read_table("kafka_records"),
    )


def replay_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    from_day: str = "2025-03-08",
    until_day: str = "2025-03-11",
) -> DataFrame:
    """Fetch messages to backfill, using the offset range between the starts of two UTC days."""
    records_df = Archive(spark, data_dir).records()
    return polling.fetch_time_range(
        records_df, start_of_utc_day(from_day), start_of_utc_day(until_day)
    )


def pull_unstored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch messages missing from each stream's table, flagging those its consumer group has skipped."""
    read_table = Archive(spark, data_dir).table
    return polling.find_unstored_messages(
        read_table("stream_specs"),
        read_table("log_txns"),
        read_table("offset_commits"),
        read_table("kafka_records"),
    )


def cut_batches_by_size_and_age(
    spark: SparkSession,
    data_dir: str,
    *,
    max_messages: int = 500,
    max_age_seconds: int = 20,
) -> DataFrame:
    """Split each topic into write batches bounded by message count and age."""
    return split_into_batches(
        Archive(spark, data_dir).records(),
        max_messages,
        timedelta(seconds=max_age_seconds),
    )


def topic_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each topic exists and has partitions, and count its messages."""
    read_table = Archive(spark, data_dir).table
    return traffic.summarize_topic_health(
        read_table("stream_specs"),
        read_table("topic_partitions"),
        read_table("kafka_records"),
    )


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's partition skew and identify the hot key causing it."""
    archive = Archive(spark, data_dir)
    return traffic.compute_partition_skew(
        archive.records(), archive.table("topic_partitions")
    )


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness, to determine when a daily partition is safe to compact."""
    return traffic.compute_event_lateness(Archive(spark, data_dir).records())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's daily and cumulative distinct key counts, to size keyed tables and state."""
    return sketches.estimate_distinct_keys(Archive(spark, data_dir).records())


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of payload size per topic, to size batches and memory."""
    return sketches.estimate_payload_sizes(Archive(spark, data_dir).records())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every key with 2 percent or more of its topic's keyed rows, and none below 1 percent."""
    return sketches.estimate_hot_keys(Archive(spark, data_dir).records(), HOT_KEY_SHARE)
