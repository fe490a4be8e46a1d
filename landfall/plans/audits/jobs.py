"""Jobs that audit offset progress and message delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import consumers, delivery, table_logs
from landfall.sources.archive import Archive


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition."""
    archive = Archive(spark, data_dir)
    return consumers.lag(archive.table("offset_commits"), archive.records())


def lag_history_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each consumer group's hourly lag to show stalls and recoveries."""
    archive = Archive(spark, data_dir)
    return consumers.compute_lag_history(
        archive.table("offset_commits"), archive.records()
    )


def partition_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each partition's ownership history by group member, and detect offset rewinds."""
    return consumers.compute_ownership_periods(
        Archive(spark, data_dir).table("offset_commits")
    )


def offsets_from_table_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each writer's resume offsets from the transaction logs, and count stale commits."""
    return table_logs.get_resume_positions(Archive(spark, data_dir).table("log_txns"))


def fresh_start_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect writers that ran under the wrong name, missed the stored offsets and restarted from scratch."""
    return table_logs.detect_fresh_starts(Archive(spark, data_dir).table("log_txns"))


def commit_before_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets committed to the broker before their rows were written to the table, which risks data loss."""
    read_table = Archive(spark, data_dir).table
    return table_logs.find_premature_commits(
        read_table("offset_commits"), read_table("log_txns"), read_table("stream_specs")
    )


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency from a message's timestamp to the first commit covering its offset, per stream and day."""
    read_table = Archive(spark, data_dir).table
    return table_logs.compute_landing_latency(
        read_table("stream_specs"), read_table("kafka_records"), read_table("log_txns")
    )


def audit_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landed table for duplicate offsets and offset gaps, without reading the source."""
    return delivery.find_duplicates_and_gaps(
        Archive(spark, data_dir).table("landed_rows")
    )


def reconcile_source_and_table(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "payments",
    letter_topic: str = "payments.dead",
) -> DataFrame:
    """Classify each message in a topic as landed once, duplicated, altered, dead-lettered, pending or lost."""
    archive = Archive(spark, data_dir)
    landed = archive.table("landed_rows").filter(F.col("kafka_topic") == topic)
    reconciled = delivery.reconcile_delivery(
        archive.records(topic), landed, archive.records(letter_topic)
    )
    return reconciled.drop("topic")


def producer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages resent under a new offset, which offset-based deduplication cannot detect."""
    return delivery.find_producer_duplicates(Archive(spark, data_dir).records())
