"""Maintenance and repair jobs for landed tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.records import byte_count
from landfall.maintenance.compaction import compact_into, get_partition_file_stats
from landfall.maintenance.repair import recover_letters, rehome, repair
from landfall.operators import table_files
from landfall.operators.dead_letters import trace_origins
from landfall.operators.delivery import SINK_POSITION_COLUMNS
from landfall.operators.joins import union_by_name
from landfall.plans import common
from landfall.plans.common import PAYMENT_PARTITION_COLUMNS
from landfall.sources.archive import Archive


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed payments into fewer, larger files; return partition stats before and after."""
    landed_df = Archive(spark, data_dir).table("landed_rows")
    table = common.create_temp_table(
        spark,
        "payments-compact",
        target_file_rows=common.target_rows_per_file(landed_df),
    )
    compact_into(table, landed_df.drop("file_path"), PAYMENT_PARTITION_COLUMNS)
    before_df = landed_df.groupBy(*PAYMENT_PARTITION_COLUMNS).agg(
        F.count_distinct("file_path").alias("files_before")
    )
    after_df = get_partition_file_stats(
        table, payload_bytes=byte_count()
    ).withColumnRenamed("file_count", "files_after")
    stats_df = union_by_name(before_df, after_df)
    metric_columns = [
        name for name in stats_df.columns if name not in PAYMENT_PARTITION_COLUMNS
    ]
    return stats_df.groupBy(*PAYMENT_PARTITION_COLUMNS).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def repair_landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the payments table by merging in its topic; return all rows with the action in ``treatment``."""
    table = common.create_landed_payments_table(spark, data_dir)
    payments_df = Archive(spark, data_dir).records("payments")
    run_repair = partial(repair, table, payments_df, common.raw_payments_layout())
    repair_actions_df = run_repair()
    common.assert_idempotent(table, run_repair)
    repaired_df = table.read().select(*SINK_POSITION_COLUMNS, "payload")
    return repaired_df.join(repair_actions_df, SINK_POSITION_COLUMNS, "left").fillna(
        {"treatment": "kept"}
    )


def rehome_misplaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move landed payments to the partitions derived from their payloads, and return the moved rows."""
    table = common.create_landed_payments_table(spark, data_dir)
    moved_df = rehome(table)
    common.assert_idempotent(table, partial(rehome, table))
    old_date = moved_df.old[0].alias("old_date")
    old_currency = moved_df.old[1].alias("old_currency")
    return moved_df.select(
        "kafka_partition",
        "kafka_offset",
        old_date,
        old_currency,
        *PAYMENT_PARTITION_COLUMNS,
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert dead-lettered payments that are now valid, quarantine the rest, and return each outcome."""
    table = common.create_landed_payments_table(spark, data_dir)
    quarantine_table = common.create_temp_table(spark, "payments-parked")
    dead_letters_df = Archive(spark, data_dir).records("payments.dead")
    run_replay = partial(
        recover_letters,
        table,
        dead_letters_df,
        "payments",
        common.raw_payments_layout(),
        quarantine_table,
    )
    outcomes_df = run_replay()
    common.assert_idempotent(table, run_replay)
    return outcomes_df


def dead_letter_origins(
    spark: SparkSession, data_dir: str, *, dead_letter_topic: str = "payments.dead"
) -> DataFrame:
    """Trace each dead letter through its failed retries back to the original message."""
    return trace_origins(Archive(spark, data_dir).records(), dead_letter_topic)


def vacuum_unreferenced_files(
    spark: SparkSession, data_dir: str, *, retention_days: int = 7
) -> DataFrame:
    """List files that have been unreferenced for the retention period, and active files missing from storage."""
    archive = Archive(spark, data_dir)
    retention = timedelta(days=retention_days)
    return table_files.find_unreferenced_and_missing_files(
        archive.table("store_objects"), archive.table("log_files"), retention
    )


def small_file_report(
    spark: SparkSession, data_dir: str, *, size_threshold_bytes: int = 16_384
) -> DataFrame:
    """Rank each table's partitions by their small active files, to prioritize compaction."""
    return table_files.small_files(
        Archive(spark, data_dir).table("log_files"), size_threshold_bytes
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each ingested file to the file that currently contains its rows, to locate a bad batch."""
    return table_files.trace_file_lineage(Archive(spark, data_dir).table("log_files"))
