"""Jobs that run all the streams listed in ``stream_specs`` concurrently."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config.listed import ListedStream, list_streams
from landfall.config.settings import StreamSettings, OffsetMigrationSettings, WriteMode
from landfall.config.types import Field
from landfall.errors import ConfigError, VerificationFailed
from landfall.functions.columns import named, null_to_zero
from landfall.operators.joins import union_by_name
from landfall.sinks.catalog import sanitize_identifier
from landfall.sources.archive import Archive
from landfall.sources.local import local_rows
from landfall.streaming.configured import build_job
from landfall.streaming.job import run_concurrently
from landfall.streaming.landing import LandingSink
from landfall.streaming.runner import run_streams
from landfall.workspace import new_workspace_path

MAX_CONCURRENT_STREAMS = 16

log = logging.getLogger(__name__)


def ingest_configured_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each stream from a valid config file into its own raw table and return message counts.

    Streams from an invalid config file have null counts. For the others, ``landed``, ``rejected`` and
    ``skipped`` (tombstones) add up to the topic's message count.
    """
    archive = Archive(spark, data_dir)
    streams = list_streams(archive.table("stream_specs"))
    sinks = _ingest_streams(
        archive, "landed_raw", [(s, s.raw_fields()) for s in streams if not s.refused]
    )
    skipped_counts = {
        stream_id: sink.counters().skipped_messages for stream_id, sink in sinks.items()
    }
    status_df = local_rows(
        spark,
        [
            (s.spec.stream_id, not s.refused, skipped_counts.get(s.spec.stream_id))
            for s in streams
        ],
        "stream_id long, ran boolean, skipped long",
    ).withColumn("lies_in", F.lit(None).cast("string"))
    outcome_dfs = (
        table.read().select(
            F.lit(stream_id).alias("stream_id"), F.lit(outcome).alias("lies_in")
        )
        for stream_id, sink in sinks.items()
        for outcome, table in (("landed", sink.table), ("rejected", sink.quarantine))
    )
    has_run = F.bool_or("ran")
    return (
        union_by_name(status_df, *outcome_dfs)
        .groupBy("stream_id")
        .agg(
            F.when(has_run, "ran").otherwise("refused").alias("status"),
            *(
                F.when(has_run, F.count_if(F.col("lies_in") == outcome)).alias(outcome)
                for outcome in ("landed", "rejected")
            ),
            F.max("skipped").alias("skipped"),
        )
    )


def ingest_any_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid stream into a table with its declared schema and return one row per column.

    Each row has the column's ``stored_type``, the table's row count (``landed_rows``), the column's
    non-null count (``filled_rows``), and the ``rejected_rows`` quarantined because of that column. Every
    listed stream also has a row with a null column name, which counts payload-level rejections.
    That row's ``status`` is ``ran``, ``refused`` (invalid config file) or ``unusable_schema``.
    """
    archive = Archive(spark, data_dir)
    runnable_streams = []
    status_rows = []
    for stream in list_streams(archive.table("stream_specs")):
        status = "refused" if stream.refused else "ran"
        try:
            if not stream.refused:
                runnable_streams.append((stream, stream.declared_fields()))
        except ConfigError as error:
            log.warning("stream %d is not run: %s", stream.spec.stream_id, error)
            status = "unusable_schema"
        status_rows.append(
            (stream.spec.stream_id, None, None, None, None, None, status)
        )
    sinks = _ingest_streams(archive, "landed_typed", runnable_streams)
    status_df = local_rows(
        spark,
        status_rows,
        "stream_id long, column_name string, stored_type string, landed_rows long, "
        "filled_rows long, rejected_rows long, status string",
    )
    column_stats_dfs = (
        stats_df.withColumn("stream_id", F.lit(stream_id))
        for stream_id, sink in sinks.items()
        for stats_df in (_count_non_null_by_column(sink), _rejections_by_column(sink))
    )
    return (
        union_by_name(status_df, *column_stats_dfs)
        .groupBy("stream_id", "column_name")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("stored_type", "landed_rows", "filled_rows")
            ),
            null_to_zero(F.sum("rejected_rows")).alias("rejected_rows"),
            F.max("status").alias("status"),
        )
    )


def take_over_configured_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each stream whose table has a legacy transaction log from the previous writer's offsets.

    Returns, per stream and non-empty partition, the ``inherited_offset``, outcome counts for the messages
    after it, and the final ``stored_offset``. All values are read back from the new tables.
    """
    archive = Archive(spark, data_dir)
    base_path = new_workspace_path(spark, "taken-over")
    specs_df = archive.table("stream_specs")
    specs_with_log_df = specs_df.join(
        archive.table("log_txns").select("sink_table").distinct(), "sink_table"
    )
    streams = {
        s.spec.stream_id: _build_takeover_settings(s, archive, base_path)
        for s in list_streams(specs_with_log_df)
    }
    sinks = {
        stream_id: build_job(spark, stream).landing
        for stream_id, stream in streams.items()
    }

    def run_and_get_versions() -> list[int]:
        run_streams(spark, list(streams.values()), threading.Event(), once=True)
        return [sink.table.snapshot().version for sink in sinks.values()]

    if run_and_get_versions() != run_and_get_versions():
        raise VerificationFailed(f"a second run changed a table in {base_path}")
    offset_rows = [
        (
            stream_id,
            key[1],
            progress.floor.get(key),
            progress.receipts.counts.get(key, 0),
            last_offset,
            None,
        )
        for stream_id, sink in sinks.items()
        for progress in [sink.table.progress(sink.writer)]
        for key, last_offset in progress.offsets.items()
    ]
    key_columns = ["stream_id", "partition_id"]
    outcome_dfs = (
        table.read()
        .select(F.lit(stream_id), named(partition_column), F.lit(outcome))
        .toDF(*key_columns, "lies_in")
        for stream_id, sink in sinks.items()
        for outcome, table, partition_column in (
            ("landed", sink.table, _get_kafka_partition_column(streams[stream_id])),
            ("rejected", sink.quarantine, "partition_id"),
        )
    )
    schema = "stream_id long, partition_id int, inherited long, taken long, stored long, lies_in string"
    non_empty_partitions_df = (
        archive.records()
        .select("topic", "partition_id")
        .distinct()
        .join(specs_df, "topic")
    )
    stats_df = (
        union_by_name(local_rows(spark, offset_rows, schema), *outcome_dfs)
        .groupBy(*key_columns)
        .agg(
            F.max("inherited").alias("inherited_offset"),
            *(
                F.count_if(F.col("lies_in") == outcome).alias(outcome)
                for outcome in ("landed", "rejected")
            ),
            (F.max("taken") - F.count("lies_in")).alias("skipped"),
            F.max("stored").alias("stored_offset"),
        )
    )
    return stats_df.join(non_empty_partitions_df, key_columns, "left_semi")


def _build_takeover_settings(
    stream: ListedStream, archive: Archive, base_path: str
) -> StreamSettings:
    stream_id = stream.spec.stream_id
    settings = stream.over_archive(
        archive.path("kafka_records"), f"{base_path}/{stream_id}", stream.raw_fields()
    )
    return replace(
        settings,
        name=f"taken-over-{stream_id}",
        sink=replace(settings.sink, write_mode=WriteMode.APPEND),
        take_over=OffsetMigrationSettings(log_path=archive.path("log_txns")),
    )


def _get_kafka_partition_column(stream: StreamSettings) -> str:
    return next(
        f.name
        for f in stream.sink.table_schema
        if f.metadata["record_part"] == "kafka_partition"
    )


def _ingest_streams(
    archive: Archive,
    database: str,
    streams: Sequence[tuple[ListedStream, Sequence[Field]]],
) -> Mapping[int, LandingSink]:
    """Ingest each stream into a new, registered table with the given fields; return the sinks by stream ID."""
    base_path = new_workspace_path(archive.spark, database)
    table_name_counts = Counter(
        sanitize_identifier(stream.spec.sink_table) for stream, _ in streams
    )
    jobs = {}
    for stream, fields in streams:
        stream_id, name = stream.spec.stream_id, stream.spec.sink_table
        settings = stream.over_archive(
            archive.path("kafka_records"), f"{base_path}/{stream_id}", fields
        )
        unique_name = (
            name
            if table_name_counts[sanitize_identifier(name)] == 1
            else f"{name}-stream-{stream_id}"
        )
        sink_settings = replace(
            settings.sink, database_name=database, table_name=unique_name
        )
        jobs[stream_id] = build_job(
            archive.spark,
            replace(settings, name=f"{database}-{stream_id}", sink=sink_settings),
        )
    run_concurrently([job.run_once for job in jobs.values()], MAX_CONCURRENT_STREAMS)
    return {stream_id: job.landing for stream_id, job in jobs.items()}


def _count_non_null_by_column(sink: LandingSink) -> DataFrame:
    df = sink.table.read()
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(stored_type).alias("stored_type"),
            F.count("*").alias("landed_rows"),
            F.count(named(name)).alias("filled_rows"),
        )
        for name, stored_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _rejections_by_column(sink: LandingSink) -> DataFrame:
    reason = F.col("reason")
    failed_field = F.regexp_extract(reason, r"(?s)\A(?:missing|misfit|null)_(.*)", 1)
    table_columns = sink.table.snapshot().schema.names
    candidate_names = (failed_field, F.concat(F.lit("kafka_"), failed_field))
    column_name = F.coalesce(
        *(F.when(name.isin(table_columns), name) for name in candidate_names)
    )
    return sink.quarantine.read().select(
        column_name.alias("column_name"), F.lit(1).alias("rejected_rows")
    )
