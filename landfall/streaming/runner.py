"""Run and monitor the streams defined in a settings file, and maintain their tables."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from landfall.config.settings import StreamSettings
from landfall.errors import ConfigError
from landfall.maintenance.compaction import compact
from landfall.maintenance.vacuum import find_unused_directories
from landfall.sinks.delta import DeltaTable
from landfall.sinks.snapshot import WriterProgress
from landfall.sources.source import open_source
from landfall.streaming.configured import build_job, open_table, publish_to_catalog
from landfall.streaming.job import run_concurrently
from landfall.streaming.metrics import IngestCounters

# Target rows per compacted file for tables that do not set ``target_file_rows``.
COMPACTED_FILE_ROWS = 2_000_000
# How long files are retained after their table stops referencing them.
RETENTION = timedelta(days=7)


def run_streams(
    spark: SparkSession,
    streams: Sequence[StreamSettings],
    stop_event: threading.Event,
    *,
    once: bool = False,
) -> list[dict]:
    """Run all streams concurrently until ``stop_event`` is set or, with ``once``, no input remains.

    Returns each stream's ``status`` and the ``outcome`` of its write mode. A failed stream does
    not affect the others; its error is raised after they finish.
    """

    def run_stream(stream: StreamSettings) -> dict:
        job = build_job(spark, stream)
        outcome = job.run_once(stop_event) if once else job.run_until(stop_event)
        return {"outcome": outcome} | status(spark, stream)

    return run_concurrently([partial(run_stream, stream) for stream in streams])


def status(spark: SparkSession, stream: StreamSettings) -> dict:
    """Return the counters and the last offset per partition that a stream has committed to its table."""
    progress = (
        open_table(spark, stream).progress(stream.source.consumer_group)
        or WriterProgress()
    )
    topic_offsets = {
        partition: offset
        for (topic, partition), offset in progress.offsets.items()
        if topic == stream.source.topic
    }
    return IngestCounters(**progress.counters).report() | {"offsets": topic_offsets}


def check_source(spark: SparkSession, stream: StreamSettings) -> dict:
    """Raise ``SourceUnavailable`` unless the stream's topic has partitions, or its archive exists."""
    return open_source(spark, stream.source).check()


def lag(spark: SparkSession, stream: StreamSettings) -> dict:
    """Return the table's offset lag per partition, with ``None`` where no offset has been committed."""
    committed_offsets = status(spark, stream)["offsets"]
    lag_by_partition = {
        partition: (
            max(int(last_offset) - int(committed_offsets[partition]), 0)
            if partition in committed_offsets
            else None
        )
        for (_, partition), last_offset in sorted(
            open_source(spark, stream.source).last_offsets().items()
        )
    }
    return {"lag": lag_by_partition}


def compact_table(spark: SparkSession, stream: StreamSettings) -> dict:
    """Compact the small files in a stream's table. Safe to call while the stream is running."""
    sink = replace(
        stream.sink,
        target_file_rows=stream.sink.target_file_rows or COMPACTED_FILE_ROWS,
    )
    table = open_table(spark, replace(stream, sink=sink))
    if isinstance(table, DeltaTable):
        table.optimize()
        return {"optimized": table.path}
    rewritten = compact(table)
    publish_to_catalog(table, sink)
    return {"rewritten_folders": rewritten}


def list_unused(spark: SparkSession, stream: StreamSettings) -> dict:
    """List the directories of a stream's table that are safe to delete."""
    table = open_table(spark, stream)
    if isinstance(table, DeltaTable):
        raise ConfigError(
            f"{stream.name} lands in a Delta table, which has its own VACUUM"
        )
    return {"unused": find_unused_directories(table, RETENTION)}
