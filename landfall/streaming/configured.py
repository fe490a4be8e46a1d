"""Build an ingest job from a stream's settings."""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.sql import SparkSession

from landfall.config.settings import SinkSettings, StreamSettings
from landfall.errors import ConfigError
from landfall.operators.dead_letters import to_dead_letters
from landfall.operators.layouts import DeclaredLayout
from landfall.operators.offsets import Offsets
from landfall.operators.table_logs import get_stored_offsets
from landfall.sinks.catalog import register_table, register_delta_table
from landfall.sinks.delta import DeltaTable
from landfall.sinks.retry import ExponentialBackoff
from landfall.sinks.snapshot import WriterProgress
from landfall.sinks.table import Table
from landfall.sources.archive import read_files
from landfall.sources.kafka import send
from landfall.sources.source import open_source
from landfall.storage import HadoopStore, configure_s3_path
from landfall.streaming.job import IngestJob
from landfall.streaming.landing import LandingSink
from landfall.streaming.metrics import IngestCounters

log = logging.getLogger(__name__)


def build_job(spark: SparkSession, stream: StreamSettings) -> IngestJob:
    """Build the ingest job configured by ``stream``. Nothing is read or written until it runs."""
    source_settings = stream.source
    processing = stream.processing
    sink = stream.sink
    source = open_source(spark, source_settings)
    table = open_table(spark, stream)
    on_commit = [
        lambda _progress: publish_to_catalog(table, sink),
        lambda progress: source.commit(progress.offsets),
    ]
    if processing.enable_metrics:
        on_commit.append(partial(_log_counters, stream.name))
    on_reject = []
    if dead_letter_topic := processing.dead_letter_topic:
        on_reject.append(
            lambda rejected_df: send(
                to_dead_letters(rejected_df), source_settings, dead_letter_topic
            )
        )
    landing = LandingSink(
        table,
        DeclaredLayout(sink.table_schema, sink.partition_columns),
        source_settings.consumer_group,
        mode=sink.write_mode,
        merge_schema=sink.merge_schema,
        overwrite_schema=sink.overwrite_schema,
        start_after=(
            partial(inherited_offsets, spark, stream)
            if stream.take_over
            else source.skipped_at_start
        ),
        in_order=source.in_order,
        on_reject=on_reject,
        on_commit=on_commit,
    )
    return IngestJob(
        lambda: source.stream(processing, landing.offsets()),
        landing,
        name=stream.name,
        interval_ms=processing.checkpoint_interval_ms,
        max_retries=processing.max_retries,
        retry_delay_ms=processing.retry_delay_ms,
    )


def inherited_offsets(spark: SparkSession, stream: StreamSettings) -> Offsets:
    """Read the offsets of the previous writer, configured in ``take_over``, from its transaction log."""
    take_over = stream.take_over
    source = stream.source
    if not HadoopStore(spark, take_over.log_path).matches(take_over.log_path):
        raise ConfigError(
            f"there are no log entries to take over at {take_over.log_path}"
        )
    log_entries = read_files(spark, take_over.log_path, "log_txns")
    table = take_over.table or stream.sink.table_name
    writer = take_over.writer or source.consumer_group
    return get_stored_offsets(log_entries, table, writer, source.topic)


def open_table(spark: SparkSession, stream: StreamSettings) -> Table | DeltaTable:
    """Return the stream's target table, configured with its write settings."""
    sink = stream.sink
    table_class = DeltaTable if sink.type == "delta" else Table
    return table_class(
        spark,
        configure_s3_path(spark, sink.path, sink.region),
        compression=stream.processing.codec,
        target_file_rows=sink.target_file_rows,
        backoff=ExponentialBackoff(stream.processing.max_retries),
    )


def publish_to_catalog(table: Table | DeltaTable, sink: SinkSettings) -> None:
    """Register or update the table in the catalog if the sink specifies a database."""
    if not sink.database_name:
        return
    if isinstance(table, DeltaTable):
        register_delta_table(
            table, sink.catalog_name, sink.database_name, sink.table_name
        )
    else:
        register_table(table, sink.database_name, sink.table_name)


def _log_counters(stream_name: str, progress: WriterProgress) -> None:
    log.info(
        json.dumps(
            {"stream": stream_name} | IngestCounters(**progress.counters).report()
        )
    )
