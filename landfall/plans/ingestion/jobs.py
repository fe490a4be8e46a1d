"""Jobs that ingest streams into tables. Each returns its output as read back from storage."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.config.loader import load_settings
from landfall.config.types import declare_field
from landfall.functions.records import (
    POSITION_COLUMNS,
    byte_count,
    header_value,
    is_tombstone,
    decode_utf8_lossy,
)
from landfall.functions.times import utc_day
from landfall.maintenance.compaction import compact, get_partition_file_stats
from landfall.operators.dead_letters import REASON_HEADER, to_dead_letters, origin_text
from landfall.operators.joins import join_lookup, union_by_name
from landfall.operators.layouts import ProjectionLayout, raw_bytes_layout
from landfall.operators.offsets import filter_as_of, offsets_to_df
from landfall.plans import common
from landfall.plans.common import (
    MESSAGE_COLUMNS,
    start_of_utc_day,
    create_temp_table,
    payload_text,
    without_checkpoint,
)
from landfall.sinks.snapshot import WriterProgress
from landfall.sinks.table import Table
from landfall.sources.archive import Archive
from landfall.sources.shards import normalize_shard_records
from landfall.sources.staging import (
    POLL_COLUMN,
    assign_polls_round_robin,
    assign_polls_by_offset,
    rate_limited,
    staged_polls,
)
from landfall.streaming.configured import build_job
from landfall.streaming.dedupe import DeduplicatingSink, drop_recent_duplicates
from landfall.streaming.job import IngestJob
from landfall.streaming.landing import LandingSink
from landfall.streaming.latest import LatestByKey
from landfall.streaming.refinery import RawTableRefiner
from landfall.streaming.state import start_query
from landfall.workspace import new_workspace_path

PAYMENT_FIELDS = (
    declare_field("payment_id", "int64", nullable=False),
    declare_field("transaction_date", "date32", nullable=False),
    declare_field("currency", "utf8", nullable=False),
    declare_field("amount", "decimal128(18,2)", nullable=False),
)


def ingest_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payments exactly once, as text, partitioned by transaction date and currency.

    The settings in ``payments_raw.yaml`` also compress and register the table. Messages with no timestamp,
    invalid JSON or a missing partition key are quarantined.
    """
    return _run_from_settings(spark, data_dir, "payments_raw.yaml").read()


def ingest_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payments using the schema in ``payments_typed.yaml``, quarantining records that do not conform."""
    return _run_from_settings(spark, data_dir, "payments_typed.yaml").read()


def land_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payloads of all topics as unmodified bytes, using the fixed raw schema."""
    table = create_temp_table(spark, "raw-payloads", compression="snappy")
    records = Archive(spark, data_dir).record_stream().select(MESSAGE_COLUMNS)
    job = IngestJob(records, LandingSink(table, raw_bytes_layout(), "raw-payloads"))
    job.run_once()
    common.assert_idempotent(table, job.run_once)
    return table.read()


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payments and return the quarantined messages, unmodified, with their rejection reason."""
    sink = LandingSink(
        create_temp_table(spark, "payments-raw"),
        common.raw_payments_layout(),
        "lake-payments",
    )
    job = IngestJob(Archive(spark, data_dir).record_stream("payments"), sink)
    job.run_once()
    common.assert_idempotent(sink.quarantine, job.run_once)
    dead_letters = sink.quarantine.read()
    return dead_letters.select(
        "partition_id", "msg_offset", "msg_key", "payload", "msg_ts", "reason"
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payments and return the messages for a dead-letter topic, with their headers decoded.

    Each message keeps its key and payload; its headers identify the original message and the rejection reason.
    """
    sink = LandingSink(
        create_temp_table(spark, "payments-raw"),
        common.raw_payments_layout(),
        "lake-payments",
    )
    IngestJob(Archive(spark, data_dir).record_stream("payments"), sink).run_once()
    dead_letters = to_dead_letters(sink.quarantine.read())
    reason = decode_utf8_lossy(header_value(REASON_HEADER))
    return dead_letters.select(
        origin_text().alias("origin"), reason.alias("reason"), "msg_key", "payload"
    )


def scheduled_run_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the application logs in four scheduled runs, tagging each row with its ``run_no``.

    The first two runs read the topic as of 7 and 12 March; the others read all of it. Each run starts
    with a fresh checkpoint, so it resumes only from the offsets stored in the table.
    """
    archive = Archive(spark, data_dir)
    table = create_temp_table(spark, "applogs-raw")
    stream = archive.record_stream("applogs").select(MESSAGE_COLUMNS)
    for run_no, day in enumerate(("2025-03-07", "2025-03-12", None, None), start=1):
        available_records = (
            filter_as_of(stream, archive.records("applogs"), start_of_utc_day(day))
            if day
            else stream
        )
        without_checkpoint(
            available_records,
            LandingSink(table, _text_layout_with_run_no(run_no), "lake-applogs"),
        ).run_once()
    return table.read()


def continuous_run_graceful_stop(
    spark: SparkSession, data_dir: str, *, topic: str = "telemetry"
) -> DataFrame:
    """Ingest a topic with a long-running job that is stopped gracefully mid-backlog and restarted.

    The job stops once its first rows are committed, and the topic's last message arrives while it is
    down. ``run_no`` indicates whether a row was written before or after the restart.
    """
    records = Archive(spark, data_dir).records(topic).select(MESSAGE_COLUMNS)
    table = create_temp_table(spark, "continuous")
    stop_event = threading.Event()
    last_position = (
        records.filter(~is_tombstone())
        .agg(F.max(F.struct(*POSITION_COLUMNS)))
        .first()[0]
    )
    is_delayed = F.lit(False)
    if last_position:
        is_delayed = (records.partition_id == last_position.partition_id) & (
            records.msg_offset >= last_position.msg_offset
        )
    backlog = records.filter(~is_delayed)
    delayed_records = records.filter(is_delayed).withColumn(POLL_COLUMN, F.lit(3))
    if backlog.filter(~is_tombstone()).isEmpty():
        stop_event.set()

    with staged_polls(
        union_by_name(assign_polls_by_offset(backlog, polls=3), delayed_records)
    ) as polls:

        def poll_until_rows_committed(progress: WriterProgress) -> None:
            if progress.counters["successful_messages"]:
                stop_event.set()
            polls.deliver()

        first_run_sink = LandingSink(
            table,
            _text_layout_with_run_no(1),
            "lake",
            on_commit=[poll_until_rows_committed],
        )
        IngestJob(polls.stream, first_run_sink).run_until(stop_event)
        for stream in polls.arrivals():
            IngestJob(
                stream, LandingSink(table, _text_layout_with_run_no(2), "lake")
            ).run_once()
    return table.read()


def backfill_unordered_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all topics from overlapping date ranges, newest first, tagging each row with its ``run_no``.

    The runs cover 12 March onwards, then 7 to 12 March, then all records. Each limits a batch to half
    its input rows, and relies only on the table to determine what has already been ingested.
    """
    records = Archive(spark, data_dir).records().select(MESSAGE_COLUMNS)
    table = create_temp_table(spark, "backfill")
    day = utc_day("msg_ts")
    date_filters = (
        day >= "2025-03-12",
        day.between("2025-03-07", "2025-03-12"),
        F.lit(True),
    )
    for run_no, date_filter in enumerate(date_filters, start=1):
        run_records = records.filter(date_filter)
        sink = LandingSink(
            table,
            ProjectionLayout(*MESSAGE_COLUMNS, F.lit(run_no).alias("run_no")),
            "backfill",
        )
        with rate_limited(run_records, math.ceil(run_records.count() / 2)) as stream:
            without_checkpoint(stream, sink).run_once()
    full_stream = Archive(spark, data_dir).record_stream().select(MESSAGE_COLUMNS)
    common.assert_idempotent(table, without_checkpoint(full_stream, sink).run_once)
    return table.read()


def refine_raw_table(
    spark: SparkSession, data_dir: str, *, appends: int = 3
) -> DataFrame:
    """Append to the raw payments table in batches, maintaining a typed table deduplicated by payment ID."""
    landed = Archive(spark, data_dir).table("landed_rows")
    raw_table = create_temp_table(spark, "payments-raw")
    refiner = RawTableRefiner(
        raw_table,
        new_workspace_path(spark, "payments-refined"),
        PAYMENT_FIELDS,
        ["payment_id"],
    )
    for batch_index in range(appends):
        raw_table.append(
            landed.filter(
                F.pmod(F.hash("file_path"), F.lit(appends)) == batch_index
            ).drop("file_path")
        )
        refiner.start().awaitTermination()
    common.assert_idempotent(refiner.quarantine, refiner.catch_up)
    refiner.typed.fold()
    return refiner.read()


def resume_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion into the payments table using ``payments_taken_over.yaml``; ``is_new`` marks added rows."""
    table = common.create_landed_payments_table(spark, data_dir)
    initial_snapshot = table.snapshot()
    _run_from_settings(spark, data_dir, "payments_taken_over.yaml", table.path)
    existing_rows = table.read(initial_snapshot).withColumn("is_new", F.lit(False))
    new_rows = table.read_since(initial_snapshot).withColumn("is_new", F.lit(True))
    return existing_rows.union(new_rows).select(
        "kafka_partition",
        "kafka_offset",
        "payload",
        *common.PAYMENT_PARTITION_COLUMNS,
        "is_new",
    )


def land_shard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a sharded source using the fixed raw schema, stopping once and resuming by sequence number.

    ``is_checkpoint`` marks the record at each shard's final committed offset in the table.
    """
    archive = Archive(spark, data_dir)
    table = create_temp_table(spark, "shards-raw")
    records = normalize_shard_records(archive.stream("shard_records")).select(
        MESSAGE_COLUMNS
    )
    sink = LandingSink(table, raw_bytes_layout(), "lake-shards")
    initial_records = filter_as_of(
        records,
        normalize_shard_records(archive.table("shard_records")),
        start_of_utc_day("2025-03-10"),
    )
    for available_records in (initial_records, records):
        without_checkpoint(available_records, sink).run_once()
    join_keys = ["stream_topic", "stream_partition"]
    committed_offsets = offsets_to_df(records, sink.offsets()).toDF(
        *join_keys, "last_offset"
    )
    with_last_offset = join_lookup(
        table.read(), committed_offsets, join_keys, "left", spread="stream_offset"
    )
    is_checkpoint = F.col("stream_offset").eqNullSafe(F.col("last_offset"))
    return with_last_offset.withColumn("is_checkpoint", is_checkpoint).drop(
        "last_offset"
    )


def buffered_large_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topics from many small polls into a few large files; return file stats per table partition.

    Polls are buffered in the source, uncommitted, until five accumulate or the stream ends. Partitions
    left with small files from multiple writes are compacted afterwards.
    """
    records = Archive(spark, data_dir).records().select(MESSAGE_COLUMNS)
    table = create_temp_table(
        spark, "topics-by-day", target_file_rows=common.target_rows_per_file(records)
    )
    layout = ProjectionLayout(
        *MESSAGE_COLUMNS,
        utc_day("msg_ts").alias("msg_day"),
        partition_by=["topic", "msg_day"],
    )
    with staged_polls(assign_polls_by_offset(records, polls=8)) as polls:
        for stream in polls.arrivals(5):
            IngestJob(stream, LandingSink(table, layout, "lake-topics")).run_once()
    compact(table)
    return get_partition_file_stats(table, payload_bytes=byte_count())


def upsert_latest_by_key(
    spark: SparkSession, data_dir: str, *, topic: str = "profiles"
) -> DataFrame:
    """Upsert the latest value for each key of a changelog topic, across batches and restarts."""
    changes = (
        Archive(spark, data_dir).records(topic).select(*MESSAGE_COLUMNS, "msg_key")
    )
    latest_by_key = LatestByKey(spark, new_workspace_path(spark, "current"))
    _run_with_restart(changes, latest_by_key.start)
    latest_by_key.table.fold()
    return latest_by_key.read().select(
        "partition_id", "msg_key", "msg_offset", "msg_ts", payload_text()
    )


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages across batches and restarts, writing each in the batch that first delivers it."""
    records = (
        Archive(spark, data_dir)
        .records()
        .select(*POSITION_COLUMNS, "msg_key", "payload", "msg_ts")
    )
    table = create_temp_table(spark, "deduplicated")
    _run_with_restart(records, DeduplicatingSink(table).start)
    return table.read()


def forward_without_recent_repeats(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "profiles",
    remember: str = "1 day",
) -> DataFrame:
    """Write a topic to plain Parquet files, dropping duplicates read within the ``remember`` window.

    Unlike ``dedupe_redeliveries``, this tracks offsets in Spark's state store, so it works with any sink.
    """
    records = (
        Archive(spark, data_dir)
        .records(topic)
        .select(*POSITION_COLUMNS, "msg_key", "payload", "msg_ts")
    )
    path = new_workspace_path(spark, "forwarded")

    def start_parquet_query(stream: DataFrame) -> StreamingQuery:
        writer = (
            drop_recent_duplicates(stream, remember)
            .writeStream.format("parquet")
            .option("path", path)
        )
        return start_query(stream, writer, f"{path}/_checkpoint")

    _run_with_restart(records, start_parquet_query)
    return spark.read.schema(records.schema).parquet(path)


def _run_from_settings(
    spark: SparkSession, data_dir: str, file_name: str, table_path: str | None = None
) -> Table:
    """Run the stream defined in a bundled settings file, then rerun it to verify idempotency."""
    variables = {
        "RECORDS_PATH": Archive(spark, data_dir).path("kafka_records"),
        "LOG_PATH": Archive(spark, data_dir).path("log_txns"),
        "TABLE_PATH": table_path
        or new_workspace_path(spark, file_name.removesuffix(".yaml")),
    }
    with resources.as_file(resources.files(__package__) / file_name) as path:
        (stream_config,) = load_settings(path, variables).streams
    job = build_job(spark, stream_config)
    job.run_once()
    common.assert_idempotent(job.landing.table, job.run_once)
    return job.landing.table


def _text_layout_with_run_no(run_no: int) -> ProjectionLayout:
    run_no_column = F.lit(run_no).alias("run_no")
    return ProjectionLayout(
        "partition_id", "msg_offset", "msg_ts", payload_text(), run_no_column
    )


def _run_with_restart(
    records: DataFrame, start_stream: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Stream ``records`` out of order in three batches, restarting the query before each."""
    with staged_polls(assign_polls_round_robin(records, polls=3)) as polls:
        for stream in polls.arrivals():
            start_stream(stream).awaitTermination()
