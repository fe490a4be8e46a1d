"""Read archived records and related logs, stored as Parquet tables in one directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config.settings import MAX_BATCH_BYTES, ProcessingSettings, SourceSettings
from landfall.errors import SourceUnavailable
from landfall.operators.offsets import Offsets, last_offsets
from landfall.sources.shards import normalize_shard_records
from landfall.storage import HadoopStore

# Every table is read with an explicit schema, so schema drift in the files cannot change a job's columns.
SCHEMAS = {
    "kafka_records": """
        topic string, partition_id int, msg_offset bigint, msg_key binary, payload binary,
        msg_ts timestamp, ts_type int, headers array<struct<hdr_key: string, hdr_value: binary>>""",
    "shard_records": """
        shard_stream string, shard_id string, sequence_number string, partition_key string,
        payload binary, arrived_at timestamp""",
    "landed_rows": """
        kafka_topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp,
        kafka_timestamp_type string, payload string, transaction_date string, currency string,
        file_path string""",
    "log_txns": """
        sink_table string, table_version bigint, committed_at timestamp, app_id string,
        txn_version bigint, last_updated bigint""",
    "log_files": """
        sink_table string, table_version bigint, committed_at timestamp, file_action string,
        file_path string, partition_dir string, size_bytes bigint, num_records bigint,
        data_change boolean""",
    "store_objects": "sink_table string, file_path string, size_bytes bigint, modified_at timestamp",
    "offset_commits": """
        commit_id bigint, consumer_group string, topic string, partition_id int,
        next_offset bigint, committed_at timestamp, member_id string""",
    "runner_runs": """
        run_id bigint, stream_id bigint, backend string, started_at timestamp,
        memory_limit_mb int, batch_size int, cold_start boolean, backlog bigint,
        duration_ms bigint, total_messages bigint, successful_messages bigint,
        failed_messages bigint, bytes_processed bigint, batches_processed bigint,
        delta_writes bigint, kafka_commits bigint, peak_memory_mb double, outcome string""",
    "ingest_errors": """
        error_id bigint, run_id bigint, stream_id bigint, batch_no int, error_kind string,
        occurred_at timestamp, detail string""",
    "topic_partitions": "topic string, partition_id int, leader string",
    "stream_specs": """
        stream_id bigint, config_name string, stream_name string, bootstrap_servers string,
        topic string, consumer_group string, auto_offset_reset string, max_poll_records int,
        max_retries int, enable_compression boolean, compression_type string, sink_table string,
        write_mode string, partition_columns array<string>,
        table_schema array<struct<field_name: string, data_type: string, is_nullable: boolean>>""",
}


class Archive:
    """A folder in which each table is a file or a directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_files(self.spark, self.path(name), name)

    def stream(self, name: str) -> DataFrame:
        return stream_files(self.spark, self.path(name), name)

    def records(self, *topics: str) -> DataFrame:
        """Read the Kafka records for the given topics, or for all topics if none are given."""
        return filter_by_topics(self.table("kafka_records"), *topics)

    def record_stream(self, *topics: str) -> DataFrame:
        return filter_by_topics(self.stream("kafka_records"), *topics)


class ArchiveSource:
    """A ``Source`` of type ``files`` or ``shard_files``."""

    in_order = False

    def __init__(self, spark: SparkSession, source: SourceSettings) -> None:
        self._spark = spark
        self._source = source
        self._table = (
            "shard_records" if source.type == "shard_files" else "kafka_records"
        )

    def check(self) -> dict:
        _require_archive_exists(self._spark, self._source.path)
        return {"path": self._source.path}

    def stream(
        self, processing: ProcessingSettings, stored_offsets: Offsets
    ) -> DataFrame:
        source = self._source
        limits = (source.max_batch_files, source.max_batch_bytes)
        return self._records(
            stream_files(self._spark, source.path, self._table, *limits)
        )

    def last_offsets(self) -> Offsets:
        self.check()
        return last_offsets(
            self._records(read_files(self._spark, self._source.path, self._table))
        )

    def skipped_at_start(self) -> Offsets:
        return self.last_offsets() if self._source.auto_offset_reset == "latest" else {}

    def commit(self, stored_offsets: Offsets) -> None:
        """No-op: an archive does not track consumer offsets."""

    def _records(self, rows: DataFrame) -> DataFrame:
        return filter_by_topics(
            normalize_shard_records(rows) if self._table == "shard_records" else rows,
            self._source.topic,
        )


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    max_files: int | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a single file, or the files arriving in a directory, with the schema of ``table``.

    Each micro-batch reads the oldest ``max_files`` files or, if that is unset, as many as fit in
    ``max_bytes`` (at least one).
    """
    _require_archive_exists(spark, path)
    parent, slash, name = path.rstrip("/").rpartition("/")
    # Spark can only stream a single file if its path is a glob pattern.
    pattern = path if re.search(r"[*?{\[]", path) else f"{parent}{slash}{{{name}}}"
    trigger_limits = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**trigger_limits)
        .parquet(pattern)
    )


def _require_archive_exists(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` matches nothing, since a stream over a missing path would just appear idle."""
    if not HadoopStore(spark, path).matches(path):
        raise SourceUnavailable(f"there is nothing at {path}")


def filter_by_topics(records: DataFrame, *topics: str) -> DataFrame:
    return records.filter(F.col("topic").isin(*topics)) if topics else records
