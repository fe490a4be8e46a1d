"""Tests for the job retry policy and for inheriting offsets from a table's previous writer."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.config.loader import parse_settings
from landfall.errors import ConfigError, StreamError
from landfall.functions import error_policy
from landfall.plans.drills.faults import raise_next_error
from landfall.sources.local import local_rows
from landfall.streaming.configured import build_job
from landfall.streaming.job import IngestJob
from tests.support.landings import read_offsets, plain
from tests.support.tables import assert_same_rows, record, to_arrow, to_tuples

TAKEOVER_CONFIG = """
streams:
  - name: successor
    source: {type: files, options: {path: "${INBOX}", topic: events, consumer_group: new}}
    take_over: {log_path: "${LOG}", writer: old}
    sink:
      type: parquet
      options:
        path: "${TABLE}"
        table_name: t
        table_schema: [{name: kafka_partition, data_type: int32}, {name: kafka_offset, data_type: int64}]
"""


def make_failing_job(
    source, table, errors: list[Exception], delays: list[float]
) -> IngestJob:
    pending_errors = iter(errors)

    def open_source():
        raise_next_error(pending_errors)
        return source.stream()

    source.add([record(0)])
    return IngestJob(
        open_source, plain(table), max_retries=3, retry_delay_ms=7, sleep=delays.append
    )


def test_retry_delay_depends_on_error_kind(inbox, table):
    errors = [
        StreamError("kafka.health_check", ""),
        StreamError("source.transient", ""),
        OSError(),
    ]
    delays = []
    make_failing_job(inbox, table, errors, delays).run_once()
    assert (delays, read_offsets(table)) == ([1, 5, 0.007], [0])


def test_raises_last_error_when_retries_are_exhausted(inbox, table):
    errors = [StreamError("delta.table_load", f"attempt {n}") for n in range(9)]
    delays = []
    with pytest.raises(StreamError, match="attempt 3"):
        make_failing_job(inbox, table, errors, delays).run_once()
    assert delays == [2, 2, 2]


def test_config_error_is_not_retried(inbox, table):
    delays = []
    with pytest.raises(ConfigError):
        make_failing_job(inbox, table, [ConfigError("planned")], delays).run_once()
    assert (delays, table.exists()) == ([], False)


def test_retry_policy_column_expressions_match_python(spark):
    kinds = [
        "kafka.consumption",
        "delta.write",
        "config.missing",
        "serialization.json",
        "io",
        "kafka",
        "Delta.x",
    ]
    kind = F.col("kind")
    delay_ms = F.when(
        error_policy.is_retryable(kind), error_policy.retry_delay_ms(kind)
    )
    delays_df = local_rows(spark, [(name,) for name in kinds], "kind string").select(
        delay_ms
    )
    assert to_tuples(delays_df) == [
        (error_policy.get_retry_delay_ms(name),) for name in kinds
    ]


def test_stream_inherits_offsets_and_reads_untracked_partitions_from_earliest(
    spark, inbox, table, tmp_path
):
    log_path = tmp_path / "log.parquet"
    (stream,) = parse_settings(
        TAKEOVER_CONFIG,
        {"INBOX": str(inbox.folder), "LOG": str(log_path), "TABLE": table.path},
    ).streams
    inbox.add(
        record(offset, partition_id=partition)
        for partition in range(2)
        for offset in range(3)
    )
    with pytest.raises(ConfigError, match="no log entries"):
        build_job(spark, stream).run_once()
    entries = [
        ("t", 1, "old-0", 2),
        ("t", 2, "old-0", 1),
        ("t", 3, "new-1", 2),
        ("other", 1, "old-1", 2),
    ]
    columns = ("sink_table", "table_version", "app_id", "txn_version")
    pq.write_table(
        to_arrow("log_txns", (dict(zip(columns, entry)) for entry in entries)), log_path
    )
    build_job(spark, stream).run_once()
    assert_same_rows(table.read(), [(0, 2), (1, 0), (1, 1), (1, 2)])
