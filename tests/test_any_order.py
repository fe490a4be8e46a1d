"""Tests for ingesting out-of-order archive records in bounded micro-batches."""

from __future__ import annotations

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.errors import StaleWrite
from landfall.plans.common import without_checkpoint
from landfall.plans.drills.faults import (
    FaultInjectingTable,
    SimulatedCrash,
    crash,
    no_fault,
)
from landfall.sinks.retry import ExponentialBackoff
from landfall.sinks.table import Table
from landfall.sources import archive
from landfall.streaming import intake
from landfall.streaming.job import IngestJob, run_concurrently
from landfall.streaming.landing import LandingSink
from tests.support.landings import (
    MALFORMED_JSON,
    PARTITION,
    checked,
    read_offsets,
    plain,
)
from tests.support.tables import Tables, to_dataframe, record
from tests.support.verdicts import assert_expected_result, run_job

LANDING_JOBS = [
    "ingest_topic_to_table",
    "ingest_typed_table",
    "land_raw_payloads",
    "land_shard_records",
    "dead_letter_routing",
]


def store(sink: LandingSink, *batches: list[int]) -> None:
    for offsets in batches:
        batch_df = to_dataframe(sink.table.spark, map(record, offsets))
        sink.open(batch_df)
        sink.store(batch_df)


def test_jobs_handle_shuffled_input_across_batches(
    spark, sample_root, tmp_path, monkeypatch
):
    source_tables = Tables(sample_root / "sf0.001")
    for name in ("kafka_records.parquet", "shard_records.parquet"):
        rows = pq.read_table(source_tables.folder / name)
        shuffled_indices = Random(1).sample(range(len(rows)), len(rows))
        (tmp_path / name).mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(shuffled_indices[part::3]),
                tmp_path / name / f"{part}.parquet",
            )
    original_stream_files = archive.stream_files
    batches = []
    original_store = LandingSink.store
    monkeypatch.setattr(
        archive,
        "stream_files",
        lambda *args: original_stream_files(*args[:3], max_bytes=1),
    )
    monkeypatch.setattr(
        LandingSink, "store", lambda *args: batches.append(original_store(*args))
    )
    results = run_concurrently(
        [partial(run_job, spark, name, Tables(tmp_path)) for name in LANDING_JOBS]
    )
    assert len(batches) >= 3 * len(LANDING_JOBS)
    for name, result in zip(LANDING_JOBS, results, strict=True):
        assert_expected_result(name, result, source_tables)


@pytest.mark.parametrize("restart", [IngestJob, without_checkpoint])
def test_late_messages_are_written_exactly_once_after_crash(
    spark, inbox, table, restart
):
    inbox.add([record(200), record(201, MALFORMED_JSON)])
    inbox.add(
        [record(7, MALFORMED_JSON), record(8), record(8), record(201, MALFORMED_JSON)]
    )
    with pytest.raises(SimulatedCrash):
        IngestJob(
            inbox.stream(),
            checked(
                FaultInjectingTable(spark, table.path, [no_fault, no_fault, crash])
            ),
        ).run_once()
    inbox.add(
        [record(5, MALFORMED_JSON), record(6), record(7, MALFORMED_JSON), record(200)]
    )
    sink = checked(table)
    restart(inbox.stream(), sink).run_once()
    assert (read_offsets(table), read_offsets(sink.quarantine)) == (
        [6, 8, 200],
        [5, 7, 201],
    )
    assert (sink.counters().total_messages, sink.offsets()) == (6, {PARTITION: 201})


def test_detects_concurrent_write_to_offset_gap_when_max_offset_is_unchanged(
    spark, table
):
    conflicting_table = FaultInjectingTable(
        spark, table.path, [no_fault, no_fault, lambda _table: store(plain(table), [1])]
    )
    store(plain(conflicting_table), [9], [1, 2])
    assert read_offsets(table) == [1, 2, 9]


def test_raises_stale_write_when_retries_are_exhausted(spark, table):
    def raise_stale_write(_table):
        raise StaleWrite("planned")

    delays = []
    failing_table = FaultInjectingTable(
        spark,
        table.path,
        [no_fault, *[raise_stale_write] * 9],
        backoff=ExponentialBackoff(1, sleep=delays.append),
    )
    with pytest.raises(StaleWrite):
        store(plain(failing_table), [0])
    assert delays == [0.1]


def test_deduplicates_late_redelivery_without_table_scan(table, monkeypatch):
    store(plain(table), [0, 1], [1000])
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_scan")
        store(plain(table), [0, 2, 1001])
    assert read_offsets(table) == [0, 1, 2, 1000, 1001]


def test_run_without_new_records_does_not_read_payloads(inbox, table):
    inbox.add([record(5), record(3, MALFORMED_JSON)])
    IngestJob(inbox.stream(), checked(table)).run_once()
    unreadable_df = inbox.stream().withColumn(
        "payload", F.raise_error("a payload was read").cast("binary")
    )
    without_checkpoint(unreadable_df, checked(table)).run_once()
    inbox.add([record(4)])
    with pytest.raises(Exception, match="a payload was read"):
        without_checkpoint(unreadable_df, checked(table)).run_once()


def test_receipts_are_compacted_and_looked_up_by_join(table, monkeypatch):
    monkeypatch.setattr(intake, "MAX_RECEIPT_FILES", 2)
    monkeypatch.setattr(intake, "MAX_LISTED_WORDS", 1)
    store(plain(table), [300], [200], [100], [101], [0, 100, 101, 200, 300])
    assert read_offsets(table) == [0, 100, 101, 200, 300]
    assert len(Table(table.spark, table.path).progress("writer").receipts.files) <= 2


def test_writer_can_alternate_between_ordered_and_unordered_sources(table):
    store(plain(table, in_order=True), [3, 4])
    store(plain(table), [4, 9], [7])
    store(plain(table, in_order=True), [9, 10])
    store(plain(table), [3, 7, 10, 12])
    assert read_offsets(table) == [3, 4, 7, 9, 10, 12]
