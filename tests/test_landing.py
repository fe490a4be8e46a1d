"""Tests for exactly-once ingestion across replays, crashes, shutdowns and write modes."""

from __future__ import annotations

import threading
from itertools import repeat

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from landfall.config.settings import WriteMode
from landfall.errors import SchemaMismatch, TableExists
from landfall.operators.layouts import ProjectionLayout
from landfall.plans.common import without_checkpoint
from landfall.plans.drills.faults import (
    FaultInjectingTable,
    SimulatedCrash,
    crash,
    no_fault,
)
from landfall.streaming.job import IngestJob, run_concurrently
from landfall.streaming.landing import LandingSink, WriteModeOutcome
from tests.support.landings import (
    MALFORMED_JSON,
    PARTITION,
    checked,
    read_offsets,
    plain,
)
from tests.support.tables import to_dataframe, record

OLD_ROW = -1


@pytest.fixture
def existing(spark, table):
    table.append(to_dataframe(spark, [record(OLD_ROW)]).select("msg_offset"))
    return table


def test_ingests_in_batches_and_rerun_is_noop(inbox, table):
    for batch in (range(5), range(5, 10)):
        inbox.add(record(offset, f"text {offset}".encode()) for offset in batch)
    committed_offsets = []
    sink = plain(
        table,
        on_commit=[
            lambda progress: committed_offsets.append(progress.offsets.get(PARTITION))
        ],
    )
    job = IngestJob(inbox.stream(), sink)
    assert job.run_once() is WriteModeOutcome.CREATED
    assert committed_offsets == [None, 4, 9]
    assert job.run_once() is WriteModeOutcome.RESUMED
    assert read_offsets(table) == list(range(10))
    assert (
        job.landing.counters().batches_processed,
        job.landing.counters().avg_batch_size,
    ) == (2, 5)


def test_offsets_advance_past_tombstones_and_dead_letters(inbox, table):
    inbox.add(
        [
            record(3),
            record(8, None, partition_id=1),
            record(5, MALFORMED_JSON, partition_id=2),
        ]
    )
    inbox.add([record(4, None)])
    sink = checked(table)
    IngestJob(inbox.stream(), sink).run_once()
    assert sink.offsets() == {("events", 0): 4, ("events", 1): 8, ("events", 2): 5}
    assert sink.counters().report() == {
        "total_messages": 4,
        "successful_messages": 1,
        "failed_messages": 1,
        "skipped_messages": 2,
        "bytes_processed": 7,
        "batches_processed": 2,
        "avg_batch_size": 2,
        "table_writes": 1,
        "offset_commits": 2,
    }


def test_deduplicates_redeliveries_within_and_across_batches(inbox, table):
    inbox.add([record(1), record(0), record(1)])
    inbox.add([record(0), record(2)])
    IngestJob(inbox.stream(), plain(table)).run_once()
    assert read_offsets(table) == [0, 1, 2]


@pytest.mark.parametrize("restart", [IngestJob, without_checkpoint])
def test_crash_between_quarantine_and_table_writes_creates_no_duplicates(
    spark, inbox, table, restart
):
    inbox.add([record(0), record(1, MALFORMED_JSON)])
    inbox.add([record(2), record(3, MALFORMED_JSON)])
    failing_sink = checked(
        FaultInjectingTable(spark, table.path, [no_fault, no_fault, crash])
    )
    with pytest.raises(SimulatedCrash):
        IngestJob(inbox.stream(), failing_sink).run_once()
    sink = checked(table)
    assert (read_offsets(table), read_offsets(sink.quarantine)) == ([0], [1, 3])
    restart(inbox.stream(), sink).run_once()
    assert (read_offsets(table), read_offsets(sink.quarantine)) == ([0, 2], [1, 3])
    assert sink.counters().total_messages == 4


def test_crash_after_commit_replays_hooks_without_duplicating_rows(inbox, table):
    def crash_after_data_commit(progress):
        if progress.offsets:
            raise SimulatedCrash

    inbox.add([record(0)])
    with pytest.raises(SimulatedCrash):
        IngestJob(
            inbox.stream(), plain(table, on_commit=[crash_after_data_commit])
        ).run_once()
    hook_calls = []
    IngestJob(inbox.stream(), plain(table, on_commit=[hook_calls.append])).run_once()
    assert read_offsets(table) == [0]
    assert [progress.offsets for progress in hook_calls] == [{PARTITION: 0}]


@pytest.mark.parametrize("in_order", [True, False])
def test_task_retries_do_not_duplicate_rows_or_inflate_counters(spark, table, in_order):
    @F.udf("long")
    def fail_first_attempt(offset):
        if offset % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise OSError("planned loss of a task")
        return offset

    batch_df = to_dataframe(spark, map(record, range(400)))
    layout = ProjectionLayout(
        fail_first_attempt("msg_offset").alias("msg_offset"),
        "topic",
        partition_by=["topic"],
    )
    sink = LandingSink(table, layout, "writer", in_order=in_order)
    sink.open(batch_df)
    sink.store(batch_df)
    assert (read_offsets(table), sink.counters().total_messages) == (
        list(range(400)),
        400,
    )


def test_batch_is_retried_after_overlapping_concurrent_commit(spark, table):
    batch_df = to_dataframe(spark, map(record, range(4)))

    def commit_overlapping_batch(_table):
        concurrent_sink = plain(table)
        concurrent_sink.open(batch_df)
        concurrent_sink.store(batch_df.filter("msg_offset < 2"))

    slow_sink = plain(
        FaultInjectingTable(spark, table.path, [no_fault, commit_overlapping_batch])
    )
    slow_sink.open(batch_df)
    slow_sink.store(batch_df)
    assert read_offsets(table) == [0, 1, 2, 3]


def test_max_retries_applies_to_consecutive_failures(spark, inbox, table):
    for offset in range(3):
        inbox.add([record(offset)])
    flaky_table = FaultInjectingTable(spark, table.path, [no_fault, crash] * 3)
    IngestJob(
        inbox.stream(), plain(flaky_table), max_retries=1, retry_delay_ms=0
    ).run_once()
    assert read_offsets(table) == [0, 1, 2]
    inbox.add([record(3)])
    failing_table = FaultInjectingTable(spark, table.path, repeat(crash))
    with pytest.raises(SimulatedCrash):
        IngestJob(
            inbox.stream(), plain(failing_table), max_retries=2, retry_delay_ms=0
        ).run_once()
    assert failing_table.attempts == 3


def test_graceful_stop_commits_only_the_in_flight_batch(spark, inbox, table):
    inbox.add([record(0)])
    inbox.add([record(1)])
    stop_event = threading.Event()
    interrupting_table = FaultInjectingTable(
        spark, table.path, [no_fault, lambda _table: stop_event.set()]
    )
    IngestJob(inbox.stream(), plain(interrupting_table)).run_until(stop_event)
    assert read_offsets(table) == [0]
    assert not spark.streams.active
    IngestJob(inbox.stream(), plain(table)).run_once()
    assert read_offsets(table) == [0, 1]


def test_long_running_job_ingests_new_records(inbox, table):
    stop_event = threading.Event()

    def send_next(progress):
        last_offset = progress.offsets.get(PARTITION, -1)
        if last_offset < 2:
            inbox.add([record(last_offset + 1)])
        else:
            stop_event.set()

    IngestJob(inbox.stream(), plain(table, on_commit=[send_next])).run_until(stop_event)
    assert read_offsets(table) == [0, 1, 2]


@pytest.mark.parametrize("mode", WriteMode)
def test_every_write_mode_creates_table_then_resumes(inbox, table, mode):
    for offset, outcome in enumerate(
        [WriteModeOutcome.CREATED, WriteModeOutcome.RESUMED]
    ):
        inbox.add([record(offset)])
        assert IngestJob(inbox.stream(), plain(table, mode=mode)).run_once() is outcome
    assert read_offsets(table) == [0, 1]


@pytest.mark.parametrize(
    ("mode", "outcome", "content"),
    [
        (WriteMode.APPEND, WriteModeOutcome.APPENDED, [OLD_ROW, 0, 1]),
        (WriteMode.OVERWRITE, WriteModeOutcome.REPLACED, [0, 1]),
        (WriteMode.IGNORE, WriteModeOutcome.IGNORED, [OLD_ROW]),
    ],
)
def test_write_mode_is_applied_to_existing_table(
    inbox, existing, mode, outcome, content
):
    inbox.add([record(0)])
    inbox.add([record(1)])
    assert IngestJob(inbox.stream(), plain(existing, mode=mode)).run_once() is outcome
    assert read_offsets(existing) == content


def test_existing_table_enforces_write_mode_and_schema(inbox, existing):
    inbox.add([record(0)])
    with pytest.raises(TableExists):
        IngestJob(
            inbox.stream(), plain(existing, mode=WriteMode.ERROR_IF_EXISTS)
        ).run_once()
    with pytest.raises(SchemaMismatch):
        IngestJob(inbox.stream(), checked(existing)).run_once()
    assert existing.snapshot().version == 1
    IngestJob(inbox.stream(), checked(existing, merge_schema=True)).run_once()
    assert (read_offsets(existing), existing.read().columns) == (
        [OLD_ROW, 0],
        ["msg_offset", "n"],
    )


def test_overwrite_keeps_the_old_rows_until_new_ones_are_committed(
    spark, inbox, existing
):
    inbox.add([record(0)])
    failing_sink = plain(
        FaultInjectingTable(spark, existing.path, [crash]), mode=WriteMode.OVERWRITE
    )
    with pytest.raises(SimulatedCrash):
        IngestJob(inbox.stream(), failing_sink).run_once()
    assert read_offsets(existing) == [OLD_ROW]


def test_overwrite_happens_once_per_consumer_group(spark, existing):
    batches = [
        to_dataframe(spark, [record(partition, partition_id=partition)])
        for partition in range(2)
    ]

    def write_batch(table, batch_df):
        sink = plain(table, mode=WriteMode.OVERWRITE)
        sink.open(batch_df)
        sink.store(batch_df)

    write_batch(
        FaultInjectingTable(
            spark, existing.path, [lambda _table: write_batch(existing, batches[0])]
        ),
        batches[1],
    )
    assert read_offsets(existing) == [0, 1]


def test_overwrite_from_empty_topic_truncates_table(inbox, existing):
    IngestJob(inbox.stream(), plain(existing, mode=WriteMode.OVERWRITE)).run_once()
    assert read_offsets(existing) == []


@pytest.mark.parametrize("mode", [WriteMode.APPEND, WriteMode.OVERWRITE])
def test_starting_offsets_apply_to_a_new_writer_only(inbox, existing, mode):
    inbox.add(map(record, range(3)))
    starting_offsets = {PARTITION: 1, ("events", 7): 70}
    IngestJob(
        inbox.stream(), plain(existing, mode=mode, start_after=lambda: starting_offsets)
    ).run_once()
    inbox.add([record(3)])
    resumed_sink = plain(existing, mode=mode, start_after=lambda: {PARTITION: 99})
    IngestJob(inbox.stream(), resumed_sink).run_once()
    assert set(read_offsets(existing)) - {OLD_ROW} == {2, 3}
    assert resumed_sink.offsets() == {PARTITION: 3, ("events", 7): 70}


def test_string_sequence_numbers_resume_in_numeric_order(spark, table):
    numeric_offsets_df = to_dataframe(spark, map(record, (98, 99, 100, 101)))
    records_df = numeric_offsets_df.withColumn(
        "msg_offset", F.col("msg_offset").cast("string")
    )
    sink = plain(table)
    sink.open(records_df)
    sink.store(records_df.filter("length(msg_offset) = 2"))
    sink.store(records_df)
    assert (table.read().count(), sink.offsets()) == (4, {PARTITION: "101"})


def test_concurrent_job_failures_are_isolated():
    completed_jobs = []
    with pytest.raises(ExceptionGroup) as exc_info:
        run_concurrently([lambda: 1 / 0, lambda: completed_jobs.append("other")])
    assert exc_info.group_contains(ZeroDivisionError)
    assert completed_jobs == ["other"]
