"""Fault injection drills for crashes, consumer rebalances and concurrent writes, run on the cluster's own storage."""

from __future__ import annotations

import logging
import threading
import time
from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import CommitConflict, StreamError
from landfall.functions.columns import null_to_zero
from landfall.functions.records import (
    PARTITION,
    POSITION_COLUMNS,
    app_id,
    byte_count,
    is_tombstone,
)
from landfall.operators.joins import union_by_name
from landfall.operators.layouts import ProjectionLayout, ValidJsonLayout
from landfall.operators.offsets import (
    distinct_messages,
    filter_as_of,
    last_offsets,
    offsets_to_df,
)
from landfall.operators.tally import BitmapAggregator, max_aggregate, messages, total
from landfall.plans import common
from landfall.plans.drills.faults import (
    Fault,
    FaultInjectingSink,
    FaultInjectingTable,
    SimulatedCrash,
    crash,
    no_fault,
    raise_next_error,
    require_fault_triggered,
    rival_commit,
)
from landfall.sinks.retry import ExponentialBackoff
from landfall.sinks.snapshot import OffsetUpdate
from landfall.sinks.table import Table
from landfall.sources.archive import Archive
from landfall.sources.staging import assign_polls_by_offset, staged_polls
from landfall.streaming.job import IngestJob, run_concurrently
from landfall.streaming.landing import LandingSink
from landfall.workspace import materialize, new_workspace_path

log = logging.getLogger(__name__)

_PAYLOAD_COLUMNS = [*POSITION_COLUMNS, "payload"]

MAX_RETRIES = 3
# Error kind -> (injection point, number of consecutive failures).
POLICY_SCENARIOS = {
    "kafka.health_check": ("source", 1),
    "source.transient": ("source", 2),
    "config.invalid": ("source", 1),
    "delta.table_load": ("open", MAX_RETRIES + 1),
    "kafka.offset_commit": ("finish", 1),
}


def crash_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topics despite a crash and a lost checkpoint; return totals and offsets per partition.

    The job crashes between writing and committing its second batch (or its only one) and is restarted.
    After it finishes, the full input is replayed at once with a fresh checkpoint to verify idempotency.
    """
    archive = Archive(spark, data_dir)
    records = archive.records().select(_PAYLOAD_COLUMNS)
    with staged_polls(assign_polls_by_offset(records, polls=3)) as polls:
        batch_count = len(polls.waiting)
        commit_faults = (
            [no_fault, no_fault, crash] if batch_count > 1 else [no_fault, crash]
        )
        table = FaultInjectingTable(
            spark, new_workspace_path(spark, "crash-drill"), commit_faults
        )
        sink = LandingSink(table, ProjectionLayout(*_PAYLOAD_COLUMNS), "lake-topics")
        job = IngestJob(polls.stream, sink, max_retries=1, retry_delay_ms=0)
        for _ in polls.arrivals():
            job.run_once()
    require_fault_triggered("crash", job.retries or not batch_count)
    replay_job = common.without_checkpoint(
        archive.record_stream().select(_PAYLOAD_COLUMNS), sink
    )
    common.assert_idempotent(table, replay_job.run_once)
    committed_offsets = offsets_to_df(records, sink.offsets()).withColumnRenamed(
        "last_offset", "txn_version"
    )
    return committed_offsets.join(
        _compute_totals(table, PARTITION), PARTITION, "left"
    ).select(
        *PARTITION,
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "distinct_offsets", "payload_bytes")
        ),
        app_id("topic", "partition_id").alias("app_id"),
        "txn_version",
    )


def rebalance_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the odd ``profiles`` partitions from consumer ``a`` to ``b``; return rows tagged by writer.

    ``a`` ingests the topic as of 10 March and keeps reading, but the rebalance happens before its next
    commit, so that batch is discarded. Both consumers then resume from the offsets in the table.
    """
    archive = Archive(spark, data_dir)
    path = new_workspace_path(spark, "handover-drill")
    stream = archive.record_stream("profiles").select(_PAYLOAD_COLUMNS)

    def consume(
        consumer_id: str, assigned_records: DataFrame, faults: Iterable[Fault] = ()
    ) -> None:
        written_by = F.lit(consumer_id).alias("written_by")
        layout = ProjectionLayout(
            "partition_id", "msg_offset", common.payload_text(), written_by
        )
        sink = LandingSink(
            FaultInjectingTable(spark, path, faults), layout, "lake-profiles"
        )
        common.without_checkpoint(assigned_records, sink).run_once()

    consume(
        "a",
        filter_as_of(
            stream, archive.records("profiles"), common.start_of_utc_day("2025-03-10")
        ),
    )
    pre_rebalance_snapshot = Table(spark, path).snapshot()
    try:
        consume("a", stream, [crash])
    except SimulatedCrash:
        log.warning(
            "a has lost partitions before its commit, and its batch is discarded"
        )
    require_fault_triggered(
        "reassignment", Table(spark, path).snapshot() == pre_rebalance_snapshot
    )
    even_partitions, odd_partitions = _split_even_odd(stream)
    run_concurrently(
        [partial(consume, "a", even_partitions), partial(consume, "b", odd_partitions)]
    )
    return Table(spark, path).read()


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the same table partitions from two concurrent jobs; return totals per Kafka partition and writer.

    A barrier makes their first commits target the same version, so at least one conflict is retried.
    """
    path = new_workspace_path(spark, "race-drill")
    commit_barrier = threading.Barrier(2)

    def build_writer_job(writer_id: str, assigned_records: DataFrame) -> IngestJob:
        table = FaultInjectingTable(
            spark, path, [lambda _table: commit_barrier.wait(timeout=600)]
        )
        layout = ProjectionLayout(
            *_PAYLOAD_COLUMNS, F.lit(writer_id).alias("writer"), partition_by=["topic"]
        )
        return IngestJob(assigned_records, LandingSink(table, layout, writer_id))

    records = Archive(spark, data_dir).records().select(_PAYLOAD_COLUMNS)
    with staged_polls(assign_polls_by_offset(records, polls=3)) as polls:
        jobs = list(
            map(build_writer_job, ("even", "odd"), _split_even_odd(polls.stream))
        )
        for _ in polls.arrivals():
            run_concurrently([job.run_once for job in jobs])
    require_fault_triggered(
        "conflict", any(job.landing.table.conflicts for job in jobs)
    )
    return _compute_totals(Table(spark, path), [*PARTITION, "writer"])


def write_with_retry(
    spark: SparkSession, data_dir: str, *, topic: str = "applogs"
) -> DataFrame:
    """Try to commit a topic's messages under no faults, two conflicts, persistent conflicts and a crash.

    Returns one row per scenario with the attempt count, total backoff and table state visible to readers.
    """
    payloads = Archive(spark, data_dir).records(topic).filter(~is_tombstone())
    batch = materialize(distinct_messages(payloads.select(_PAYLOAD_COLUMNS)))
    offset_update = OffsetUpdate("retry-drill", after=last_offsets(batch))
    scenarios = {
        "clean": [],
        "conflict_twice": [rival_commit, rival_commit],
        "conflict_always": repeat(rival_commit),
        "fatal": [crash],
    }
    return union_by_name(
        *run_concurrently(
            [
                partial(_attempt, batch, offset_update, *item)
                for item in scenarios.items()
            ]
        )
    )


def run_under_error_policy(
    spark: SparkSession, data_dir: str, *, time_scale: float = 0.01
) -> DataFrame:
    """Ingest ``profiles`` in two runs, injecting errors into the second; return one row per error kind.

    The job decides from the error kind whether to fail or to back off and retry. ``wait_ms`` is the sum
    of the nominal retry delays; the actual sleep time is scaled by ``time_scale``.
    """
    archive = Archive(spark, data_dir)
    stream = archive.record_stream("profiles")
    initial_records = filter_as_of(
        stream, archive.records("profiles"), common.start_of_utc_day("2025-03-10")
    )

    def run_scenario(kind: str, injection_point: str, failure_count: int) -> DataFrame:
        errors = defaultdict(
            lambda: iter(()),
            {
                injection_point: repeat(
                    StreamError(kind, "planned fault"), failure_count
                )
            },
        )

        def open_source() -> DataFrame:
            raise_next_error(errors["source"])
            return stream

        sink_args = (
            common.create_temp_table(spark, "policy-drill"),
            ValidJsonLayout(*_PAYLOAD_COLUMNS),
            "lake-profiles",
        )
        common.without_checkpoint(initial_records, LandingSink(*sink_args)).run_once()
        sink = FaultInjectingSink(
            *sink_args, on_open=errors["open"], on_finish=errors["finish"]
        )
        job = IngestJob(
            open_source,
            sink,
            max_retries=MAX_RETRIES,
            sleep=lambda s: time.sleep(s * time_scale),
        )
        try:
            job.run_once()
            outcome = "completed"
        except StreamError as error:
            outcome = "exhausted" if job.retries else "fatal"
            log.warning("gave up after %d retries: %s", job.retries, error)
        landed = sink.table.read().select(F.lit(True).alias("is_landed"))
        return landed.union(sink.quarantine.read().select(F.lit(False))).select(
            F.lit(kind).alias("scenario"),
            F.lit(outcome).alias("outcome"),
            F.lit(job.retries).alias("retries"),
            F.lit(job.waited_ms).cast("long").alias("wait_ms"),
            F.count_if("is_landed").alias("landed"),
            F.count_if(~F.col("is_landed")).alias("quarantined"),
        )

    return union_by_name(
        *run_concurrently(
            [
                partial(run_scenario, kind, *spec)
                for kind, spec in POLICY_SCENARIOS.items()
            ]
        )
    )


def _attempt(
    batch: DataFrame, step: OffsetUpdate, scenario: str, faults: Iterable[Fault]
) -> DataFrame:
    spark, backoff_delays = batch.sparkSession, []

    def record_and_sleep(seconds: float) -> None:
        backoff_delays.append(seconds)
        time.sleep(seconds)

    reader = common.create_temp_table(spark, f"retry-drill-{scenario}")
    reader.append(None, schema=batch.schema)
    writer = FaultInjectingTable(
        spark,
        reader.path,
        faults,
        backoff=ExponentialBackoff(MAX_RETRIES, sleep=record_and_sleep),
    )
    try:
        writer.append(batch, advance=step)
    except (CommitConflict, SimulatedCrash) as error:
        log.warning(
            "%s: gave up after %d attempts: %s", scenario, writer.attempts, error
        )
    return reader.read().select(
        F.lit(scenario).alias("scenario"),
        F.lit(writer.attempts).alias("attempts"),
        F.lit(round(sum(backoff_delays) * 1000)).cast("long").alias("backoff_ms"),
        F.lit(reader.progress(step.writer) is not None).alias("is_committed"),
        *common.control_totals(),
    )


def _split_even_odd(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_even = F.col("partition_id") % 2 == 0
    return records.filter(is_even), records.filter(~is_even)


def _compute_totals(table: Table, group_columns: list[str]) -> DataFrame:
    aggregator = BitmapAggregator(
        group_columns,
        row_count=total(F.lit(1)),
        distinct_offsets=messages(),
        last_offset=max_aggregate("msg_offset"),
        payload_bytes=total(byte_count()),
    )
    return aggregator(table.read())
