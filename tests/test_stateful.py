"""Monitors, keyed tables and deduplication across batches and restarts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest

from landfall.plans.monitors.jobs import JSON_TOPICS
from landfall.sinks import keyed
from landfall.sinks.keyed import KeyedTable
from landfall.sources.archive import Archive, filter_by_topics
from landfall.sources.local import local_rows
from landfall.sources.staging import assign_polls_by_offset, staged_polls
from landfall.streaming import monitors
from landfall.streaming.dedupe import DeduplicatingSink
from landfall.streaming.latest import LatestByKey
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.streams import FileStreamSource
from tests.support.tables import (
    assert_same_rows,
    to_dataframe,
    record,
    to_tuples,
    write_tables,
)
from tests.support.verdicts import assert_expected_result

FIVE_MINUTES = timedelta(minutes=5)
ALERT_RULE = {
    "window": timedelta(hours=1),
    "slide": timedelta(minutes=15),
    "min_messages": 20,
    "max_share": 0.1,
}

# Job name -> (source table, topics, monitor factory). Each monitor must match its job's expected result.
MONITORS = {
    "offset_progress": ("kafka_records", (), monitors.offset_progress),
    "offset_range_tracker": ("kafka_records", (), monitors.received_ranges),
    "windowed_throughput": (
        "kafka_records",
        (),
        partial(monitors.throughput, window=FIVE_MINUTES),
    ),
    "reject_rate_alerts": (
        "kafka_records",
        JSON_TOPICS,
        partial(monitors.reject_alerts, **ALERT_RULE),
    ),
    "faults_by_producer": ("kafka_records", JSON_TOPICS, monitors.producer_faults),
    "failure_bursts": (
        "ingest_errors",
        (),
        partial(monitors.incidents, gap=FIVE_MINUTES),
    ),
}


@pytest.fixture(scope="module")
def rows():
    return generate_edge_case_tables(2)


@pytest.fixture(scope="module")
def tables(rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), rows)


@pytest.mark.parametrize("job", MONITORS)
def test_monitor_is_independent_of_arrival_order_batching_and_restarts(
    spark, tmp_path, rows, tables, job
):
    table_name, topics, create_monitor = MONITORS[job]
    source = FileStreamSource(spark, tmp_path / "inbox", table_name)
    for splits in ((0, 1), (2,)):
        for split in splits:
            source.add(rows[table_name][split::3])
        result_df = create_monitor(
            filter_by_topics(source.stream(), *topics), str(tmp_path / "state")
        ).catch_up()
    assert_expected_result(job, result_df.toArrow(), tables)


def test_freshness_is_independent_of_stream_interleaving(spark, tmp_path, rows, tables):
    sources = {
        name: FileStreamSource(spark, tmp_path / name, name)
        for name in ("kafka_records", "log_txns")
    }
    specs_df = Archive(spark, str(tables.folder)).table("stream_specs")
    for name, split in (
        ("log_txns", 1),
        ("kafka_records", 0),
        ("kafka_records", 1),
        ("log_txns", 0),
    ):
        sources[name].add(rows[name][split::2])
        records_df, txns_df = (source.stream() for source in sources.values())
        result_df = monitors.monitor_table_freshness(
            records_df, txns_df, specs_df, str(tmp_path / "state")
        ).catch_up()
    assert_expected_result("table_freshness_monitor", result_df.toArrow(), tables)


def test_offset_gap_is_reported_immediately_and_closes_when_filled(inbox, tmp_path):
    monitor = monitors.received_ranges(inbox.stream(), str(tmp_path / "state"))
    inbox.add(map(record, (62, 63, 65)))
    assert_same_rows(
        monitor.catch_up(), [("events", 0, 62, 63, 1), ("events", 0, 65, 65, None)]
    )
    inbox.add([record(64)])
    assert_same_rows(monitor.catch_up(), [("events", 0, 62, 65, None)])


def test_tombstone_is_superseded_only_by_higher_offset(spark, inbox, tmp_path):
    latest_by_key = LatestByKey(spark, str(tmp_path / "current"))
    for offset, payload, expected in [
        (1, b"a", [(1,)]),
        (3, None, []),
        (2, b"late", []),
        (4, b"b", [(4,)]),
    ]:
        inbox.add(
            [record(offset, payload, msg_key=b""), record(offset + 10, b"keyless")]
        )
        latest_by_key.start(inbox.stream()).awaitTermination()
        assert to_tuples(latest_by_key.read().select("msg_offset")) == expected


def test_keyed_table_skips_replayed_batches_and_compacts_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_AFTER", range(2, 100))
    make_changes = partial(local_rows, spark, schema="k string, at int")
    table = KeyedTable(spark, str(tmp_path), ["k"], "at")
    table.create_if_absent(make_changes([]).schema)
    for batch_id in range(3):
        assert table.merge(
            make_changes([("hot", batch_id), (f"k{batch_id}", 0)]), "query", batch_id
        )
    assert not table.merge(make_changes([("hot", 99)]), "query", 2)
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 1
    assert_same_rows(table.read(), [("hot", 2), ("k0", 0), ("k1", 0), ("k2", 0)])


def test_deduplicating_sink_writes_each_message_once_on_first_delivery(inbox, table):
    for input_offsets, new_offsets in [
        ([5, 5, 1], [1, 5]),
        ([9], [9]),
        ([9, 7], [7]),
        ([0, 1, 5, 7, 10], [0, 10]),
    ]:
        previous_snapshot = table.latest()
        inbox.add(map(record, input_offsets))
        DeduplicatingSink(table).start(inbox.stream()).awaitTermination()
        appended_df = (
            table.read_since(previous_snapshot) if previous_snapshot else table.read()
        )
        assert_same_rows(
            appended_df.select("msg_offset"), [(offset,) for offset in new_offsets]
        )


@pytest.mark.parametrize(
    ("polls", "polls_per_batch", "batches"), [(3, 1, 3), (8, 5, 2)]
)
def test_staging_keeps_every_partition_in_offset_order(
    spark, tmp_path, polls, polls_per_batch, batches
):
    positions = [
        (partition, offset**2)
        for partition in range(3)
        for offset in range(40 * (partition + 1))
    ]
    records_df = to_dataframe(
        spark,
        [record(offset, partition_id=partition) for partition, offset in positions],
    )
    received_batches = []
    with staged_polls(assign_polls_by_offset(records_df, polls)) as staged:
        for stream_df in staged.arrivals(polls_per_batch):
            writer = stream_df.select("partition_id", "msg_offset").writeStream.trigger(
                availableNow=True
            )
            writer = writer.foreachBatch(
                lambda batch_df, _: received_batches.append(sorted(to_tuples(batch_df)))
            )
            writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(received_batches) == batches
    assert (
        sorted(
            (row for batch in received_batches for row in batch), key=lambda row: row[0]
        )
        == positions
    )
