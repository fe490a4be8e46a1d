"""Tests for bounded reads using handwritten input rows."""

from __future__ import annotations

from landfall.operators.polling import find_unstored_messages
from tests.support.tables import assert_same_rows, to_dataframe, record


def test_returns_all_messages_for_partition_or_table_without_log_entries(spark):
    subscription = {"topic": "events", "consumer_group": "g"}
    streams = [
        subscription | {"stream_id": 1, "sink_table": "logged"},
        subscription | {"stream_id": 2, "sink_table": "new"},
    ]
    log_entry = {
        "sink_table": "logged",
        "table_version": 1,
        "app_id": "g-0",
        "txn_version": 0,
    }
    offset_commit = subscription | {"commit_id": 1, "partition_id": 1, "next_offset": 6}
    unstored_df = find_unstored_messages(
        to_dataframe(spark, streams, "stream_specs"),
        to_dataframe(spark, [log_entry], "log_txns"),
        to_dataframe(spark, [offset_commit], "offset_commits"),
        to_dataframe(spark, [record(0), record(1), record(5, partition_id=1)]),
    )
    assert_same_rows(
        unstored_df.select("stream_id", "partition_id", "msg_offset", "is_skipped"),
        [
            (1, 0, 1, False),
            (1, 1, 5, True),
            (2, 0, 0, False),
            (2, 0, 1, False),
            (2, 1, 5, True),
        ],
    )
