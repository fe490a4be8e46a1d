"""Property checks for jobs whose results cannot be compared with exact expected values."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from collections.abc import Callable
from itertools import accumulate, product
from types import SimpleNamespace as Row

from landfall.config.types import parse_type
from tests.support.models import march_datetime, objects
from tests.support.plain_json import (
    boolean,
    double,
    format_partition_value,
    integer,
    string,
    decode_text,
)
from tests.support.tables import Tables, group_by

PROPERTY_CHECKS: dict[str, Callable[[list[Row], Tables], None]] = {}


def holds_for(function: Callable) -> Callable:
    PROPERTY_CHECKS[function.__name__] = function
    return function


def assert_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_valid_file_sizes(
    row_count: int, file_count: int, largest_file_rows: int, table_rows: int
) -> None:
    target_rows = max(500, math.ceil(table_rows / 200))
    min_files = math.ceil(row_count / target_rows)
    assert min_files <= file_count < 2 * min_files
    assert 0 < largest_file_rows <= target_rows


@holds_for
def continuous_run_graceful_stop(result: list[Row], tables: Tables) -> None:
    messages = [m for m in tables.messages("telemetry") if m.payload is not None]
    result = sorted(result, key=lambda r: (r.partition_id, r.msg_offset))
    expected = [
        (m.partition_id, m.msg_offset, m.msg_ts, decode_text(m.payload))
        for m in messages
    ]
    assert [
        (r.partition_id, r.msg_offset, r.msg_ts, r.payload) for r in result
    ] == expected
    runs = [(r.partition_id, r.run_no) for r in result]
    assert runs == sorted(runs)
    assert len(result) < 2 or {r.run_no for r in result} == {1, 2}


@holds_for
def buffered_large_files(result: list[Row], tables: Tables) -> None:
    messages = (m for m in tables.messages() if m.payload is not None)
    partitions = group_by(messages, lambda m: (m.topic, m.msg_ts and m.msg_ts.date()))
    expected = [
        (*key, len(group), sum(len(m.payload) for m in group))
        for key, group in partitions.items()
    ]
    assert Counter(
        (r.topic, r.msg_day, r.row_count, r.payload_bytes) for r in result
    ) == Counter(expected)
    for r in result:
        assert_valid_file_sizes(
            r.row_count,
            r.file_count,
            r.largest_file_rows,
            len(tables.rows("kafka_records")),
        )


@holds_for
def compact_small_files(result: list[Row], tables: Tables) -> None:
    landed_rows = tables.rows("landed_rows")
    partitions = group_by(landed_rows, lambda row: (row.transaction_date, row.currency))
    assert Counter((r.transaction_date, r.currency) for r in result) == Counter(
        partitions.keys()
    )
    for r in result:
        rows = partitions[r.transaction_date, r.currency]
        assert r.files_before == len({row.file_path for row in rows})
        assert (r.row_count, r.payload_bytes) == (
            len(rows),
            sum(len(row.payload.encode()) for row in rows),
        )
        assert_valid_file_sizes(
            r.row_count, r.files_after, r.largest_file_rows, len(landed_rows)
        )


@holds_for
def compression_codecs(result: list[Row], tables: Tables) -> None:
    sizes = [
        len(m.payload) for m in tables.messages("telemetry") if m.payload is not None
    ]
    explicit_codecs = [(codec, codec) for codec in ("gzip", "snappy", "lz4", "zstd")]
    expected = [*explicit_codecs, ("default", "snappy"), ("off", "uncompressed")]
    assert sorted((r.setting, r.codec) for r in result) == sorted(expected)
    assert {(r.row_count, r.payload_bytes) for r in result} == {
        (len(sizes), sum(sizes))
    }
    stored_bytes = {r.setting: r.stored_bytes for r in result}
    assert (
        not sizes
        or 0 < stored_bytes["zstd"] < stored_bytes["snappy"] < stored_bytes["off"]
    )


@holds_for
def rate_limited_batch_progress(result: list[Row], tables: Tables) -> None:
    sizes = [len(r.payload or b"") for r in tables.rows("kafka_records")]
    batches = sorted(result, key=lambda r: r.batch_no)
    assert [r.batch_no for r in batches] == list(range(1, len(batches) + 1))
    assert sum(r.messages for r in batches) == len(sizes)
    assert sum(r.bytes_processed for r in batches) == sum(sizes)
    assert [r.running_messages for r in batches] == list(
        accumulate(r.messages for r in batches)
    )
    assert [r.running_bytes for r in batches] == list(
        accumulate(r.bytes_processed for r in batches)
    )
    for r in batches:
        assert 0 < r.messages <= math.ceil(len(sizes) / 4)
        assert (r.final_messages, r.final_bytes) == (len(sizes), sum(sizes))


@holds_for
def approx_distinct_keys(result: list[Row], tables: Tables) -> None:
    keyed_rows = [
        r for r in tables.rows("kafka_records") if r.msg_key is not None and r.msg_ts
    ]
    daily_rows = group_by(keyed_rows, lambda r: (r.topic, r.msg_ts.date()))
    assert sorted((r.topic, r.msg_day) for r in result) == sorted(daily_rows)
    for r in result:
        cumulative_keys = {
            k.msg_key
            for k in keyed_rows
            if k.topic == r.topic and k.msg_ts.date() <= r.msg_day
        }
        assert r.keyed_rows == len(daily_rows[r.topic, r.msg_day])
        assert_close(
            r.day_keys, len({k.msg_key for k in daily_rows[r.topic, r.msg_day]})
        )
        assert_close(r.keys_so_far, len(cumulative_keys))


@holds_for
def approx_payload_sizes(result: list[Row], tables: Tables) -> None:
    rows_by_topic = group_by(
        (r for r in tables.rows("kafka_records") if r.payload is not None),
        lambda r: r.topic,
    )
    assert sorted(r.topic for r in result) == sorted(rows_by_topic)
    for r in result:
        sizes = [len(row.payload) for row in rows_by_topic[r.topic]]
        assert (r.payloads, r.max_bytes) == (len(sizes), max(sizes))
        for quantile, estimate in (
            (0.5, r.p50_bytes),
            (0.9, r.p90_bytes),
            (0.99, r.p99_bytes),
        ):
            assert estimate in sizes
            assert (
                sum(size < estimate for size in sizes) / len(sizes) <= quantile + 0.005
            )
            assert (
                sum(size <= estimate for size in sizes) / len(sizes) >= quantile - 0.005
            )


@holds_for
def approx_hot_keys(result: list[Row], tables: Tables) -> None:
    key_counts = Counter(
        (r.topic, r.msg_key)
        for r in tables.rows("kafka_records")
        if r.msg_key is not None
    )
    topic_counts = Counter(topic for topic, _ in key_counts.elements())
    hot_keys = {
        key for key, count in key_counts.items() if count >= 0.02 * topic_counts[key[0]]
    }
    assert hot_keys <= {(r.topic, r.msg_key) for r in result}
    for r in result:
        assert r.keyed_rows == topic_counts[r.topic]
        assert key_counts[r.topic, r.msg_key] >= 0.01 * r.keyed_rows
        assert (
            abs(r.estimated_rows - key_counts[r.topic, r.msg_key])
            <= 0.005 * r.keyed_rows
        )


@holds_for
def partition_column_candidates(result: list[Row], tables: Tables) -> None:
    parsed = objects(tables.rows("kafka_records"))
    topic_counts = Counter(row.topic for row, _ in parsed)
    values = [
        (row.topic, key, format_partition_value(value))
        for row, fields in parsed
        for key, value in fields.items()
    ]
    values_by_field = group_by(values, lambda value: value[:2])
    assert sorted((r.topic, r.field_name) for r in result) == sorted(values_by_field)
    for r in result:
        field_values = values_by_field[r.topic, r.field_name]
        assert (r.present_rows, r.lacking_rows) == (
            len(field_values),
            topic_counts[r.topic] - len(field_values),
        )
        assert_close(r.estimated_folders, len(set(field_values)))


@holds_for
def propose_table_schema(result: list[Row], tables: Tables) -> None:
    parsed = objects(tables.messages())
    topic_counts = Counter(m.topic for m, _ in parsed)
    entries = [
        (m.topic, key, value) for m, fields in parsed for key, value in fields.items()
    ]
    entries_by_field = group_by(entries, lambda entry: entry[:2])
    converters = {
        "utf8": string,
        "boolean": boolean,
        "int64": integer,
        "float64": double,
    }
    assert sorted((r.topic, r.field_name) for r in result) == sorted(entries_by_field)
    for r in result:
        values = [
            value
            for *_, value in entries_by_field[r.topic, r.field_name]
            if value is not None
        ]
        assert (r.filled_messages, r.is_nullable) == (
            len(values),
            len(values) < topic_counts[r.topic],
        )
        matches = {
            name: sum(convert(value) is not None for value in values)
            for name, convert in converters.items()
        }
        assert (
            0.98 * max(matches.values())
            <= r.suited_messages
            == matches.get(r.data_type, r.suited_messages)
        )
        assert r.data_type is None or str(parse_type(r.data_type)) == r.data_type


def split_runs(
    tables: Tables, predicate: Callable[[Row], bool]
) -> tuple[list[Row], list[Row]]:
    runs = {
        run.run_id: run for run in tables.rows("runner_runs") if predicate(run)
    }.values()
    return [r for r in runs if r.started_at < march_datetime(13)], [
        r for r in runs if r.started_at >= march_datetime(13)
    ]


@holds_for
def memory_sizing_model(result: list[Row], tables: Tables) -> None:
    def is_successful_with_metrics(run: Row) -> bool:
        metrics = (
            run.peak_memory_mb,
            run.total_messages,
            run.bytes_processed,
            run.duration_ms,
        )
        return run.outcome == "ok" and None not in metrics

    train_runs, test_runs = split_runs(tables, is_successful_with_metrics)
    assert sorted((r.run_id, r.peak_memory_mb) for r in result) == sorted(
        (r.run_id, r.peak_memory_mb) for r in test_runs
    )
    assert all(
        0 < r.predicted_mb < math.inf if train_runs else r.predicted_mb is None
        for r in result
    )
    if len(train_runs) >= 500:
        median = statistics.median(run.peak_memory_mb for run in train_runs)
        total_abs_error = sum(abs(r.predicted_mb - r.peak_memory_mb) for r in result)
        assert (
            total_abs_error <= sum(abs(median - r.peak_memory_mb) for r in result) / 2
        )


@holds_for
def run_overload_model(result: list[Row], tables: Tables) -> None:
    train_runs, test_runs = split_runs(tables, lambda run: run.outcome is not None)
    expected = [
        (run.run_id, run.outcome in ("timeout", "memory_limit")) for run in test_runs
    ]
    assert sorted((r.run_id, r.overloaded) for r in result) == sorted(expected)
    assert all(0 <= r.risk <= 1 for r in result)
    if len(train_runs) >= 500:
        rows_by_label = group_by(result, lambda r: r.overloaded)
        pairs = product(rows_by_label[True], rows_by_label[False])
        auc_terms = (
            (pos.risk > neg.risk) + (pos.risk == neg.risk) / 2 for pos, neg in pairs
        )
        assert statistics.fmean(auc_terms) >= 0.85
