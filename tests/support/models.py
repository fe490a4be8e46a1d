"""Plain-Python reference models that compute the expected output of jobs SQL cannot express."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import batched
from types import SimpleNamespace as Row

from landfall.config.types import Field, declare_field
from tests.support import plain_json as js
from tests.support.plain_json import (
    EPOCH,
    INVALID,
    parse_json,
    parse_json_object,
    decode_text,
)
from tests.support.tables import Tables, group_by, position

MODELS: dict[str, Callable[[Tables], Iterable[tuple]]] = {}

PARTITION_KEYS = ("transaction_date", "currency")
JSON_TOPICS = ("payments", "profiles", "telemetry")
VALID_YEARS = range(1900, 2201)


def model(function: Callable) -> Callable:
    MODELS[function.__name__] = function
    return function


def march_datetime(day: int) -> datetime:
    return datetime(2025, 3, day, tzinfo=UTC)


def header(message: Row, key: str) -> bytes | None:
    values = [
        h["hdr_value"] for h in message.headers or [] if h and h["hdr_key"] == key
    ]
    return next((value for value in reversed(values) if value is not None), None)


def objects(messages: Iterable[Row]) -> list[tuple[Row, dict]]:
    return [
        (m, fields)
        for m in messages
        if (fields := parse_json_object(m.payload)) is not None
    ]


def folder(payload: bytes | str | None) -> tuple[str, ...] | None:
    fields = parse_json_object(payload) or {}
    has_all_keys = all(key in fields for key in PARTITION_KEYS)
    return (
        tuple(js.format_partition_value(fields[key]) for key in PARTITION_KEYS)
        if has_all_keys
        else None
    )


def is_acceptable(message: Row) -> bool:
    return message.msg_ts is not None and folder(message.payload) is not None


def landed_position(row: Row) -> tuple[str, int, int]:
    return row.kafka_topic, row.kafka_partition, row.kafka_offset


def is_at_or_below_landed_offset(pos: tuple, landed_positions: Iterable[tuple]) -> bool:
    return any(
        other[:2] == pos[:2] and other[2] >= pos[2] for other in landed_positions
    )


def high_watermarks_at(messages: list[Row], cutoff: datetime) -> dict[int, int]:
    return {
        m.partition_id: m.msg_offset for m in messages if m.msg_ts and m.msg_ts < cutoff
    }


def time_span(messages: Iterable[Row]) -> tuple[datetime | None, datetime | None]:
    timestamps = [m.msg_ts for m in messages if m.msg_ts]
    return min(timestamps, default=None), max(timestamps, default=None)


def partition_keys(stream: Row) -> list[str]:
    return [key for key in stream.partition_columns or [] if key is not None]


def has_invalid_config(tables: Tables, stream: Row) -> bool:
    config_streams = (
        s for s in tables.rows("stream_specs") if s.config_name == stream.config_name
    )
    return not all(
        s.bootstrap_servers and s.topic and s.sink_table and s.table_schema
        for s in config_streams
    )


@model
def ingest_topic_to_table(tables: Tables) -> Iterator[tuple]:
    for m in filter(is_acceptable, tables.messages("payments")):
        timestamp_type = "LogAppendTime" if m.ts_type == 1 else "CreateTime"
        yield *position(m), m.msg_ts, timestamp_type, decode_text(m.payload), *folder(
            m.payload
        )


@model
def ingest_typed_table(tables: Tables) -> Iterator[tuple]:
    parsers = {
        "payment_id": js.integer,
        "account_id": js.string,
        "transaction_date": js.day,
        "currency": js.string,
        "amount": partial(js.decimal, precision=18, scale=2),
        "status": js.string,
    }
    for *row, invalid_fields in parse_typed_rows(tables.messages("payments"), parsers):
        _, _, payment_id, _, *date_currency_and_amount, _ = row
        if not invalid_fields and None not in (payment_id, *date_currency_and_amount):
            yield tuple(row)


@model
def ingest_configured_streams(tables: Tables) -> Iterator[tuple]:
    for stream in tables.rows("stream_specs"):
        if has_invalid_config(tables, stream):
            yield stream.stream_id, "refused", None, None, None
            continue
        messages = tables.messages(stream.topic)
        payloads = [m.payload for m in messages if m.payload is not None]
        landed_count = sum(
            set(partition_keys(stream)) <= set(parse_json_object(p) or ())
            for p in payloads
        )
        yield stream.stream_id, "ran", landed_count, len(payloads) - landed_count, len(
            messages
        ) - len(payloads)


def is_record_field(field: Field) -> bool:
    return field.name == "payload" or field.name.startswith("kafka_")


def has_value(message: Row, payload_fields: dict, field: Field) -> bool:
    if is_record_field(field):
        return field.name != "kafka_timestamp" or message.msg_ts is not None
    return payload_fields.get(field.name) is not None


def rejection_columns(
    message: Row, fields: Sequence[Field], keys: Sequence[str]
) -> list[str | None]:
    """Return the columns that fail validation, in check order; ``None`` marks a payload-level failure."""
    typed_fields = [field for field in fields if not is_record_field(field)]
    value = parse_json(message.payload) if typed_fields or keys else {}
    if value is INVALID:
        return [None]
    if not isinstance(value, dict):
        return [*keys, None]
    return (
        [key for key in keys if key not in value]
        + [
            field.name
            for field in typed_fields
            if not js.conforms_to_type(value.get(field.name), field.type)
        ]
        + [
            field.name
            for field in fields
            if not field.nullable and not has_value(message, value, field)
        ]
    )


def expected_column_stats(
    messages: list[Row], fields: Sequence[Field], keys: Sequence[str]
) -> Iterator[tuple]:
    validated = [
        (m, rejection_columns(m, fields, keys))
        for m in messages
        if m.payload is not None
    ]
    landed = [
        (m, parse_json_object(m.payload))
        for m, failed_columns in validated
        if not failed_columns
    ]
    reject_counts = Counter(
        failed_columns[0] for _, failed_columns in validated if failed_columns
    )
    for field in fields:
        non_nulls = sum(
            has_value(m, payload_fields, field) for m, payload_fields in landed
        )
        yield field.name, field.type.storage().simpleString(), len(
            landed
        ), non_nulls, reject_counts[field.name], None
    for key in set(keys) - {field.name for field in fields}:
        yield key, "string", len(landed), len(landed), reject_counts[key], None
    yield None, None, None, None, reject_counts[None], "ran"


@model
def ingest_any_declared_schema(tables: Tables) -> Iterator[tuple]:
    for spec in tables.rows("stream_specs"):
        is_complete = all(
            entry and entry["field_name"] and entry["data_type"]
            for entry in spec.table_schema
        )
        if is_complete and not has_invalid_config(tables, spec):
            entries = (entry.values() for entry in spec.table_schema)
            fields = [
                declare_field(name, data_type, nullable is not False)
                for name, data_type, nullable in entries
            ]
            column_stats = expected_column_stats(
                tables.messages(spec.topic), fields, partition_keys(spec)
            )
            yield from ((spec.stream_id, *stats) for stats in column_stats)
        else:
            status = (
                "refused" if has_invalid_config(tables, spec) else "unusable_schema"
            )
            yield spec.stream_id, None, None, None, None, 0, status


@model
def take_over_configured_streams(tables: Tables) -> Iterator[tuple]:
    logs = group_by(
        sorted(tables.rows("log_txns"), key=lambda e: e.table_version),
        lambda e: e.sink_table,
    )
    for stream in (s for s in tables.rows("stream_specs") if s.sink_table in logs):
        stored_offsets = {
            entry.app_id: entry.txn_version for entry in logs[stream.sink_table]
        }
        for partition, messages in group_by(
            tables.messages(stream.topic), lambda m: m.partition_id
        ).items():
            last_offset = stored_offsets.get(f"{stream.consumer_group}-{partition}")
            consumed = [
                m for m in messages if last_offset is None or m.msg_offset > last_offset
            ]
            payloads = [m.payload for m in consumed if m.payload is not None]
            landed_count = sum(
                set(partition_keys(stream)) <= set(parse_json_object(p) or ())
                for p in payloads
            )
            counts = (
                landed_count,
                len(payloads) - landed_count,
                len(consumed) - len(payloads),
            )
            yield stream.stream_id, partition, last_offset, *counts, (
                consumed[-1].msg_offset if consumed else last_offset
            )


@model
def refine_raw_table(tables: Tables) -> Iterator[tuple]:
    valid_rows = []
    for row, fields in objects(tables.rows("landed_rows")):
        values = (
            js.integer(fields.get("payment_id")),
            js.day(fields.get("transaction_date")),
            js.string(fields.get("currency")),
            js.decimal(fields.get("amount"), 18, 2),
        )
        if None not in values:
            valid_rows.append(
                (row.kafka_partition, row.kafka_offset, row.payload, values)
            )
    for rows in group_by(valid_rows, lambda row: row[3][0]).values():
        partition, offset, _, values = min(rows)
        yield *values, partition, offset, len(rows)


@model
def run_under_error_policy(tables: Tables) -> Iterator[tuple]:
    def count_rows(messages: Iterable[Row]) -> tuple[int, int]:
        counts = Counter(
            parse_json(m.payload) is INVALID for m in messages if m.payload is not None
        )
        return counts[False], counts[True]

    messages = tables.messages("profiles")
    watermarks = high_watermarks_at(messages, march_datetime(10))
    initial = count_rows(
        m for m in messages if m.msg_offset <= watermarks.get(m.partition_id, -1)
    )
    total = count_rows(messages)
    yield "kafka.health_check", "completed", 1, 1000, *total
    yield "source.transient", "completed", 2, 10_000, *total
    yield "config.invalid", "fatal", 0, 0, *initial
    yield "delta.table_load", "exhausted", 3, 6000, *initial
    yield "kafka.offset_commit", "completed", 1, 1000, *total


@model
def scheduled_run_once(tables: Tables) -> Iterator[tuple]:
    messages = tables.messages("applogs")
    run_watermarks = [
        high_watermarks_at(messages, march_datetime(day)) for day in (7, 12)
    ]
    for m in messages:
        if m.payload is not None:
            run_no = 1 + sum(
                m.msg_offset > watermarks.get(m.partition_id, -1)
                for watermarks in run_watermarks
            )
            yield m.partition_id, m.msg_offset, m.msg_ts, decode_text(m.payload), run_no


@model
def resume_existing_table(tables: Tables) -> Iterator[tuple]:
    log = sorted(tables.rows("log_txns"), key=lambda entry: entry.table_version)
    stored_offsets = {
        entry.app_id: entry.txn_version
        for entry in log
        if entry.sink_table == "payments-raw"
    }
    for row in tables.rows("landed_rows"):
        yield row.kafka_partition, row.kafka_offset, row.payload, row.transaction_date, row.currency, False
    for m in filter(is_acceptable, tables.messages("payments")):
        if m.msg_offset > stored_offsets.get(f"lake-payments-{m.partition_id}", -1):
            yield m.partition_id, m.msg_offset, decode_text(m.payload), *folder(
                m.payload
            ), True


@model
def rebalance_handover(tables: Tables) -> Iterator[tuple]:
    messages = tables.messages("profiles")
    watermarks = high_watermarks_at(messages, march_datetime(10))
    for m in messages:
        is_reassigned = m.partition_id % 2 and m.msg_offset > watermarks.get(
            m.partition_id, -1
        )
        if m.payload is not None:
            yield m.partition_id, m.msg_offset, decode_text(m.payload), (
                "b" if is_reassigned else "a"
            )


@model
def dead_letter_routing(tables: Tables) -> Iterator[tuple]:
    for m in tables.messages("payments"):
        reasons = ["invalid_json"] if parse_json(m.payload) is INVALID else []
        reasons += [
            f"missing_{key}"
            for key in PARTITION_KEYS
            if key not in (parse_json_object(m.payload) or {})
        ]
        reasons += ["null_timestamp"] if m.msg_ts is None else []
        if m.payload is not None and reasons:
            yield m.partition_id, m.msg_offset, m.msg_key, m.payload, m.msg_ts, reasons[
                0
            ]


@model
def dead_letter_messages(tables: Tables) -> Iterator[tuple]:
    for partition, offset, key, payload, _, reason in dead_letter_routing(tables):
        yield f"payments/{partition}/{offset}", reason, key, payload


@model
def upsert_latest_by_key(tables: Tables) -> Iterator[tuple]:
    for m in {
        (m.partition_id, m.msg_key): m for m in tables.messages("profiles")
    }.values():
        if m.msg_key is not None and m.payload is not None:
            yield m.partition_id, m.msg_key, m.msg_offset, m.msg_ts, decode_text(
                m.payload
            )


@model
def merge_schema_append(tables: Tables) -> Iterator[tuple]:
    for m, fields in objects(tables.messages("profiles")):
        common_values = (
            m.partition_id,
            m.msg_offset,
            js.integer(fields.get("customer_id")),
        )
        if m.msg_ts and m.msg_ts >= march_datetime(12):
            yield *common_values, None, js.string(fields.get("locale")), js.boolean(
                fields.get("opt_in")
            )
        else:
            yield *common_values, js.string(fields.get("tier")), None, None


@model
def overwrite_schema_reload(tables: Tables) -> Iterator[tuple]:
    for row in tables.rows("landed_rows"):
        fields = parse_json_object(row.payload) or {}
        values = js.integer(fields.get("payment_id")), js.string(fields.get("status"))
        yield row.kafka_partition, row.kafka_offset, row.kafka_timestamp.date(), *values


@model
def decode_envelope(tables: Tables) -> Iterator[tuple]:
    for r in tables.rows("kafka_records"):
        keys = sorted(
            {h["hdr_key"] for h in r.headers or [] if h and None not in h.values()}
        )
        millis = r.msg_ts and (r.msg_ts - EPOCH) // timedelta(milliseconds=1)
        headers = [(key, decode_text(header(r, key))) for key in keys]
        yield *position(r), decode_text(r.msg_key), decode_text(
            r.payload
        ), millis, headers


def cut_batches(
    messages: list[Row], max_messages: int, max_age: timedelta
) -> Iterator[tuple]:
    sorted_messages = sorted(
        (m for m in messages if m.msg_ts), key=lambda m: (m.msg_ts, position(m))
    )
    for topic, topic_messages in group_by(sorted_messages, lambda m: m.topic).items():
        batches = []
        for m in topic_messages:
            if (
                not batches
                or len(batches[-1]) == max_messages
                or m.msg_ts - batches[-1][0].msg_ts >= max_age
            ):
                batches.append([])
            batches[-1].append(m)
        for batch_no, batch in enumerate(batches, start=1):
            closed_by = (
                "size"
                if len(batch) == max_messages
                else "end" if batch is batches[-1] else "age"
            )
            size_bytes = sum(len(m.payload or b"") for m in batch)
            yield topic, batch_no, *time_span(batch), len(batch), size_bytes, closed_by


@model
def cut_batches_by_size_and_age(tables: Tables) -> Iterator[tuple]:
    return cut_batches(tables.messages(), 500, timedelta(seconds=20))


@model
def parse_status(tables: Tables) -> Iterator[tuple]:
    for m in tables.messages():
        yield *position(m), (
            "tombstone" if m.payload is None else js.kind(parse_json(m.payload))
        )


@model
def partition_values(tables: Tables) -> Iterator[tuple]:
    for stream in filter(partition_keys, tables.rows("stream_specs")):
        for m in tables.messages(stream.topic):
            fields, keys = parse_json_object(m.payload) or {}, partition_keys(stream)
            missing_key = next((key for key in keys if key not in fields), None)
            values = (
                [js.format_partition_value(fields[key]) for key in keys]
                if missing_key is None
                else None
            )
            if parse_json(m.payload) is not INVALID:
                yield stream.stream_id, m.partition_id, m.msg_offset, values, missing_key


def parse_typed_rows(
    messages: list[Row], parsers: dict[str, Callable]
) -> Iterator[tuple]:
    for m, fields in objects(messages):
        values = {key: parse(fields.get(key)) for key, parse in parsers.items()}
        invalid_fields = sorted(
            key
            for key in parsers
            if values[key] is None and fields.get(key) is not None
        )
        yield m.partition_id, m.msg_offset, *values.values(), invalid_fields


def signed_int_parser(bits: int) -> Callable:
    return partial(js.integer, low=-(2 ** (bits - 1)), beyond=2 ** (bits - 1))


def below(beyond: int) -> Callable:
    return partial(js.integer, low=0, beyond=beyond)


@model
def typed_parse_scalars(tables: Tables) -> Iterator[tuple]:
    parsers = {
        "device_id": js.string,
        "badge": lambda value: value.encode() if isinstance(value, str) else None,
        "online": js.boolean,
        "rssi": signed_int_parser(8),
        "tilt": signed_int_parser(16),
        "ticks": signed_int_parser(32),
        "battery": below(2**8),
        "channel_no": below(2**16),
        "uptime": below(2**32),
        "odometer": below(2**64),
        "celsius": js.single,
        "pressure": js.double,
        "tariff": partial(js.decimal, precision=10, scale=3),
    }
    return parse_typed_rows(tables.messages("telemetry"), parsers)


@model
def typed_parse_times(tables: Tables) -> Iterator[tuple]:
    units = {"boot_s": 1, "sent_ms": 10**3, "seen_us": 10**6, "read_ns": 10**9}
    parsers = {
        "made_on": partial(js.day, years=VALID_YEARS),
        "due_ms": lambda value: (timestamp := js.instant(value, 1000, VALID_YEARS))
        and timestamp.date(),
        "wake_ms": below(86_400 * 10**3),
        "sync_us": below(86_400 * 10**6),
    } | {
        key: partial(js.instant, per_second=unit, years=VALID_YEARS)
        for key, unit in units.items()
    }
    return parse_typed_rows(tables.messages("telemetry"), parsers)


@model
def typed_parse_nested(tables: Tables) -> Iterator[tuple]:
    for m, fields in objects(tables.messages("telemetry")):
        samples, geo, marks = map(fields.get, ("samples", "geo", "marks"))
        yield (
            m.partition_id,
            m.msg_offset,
            (
                list(map(signed_int_parser(32), samples))
                if isinstance(samples, list)
                else None
            ),
            (
                [js.double(geo.get(key)) for key in ("lat", "lon")]
                if isinstance(geo, dict)
                else None
            ),
            (
                [(key, js.string(marks[key])) for key in sorted(marks)]
                if isinstance(marks, dict)
                else None
            ),
        )


@model
def not_null_violations(tables: Tables) -> Iterator[tuple]:
    for stream in tables.rows("stream_specs"):
        required = {
            f["field_name"]
            for f in stream.table_schema
            if f and f["is_nullable"] is False
        }
        for name in required - {None, "payload"}:
            if not name.startswith("kafka_"):
                parsed_messages = objects(tables.messages(stream.topic))
                violations = [
                    m for m, fields in parsed_messages if fields.get(name) is None
                ]
                missing_count = sum(name not in fields for _, fields in parsed_messages)
                counts = (
                    len(parsed_messages),
                    missing_count,
                    len(violations) - missing_count,
                )
                yield stream.stream_id, name, *counts, time_span(violations)[0]


def expected_json_kind(data_type: str) -> str:
    kinds = {
        "boolean": "boolean",
        "utf8|binary|date32": "string",
        "list.*": "array",
        "(struct|map).*": "object",
    }
    return next(
        (kind for pattern, kind in kinds.items() if re.fullmatch(pattern, data_type)),
        "number",
    )


@model
def schema_drift_report(tables: Tables) -> Iterator[tuple]:
    for stream in tables.rows("stream_specs"):
        declared = {
            f["field_name"]: f["data_type"] or ""
            for f in reversed(stream.table_schema)
            if f
        }
        if not stream.table_schema or "payload" in declared:
            continue
        parsed_messages = objects(tables.messages(stream.topic))
        observed = [
            (key, js.kind(value), m)
            for m, fields in parsed_messages
            for key, value in fields.items()
        ]
        for (key, kind), entries in group_by(observed, lambda entry: entry[:2]).items():
            if key not in declared or kind not in (
                "null",
                expected_json_kind(declared[key]),
            ):
                drift = "wrong_kind" if key in declared else "undeclared"
                yield stream.stream_id, key, kind, drift, len(entries), *time_span(
                    m for *_, m in entries
                )


def walk_json_paths(path: str, value: object) -> Iterator[tuple[str, str]]:
    if isinstance(value, dict):
        children = [
            (key.replace("~", "~0").replace("/", "~1"), item)
            for key, item in value.items()
        ]
    else:
        children = [("*", item) for item in js.of_type(list, value) or []]
    for segment, child in children:
        yield f"{path}/{segment}", js.kind(child)
        yield from walk_json_paths(f"{path}/{segment}", child)


@model
def payload_path_profile(tables: Tables) -> Iterator[tuple]:
    occurrences, message_counts = Counter(), Counter()
    for m, fields in objects(tables.messages()):
        path_entries = [(m.topic, *entry) for entry in walk_json_paths("", fields)]
        occurrences.update(path_entries)
        message_counts.update(set(path_entries))
    return (
        (*entry, count, message_counts[entry]) for entry, count in occurrences.items()
    )


@model
def reconcile_source_and_table(tables: Tables) -> Iterator[tuple]:
    source = {position(m): m for m in tables.messages("payments")}
    landed = group_by(
        (r for r in tables.rows("landed_rows") if r.kafka_topic == "payments"),
        landed_position,
    )
    origins = {
        header(dead_letter, "origin")
        for dead_letter in tables.messages("payments.dead")
    }
    for pos in source.keys() | landed.keys():
        landed_rows, message = landed.get(pos, []), source.get(pos)
        if message is None:
            status = "not_in_source"
        elif any(row.payload != decode_text(message.payload) for row in landed_rows):
            status = "altered"
        elif landed_rows:
            status = "ok" if len(landed_rows) == 1 else "duplicated"
        elif message.payload is None:
            status = "tombstone"
        elif not is_at_or_below_landed_offset(pos, landed):
            status = "pending"
        else:
            status = (
                "dead_lettered"
                if "{}/{}/{}".format(*pos).encode() in origins
                else "missing"
            )
        yield *pos[1:], len(landed_rows), status


@model
def repair_landed_table(tables: Tables) -> Iterator[tuple]:
    landed = group_by(tables.rows("landed_rows"), landed_position)
    valid_messages = filter(is_acceptable, tables.messages("payments"))
    source = {
        position(m): decode_text(m.payload)
        for m in valid_messages
        if is_at_or_below_landed_offset(position(m), landed)
    }
    for pos in landed.keys() | source.keys():
        landed_payloads = [row.payload for row in landed.get(pos, [])]
        payload = source[pos] if pos in source else min(landed_payloads)
        if payload in landed_payloads:
            yield *pos, payload, "kept" if len(landed_payloads) == 1 else "deduplicated"
        else:
            yield *pos, payload, "replaced" if landed_payloads else "inserted"


@model
def replay_dead_letters(tables: Tables) -> Iterator[tuple]:
    landed = set(map(landed_position, tables.rows("landed_rows")))
    inserted = set()
    for dead_letter in tables.messages("payments.dead"):
        origin_match = re.fullmatch(
            rb"payments/([0-9]{1,9})/([0-9]{1,18})",
            header(dead_letter, "origin") or b"",
        )
        origin = (
            tuple(map(int, origin_match.groups())) if origin_match else (None, None)
        )
        if not origin_match:
            outcome = "not_direct"
        elif ("payments", *origin) in landed:
            outcome = "already_landed"
        elif not is_acceptable(dead_letter):
            outcome = "still_bad"
        else:
            outcome = "repeat" if origin in inserted else "inserted"
            inserted.add(origin)
        yield dead_letter.partition_id, dead_letter.msg_offset, *origin, outcome


@model
def rehome_misplaced_rows(tables: Tables) -> Iterator[tuple]:
    for row in tables.rows("landed_rows"):
        stored_partition = (row.transaction_date, row.currency)
        expected_partition = folder(row.payload)
        if expected_partition not in (None, stored_partition):
            yield row.kafka_partition, row.kafka_offset, *stored_partition, *expected_partition


@model
def dead_letter_origins(tables: Tables) -> Iterator[tuple]:
    messages_by_position = {
        "{}/{}/{}".format(*position(m)).encode(): m for m in tables.messages()
    }

    def trace_origin(message: Row) -> tuple:
        visited, null_origin = set(), (None,) * 4
        while message.topic == "payments.dead":
            if position(message) in visited:
                return "loop", *null_origin
            visited.add(position(message))
            origin = header(message, "origin")
            if origin not in messages_by_position:
                return "no_origin" if origin is None else "dangling", *null_origin
            message = messages_by_position[origin]
        return "traced", *position(message), len(visited)

    return (
        (m.partition_id, m.msg_offset, *trace_origin(m))
        for m in tables.messages("payments.dead")
    )


@model
def ingest_metrics(tables: Tables) -> Iterator[tuple]:
    for topic, rows in group_by(
        sorted(tables.rows("kafka_records"), key=position), lambda r: r.topic
    ).items():
        partitions = group_by(rows, lambda r: r.partition_id).values()
        batches = (
            batch for partition in partitions for batch in batched(partition, 1000)
        )
        valid = [
            sum(parse_json(r.payload) is not INVALID for r in batch)
            for batch in batches
        ]
        payloads = [r.payload for r in rows if r.payload is not None]
        counts = (
            len(rows),
            sum(valid),
            len(payloads) - sum(valid),
            sum(map(len, payloads)),
        )
        yield topic, *counts, len(rows) / len(valid), sum(map(bool, valid)), len(
            valid
        ), len(valid)


@model
def reject_rate_alerts(tables: Tables) -> Iterator[tuple]:
    total_counts = Counter()
    invalid_counts = Counter()
    slide_duration = timedelta(minutes=15)
    for m in tables.messages(*JSON_TOPICS):
        if m.payload is not None and m.msg_ts:
            latest_window_start = m.msg_ts - (m.msg_ts - EPOCH) % slide_duration
            windows = [
                (m.topic, latest_window_start - i * slide_duration) for i in range(4)
            ]
            total_counts.update(windows)
            invalid_counts.update(windows if parse_json(m.payload) is INVALID else [])
    for window, count in total_counts.items():
        if count >= 20 and invalid_counts[window] * 10 > count:
            yield *window, count, invalid_counts[window], invalid_counts[window] / count


@model
def faults_by_producer(tables: Tables) -> Iterator[tuple]:
    producers = group_by(
        tables.messages(*JSON_TOPICS),
        lambda m: (m.topic, decode_text(header(m, "producer"))),
    )
    for producer, messages in producers.items():
        invalid = [
            m
            for m in messages
            if m.payload is not None and parse_json(m.payload) is INVALID
        ]
        tombstones = sum(m.payload is None for m in messages)
        yield *producer, len(messages), tombstones, len(invalid), *time_span(invalid)
