"""Generate small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from random import Random

START_TIME = datetime(2025, 3, 5, tzinfo=UTC)
TOPIC_PARTITION_COUNTS = {
    "payments": 4,
    "profiles": 3,
    "telemetry": 2,
    "applogs": 2,
    "Payments": 1,
    "a/b": 1,
    "": 1,
}
CONSUMER_GROUPS = ["lake-payments", "lake-payments-2", "g", "G"]
SINK_TABLES = ["payments-raw", "other", "Other"]

JSON_VALUES = [
    "null",
    "true",
    '""',
    '"7"',
    "7",
    "7.0",
    "7e0",
    "-1",
    "[]",
    "{}",
    '[1,"a",null]',
    '{"b":{"z":[[{"k":1,"k":"x"}]]},"a":2}',
    "9223372036854775808",
    '"\\u00e9\\ud83c\\udf31"',
]
PARTITION_VALUES = [
    '"EUR"',
    '"EUR"',
    '"eur"',
    '" EUR "',
    '"036"',
    '"a/b=c"',
    '"€"',
    '"%41"',
    '"~x"',
    '".."',
    "8.50",
    '"__HIVE_DEFAULT_PARTITION__"',
    '"a\\u0000b"',
    '"{*}"',
    json.dumps("long" * 100),
    "18446744073709551615",
]
FIELD_VALUES_BY_TOPIC = {
    "payments": {
        "payment_id": ["1", "2", "9223372036854775807", "-9223372036854775808"],
        "account_id": ['"acct-1"', '"a \\"quoted\\": 1"'],
        "transaction_date": [
            *['"2025-03-05"'] * 6,
            '"2024-02-29"',
            '"2025-02-29"',
            '"2025-3-5"',
            '"0001-01-01"',
        ],
        "currency": PARTITION_VALUES,
        "amount": [
            "1.005",
            "-1.005",
            "12",
            "1.25e2",
            "9999999999999999.994",
            "9999999999999999.995",
        ],
        "status": ['"settled"', '"Settled"'],
    },
    "profiles": {
        "customer_id": ["1", "2", "3"],
        "tier": ['"basic"'],
        "Tier": ['"plus"'],
        "locale": ['"ja"'],
        "opt_in": ["true", "false"],
        "zone": ['"north"', '""'],
        "a/~b": ["1"],
        "": ["1"],
        'it\'s "?"': ["1"],
    },
    "telemetry": {
        "device_id": ['"dev-1"'],
        "badge": ['"ä"', '""'],
        "online": ["true", "false"],
        "fw.major": ["2", "2.0"],
        "rssi": ["-128", "127", "128", "-129"],
        "tilt": ["32767", "-32769"],
        "ticks": ["2147483647", "2147483648"],
        "battery": ["0", "255", "256"],
        "channel_no": ["65535", "65536"],
        "uptime": ["4294967295", "4294967296"],
        "odometer": ["0", "18446744073709551615", "18446744073709551616", "1e19"],
        "celsius": ["21.1", "3.4e38", "3.5e38"],
        "pressure": ["0.1", "1e308"],
        "tariff": ["0.0005", "-0.0005", "9999999.9994", "9999999.9995"],
        "made_on": [
            '"1900-01-01"',
            '"1899-12-31"',
            '"2200-12-31"',
            '"2201-01-01"',
            '"2024-01-01\\n"',
        ],
        "due_ms": ["-1", "86400000", "7289654399999", "7289654400000"],
        "wake_ms": ["86399999", "86400000"],
        "sync_us": ["0", "86400000000"],
        "boot_s": ["-2208988800", "-2208988801", "9223372036854775807"],
        "sent_ms": ["-1", "1741000000123"],
        "seen_us": ["1741000000123456"],
        "read_ns": ["-1", "1741000000123456789", "-9223372036854775808"],
        "samples": ["[1,2147483648,2.0,[3],null,-5]", "[]"],
        "geo": ['{"lat":1,"lon":"2","lat":2.5}', '{"LAT":1}'],
        "marks": ['{"b":"1","a":2,"b":"3","\\uff5e":"x","🌱":"y","":null}'],
    },
}
MALFORMED_PAYLOADS = [
    b"",
    b" ",
    b"plain text",
    b"\xff\xfe",
    b"\xef\xbb\xbf{}",
    b"{'a':1}",
    b'{"a":NaN}',
    b'{"a":1,}',
    b"1],[2",
    b"1,2",
    b"01",
    b'{"a":"\t"}',
    b"[1]",
    b" null\r\n",
    b'"text"',
    b"-0.5e3",
    b"false",
    b"\xed\xa0\x80",
]
MESSAGE_KEYS = [None, b"", b"k", b"k", b"k", b"K", b"k ", b"\xff", b"\xfe", b"\x7f"]
ERROR_KINDS = [
    None,
    "",
    "io",
    "kafka",
    "kafka.consumption",
    "kafka.message_parsing",
    "Kafka.consumption",
    "delta.write",
    "delta.schema_conversion",
    "serialization.json",
    "config.invalid",
    " config.invalid",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    messages = list(_generate_messages(rng))
    records = _with_duplicates(rng, messages + _generate_dead_letters(rng, messages))
    log_files = list(_generate_log_files(rng))
    return {
        "kafka_records": records + [messages[7]] * 2100,
        "shard_records": _with_duplicates(rng, list(_generate_shard_records(rng))),
        "landed_rows": list(_generate_landed_rows(rng, messages)),
        "log_txns": list(_generate_log_txns(rng)),
        "log_files": log_files,
        "store_objects": list(_generate_store_objects(rng, log_files)),
        "offset_commits": list(_generate_offset_commits(rng)),
        "runner_runs": _with_duplicates(
            rng, [_run(rng, run_id) for run_id in range(80)]
        ),
        "ingest_errors": _with_duplicates(
            rng, [_random_error(rng, error_id) for error_id in range(-20, 200)]
        ),
        "topic_partitions": _generate_topic_partitions(),
        "stream_specs": _generate_stream_specs(),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _random_timestamp(rng: Random, hours: float) -> datetime:
    """Return a timestamp on or near a whole hour, so that ties and exact boundaries are common."""
    jitter_us = rng.choice([0, 0, 0, -1, 1, 999, 20_000_000, 300_000_000, 300_000_001])
    return START_TIME + timedelta(hours=int(hours), microseconds=jitter_us)


def _random_payload(rng: Random, topic: str) -> bytes | None:
    members = [
        f"{json.dumps(key)} : {rng.choice(JSON_VALUES if rng.random() < 0.07 else values)}"
        for key, values in FIELD_VALUES_BY_TOPIC.get(
            topic, FIELD_VALUES_BY_TOPIC["profiles"]
        ).items()
        for _ in range(rng.choices([0, 1, 2], [1, 12, 1])[0])
    ]
    text = ("{" + ",".join(members) + "}").encode()
    variants = [
        None,
        rng.choice(MALFORMED_PAYLOADS),
        text[:-1],
        text + b" x",
        text.replace(b"acct", b"\xf0\x9f"),
    ]
    variants.append(text.replace(b'"currency"', b'"\\u0063urrency"'))
    return rng.choice(variants) if rng.random() < 0.35 else text


def _random_headers(
    rng: Random, *extra_headers: tuple[str, bytes | None]
) -> list[dict | None] | None:
    pool = [("producer", value) for value in (b"p", b"\xffq", None)] + [
        ("Producer", b""),
        (None, b"\xc0"),
    ]
    entries = [
        {"hdr_key": key, "hdr_value": value}
        for key, value in rng.sample(pool, 2) + list(extra_headers)
    ]
    return (
        entries if extra_headers else rng.choice([None, [], entries, [None, *entries]])
    )


def _generate_messages(rng: Random) -> Iterator[dict]:
    for topic, partition_count in TOPIC_PARTITION_COUNTS.items():
        for partition in range(partition_count):
            offset = rng.choice([0, 40, 2**32 - 20]) if partition else 0
            for index in range(90 if topic in FIELD_VALUES_BY_TOPIC else 25):
                hours = (
                    index // 10 * 24
                    if rng.random() < 0.9
                    else rng.uniform(0, index * 2.4)
                )
                yield {
                    "topic": topic,
                    "partition_id": partition,
                    "msg_offset": offset,
                    "msg_key": rng.choice(MESSAGE_KEYS),
                    "payload": _random_payload(rng, topic),
                    "msg_ts": (
                        _random_timestamp(rng, hours) if rng.random() < 0.93 else None
                    ),
                    "ts_type": rng.choice([-1, 0, 1]),
                    "headers": _random_headers(rng),
                }
                offset += rng.choices([1, 2, 70], [30, 2, 1])[0] if partition else 1


def _generate_dead_letters(rng: Random, messages: list[dict]) -> list[dict]:
    invalid_origins = [
        b"payments/0/007",
        b"payments/0/+1",
        b"payments/0/1\n",
        b"payments/9/5",
        b"\xff/0/0",
        b"",
        b"0/1",
    ]
    dead_letters = []
    for index in range(120):
        source = rng.choice(messages[:30] + messages[80:110] + messages[-40:-20])
        direct = "{topic}/{partition_id}/{msg_offset}".format(**source).encode()
        parent_index = rng.randrange(120) if index >= 40 else index - 1
        chained = f"payments.dead/{parent_index % 2}/{parent_index // 2}".encode()
        choices = [
            direct,
            direct,
            direct,
            chained,
            chained,
            None,
            rng.choice(invalid_origins),
        ]
        default_origin = chained if index < 40 else rng.choice(choices)
        origin = {0: direct, 40: b"payments.dead/0/20"}.get(index, default_origin)
        position = {
            "topic": "payments.dead",
            "partition_id": index % 2,
            "msg_offset": index // 2,
        }
        headers = _random_headers(rng, ("origin", origin), ("origin", None))
        dead_letters.append(
            source
            | position
            | {"payload": _random_payload(rng, "payments"), "headers": headers}
        )
    return dead_letters


def _generate_shard_records(rng: Random) -> Iterator[dict]:
    for stream in ("s", "S"):
        for shard in ("shardId-000000000007", "shard", "shard-" + "9" * 20, "7\n"):
            for digit_count in sorted(rng.sample(range(20, 70), 6)):
                for digit in "19":
                    yield {
                        "shard_stream": stream,
                        "shard_id": shard,
                        "sequence_number": digit * digit_count,
                        "partition_key": rng.choice(["", "ké"]),
                        "payload": rng.choice(MALFORMED_PAYLOADS),
                        "arrived_at": rng.choice(
                            [None, _random_timestamp(rng, digit_count * 3)]
                        ),
                    }


def _generate_landed_rows(rng: Random, messages: list[dict]) -> Iterator[dict]:
    payments = [
        m
        for m in messages
        if m["topic"].lower() == "payments" and m["partition_id"] < 3
    ]
    for index, message in enumerate(payments):
        for _ in range(
            rng.choices([0, 1, 2, 3], [3, 8, 2, 1])[0] if index % 90 < 60 else 0
        ):
            text = (message["payload"] or b"").decode(errors="replace")
            yield {
                "kafka_topic": message["topic"],
                "kafka_partition": rng.choices([message["partition_id"], 8], [30, 1])[
                    0
                ],
                "kafka_offset": message["msg_offset"],
                "kafka_timestamp": message["msg_ts"] or START_TIME,
                "kafka_timestamp_type": "CreateTime",
                "payload": rng.choices([text, text + " ", text.upper()], [10, 1, 1])[0],
                "transaction_date": rng.choices(["2025-03-05", None], [8, 1])[0],
                "currency": rng.choice(
                    ["EUR", "EUR", "eur", "036", "", None, "€", "long" * 100]
                ),
                "file_path": f"part-{rng.randrange(12)}",
            }


def _generate_log_txns(rng: Random) -> Iterator[dict]:
    app_ids = [
        f"{group}-{partition}" for group in CONSUMER_GROUPS for partition in range(3)
    ]
    app_ids += [
        "lake-payments-03",
        "lake-payments",
        "-1",
        "g-1234567890",
        "g-1\n",
        "g\n-1",
        "g-٣",
    ]
    for sink in SINK_TABLES:
        for version in rng.sample(range(200), 40):
            for app_id in rng.sample(sorted(set(app_ids)), 4):
                yield {
                    "sink_table": sink,
                    "table_version": version,
                    "committed_at": _random_timestamp(rng, version // 24 * 24),
                    "app_id": app_id,
                    "txn_version": rng.choice([version // 3, rng.randrange(70)]),
                }


def _generate_log_files(rng: Random) -> Iterator[dict]:
    for sink in SINK_TABLES:
        for version in range(60):
            file_ids = rng.sample(range(30), 6)
            actions = {
                f"d/{n}": rng.choice(["add", "add", "remove", "cdc"]) for n in file_ids
            }
            chain = {f"chain/{version}": "add", f"chain/{version - 1}": "remove"}
            for path, action in (actions | chain).items():
                yield {
                    "sink_table": sink,
                    "table_version": version,
                    "committed_at": _random_timestamp(rng, version**2 // 4),
                    "file_action": action,
                    "file_path": path,
                    "partition_dir": (
                        "chain" if path in chain else rng.choice([None, "", "a=1", "é"])
                    ),
                    "size_bytes": rng.choice([None, 0, 16383, 16384]),
                    "num_records": rng.choice([None, 5]),
                    "data_change": (
                        version == 0 if path in chain else rng.random() < 0.4
                    ),
                }


def _generate_store_objects(rng: Random, log_files: list[dict]) -> Iterator[dict]:
    untracked_paths = ["x", "a_b/c", "_log/1", "d/.x.crc", "d/\n_x"]
    paths = sorted({entry["file_path"] for entry in log_files}) + untracked_paths
    for sink in [*SINK_TABLES, "without-log"]:
        for path in paths:
            if rng.random() < 0.85:
                modified_at = _random_timestamp(rng, rng.choice([0, 702, 900]))
                yield {
                    "sink_table": sink,
                    "file_path": path,
                    "size_bytes": 9,
                    "modified_at": modified_at,
                }


def _generate_offset_commits(rng: Random) -> Iterator[dict]:
    for commit_id in rng.sample(range(-50, 2000), 300):
        yield {
            "commit_id": commit_id,
            "consumer_group": rng.choice(CONSUMER_GROUPS),
            "topic": rng.choice(["payments", "payments", "profiles", "idle"]),
            "partition_id": rng.choice([0, 0, 1, 2, 7]),
            "next_offset": rng.choice([-1, 0, 90, 2**33, *rng.sample(range(90), 6)]),
            "committed_at": _random_timestamp(rng, rng.randrange(9) * 24),
            "member_id": rng.choice([None, "m", "m", "M"]),
        }


def _run(rng: Random, run_id: int) -> dict:
    metric_columns = (
        "backlog",
        "duration_ms",
        "total_messages",
        "failed_messages",
        "bytes_processed",
        "batches_processed",
    )
    return {
        name: rng.choice([None, 0, -1, 7, 1234, 50_000]) for name in metric_columns
    } | {
        "run_id": run_id,
        "stream_id": rng.choice([1, 2, 99]),
        "backend": rng.choice(["lambda", "Lambda"]),
        "started_at": _random_timestamp(rng, rng.choice([0, 24, 192, 216])),
        "memory_limit_mb": rng.choice([0, 128]),
        "batch_size": rng.choice([0, 500]),
        "cold_start": rng.choice([None, True, False]),
        "peak_memory_mb": rng.choice([None, 30.5, 99.0]),
        "outcome": rng.choice(
            [None, "ok", "ok", "ok", "OK", "timeout", "memory_limit"]
        ),
    }


def _random_error(rng: Random, error_id: int) -> dict:
    return {
        "error_id": error_id,
        "run_id": rng.choice([1, 2, 500]),
        "stream_id": rng.choice([1, 2, 3, 99]),
        "batch_no": rng.choice([None, 1, 2]),
        "error_kind": rng.choice(ERROR_KINDS),
        "occurred_at": _random_timestamp(rng, rng.randrange(20)),
    }


def _generate_topic_partitions() -> list[dict]:
    partitions = [
        ("payments", 0),
        ("payments", 1),
        ("payments", 7),
        ("profiles", 0),
        ("idle", 0),
        ("bare", None),
    ]
    return [
        {"topic": t, "partition_id": p, "leader": "broker" if p == 0 else None}
        for t, p in partitions
    ]


def _generate_stream_specs() -> list[dict]:
    def build_schema(*fields: tuple) -> list[dict]:
        return [
            dict(zip(("field_name", "data_type", "is_nullable"), field))
            for field in fields
        ]

    payments_schema = build_schema(
        ("kafka_offset", "long", False),
        ("amount", "decimal128(18,2)", False),
        ("status", "utf8", True),
    )
    telemetry_schema = build_schema(
        ("online", "boolean", False),
        ("fw.major", "int32", None),
        ("geo", "struct<lat:float64>", True),
        ("samples", "list<int64>", True),
        ("made_on", "date32", True),
    )
    malformed_schema = build_schema(
        ("zone", "utf8", False),
        ("zone", "int", False),
        (None, None, False),
        ("tier", None, True),
    )
    defaults = {
        "config_name": "good",
        "stream_name": "same",
        "bootstrap_servers": "broker.example:9093",
        "topic": "payments",
        "consumer_group": "g",
        "max_retries": 2,
        "enable_compression": True,
        "sink_table": "other",
        "write_mode": "append",
        "table_schema": build_schema(("payload", "utf8", False)),
    }
    overrides = [
        {
            "consumer_group": "lake-payments",
            "sink_table": "payments-raw",
            "partition_columns": ["currency"],
        },
        {
            "table_schema": payments_schema,
            "partition_columns": [None, "status", "status"],
            "max_retries": -1,
        },
        {
            "topic": "telemetry",
            "table_schema": telemetry_schema,
            "partition_columns": ["online", "fw.major"],
        },
        {
            "topic": "profiles",
            "table_schema": [None, *malformed_schema],
            "partition_columns": ["tier", "Tier", ""],
        },
        {
            "topic": "applogs",
            "partition_columns": [None],
            "max_poll_records": 0,
            "write_mode": "ignore",
        },
        {
            "topic": "idle",
            "sink_table": "Other",
            "auto_offset_reset": "latest",
            "compression_type": "zip",
        },
        {"config_name": "bad", "topic": "", "max_poll_records": 3},
        {
            "config_name": "bad",
            "consumer_group": "G",
            "auto_offset_reset": "latest",
            "max_poll_records": 7,
        },
        {"config_name": "blank", "table_schema": [], "auto_offset_reset": "LATEST"},
    ]
    return [
        defaults | override | {"stream_id": stream_id}
        for stream_id, override in enumerate(overrides, start=1)
    ]
