"""Kafka source tests that do not require a broker. All credentials are fake."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError

from landfall.config.settings import (
    ProcessingSettings,
    SinkSettings,
    SourceSettings,
    StreamSettings,
)
from landfall.config.types import declare_field
from landfall.errors import ConfigError, SourceUnavailable, StreamError
from landfall.sinks.table import Table
from landfall.sources import kafka
from landfall.sources.local import local_rows
from landfall.streaming import configured
from tests.support.tables import NOON, to_dataframe, record, to_tuples

SOURCE_SETTINGS = SourceSettings(
    bootstrap_servers="broker.example:9093", topic="events", consumer_group="lake"
)
CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


def test_default_reader_options_are_supported_by_spark():
    assert kafka.build_reader_options(SOURCE_SETTINGS) == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.session.timeout.ms": "6000",
        "kafka.isolation.level": "read_committed",
        "subscribe": "events",
        "groupIdPrefix": "lake",
        "includeHeaders": "true",
        "maxRecordsPerPartition": "1000000",
    }


def test_reader_options_include_sasl_tls_and_polling_settings():
    secure_settings = replace(
        SOURCE_SETTINGS,
        security_protocol="sasl_ssl",
        sasl_mechanisms="SCRAM-SHA-512",
        sasl_username="nobody",
        sasl_password='made"up\\',
        ssl_ca_location="/ca.pem",
        heartbeat_interval_ms=3000,
        max_poll_records=500,
    )
    credentials = 'username="nobody" password="made\\"up\\\\";'
    assert (
        kafka.build_reader_options(secure_settings).items()
        >= {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-512",
            "kafka.sasl.jaas.config": f"org.apache.kafka.common.security.scram.ScramLoginModule required {credentials}",
            "kafka.ssl.truststore.type": "PEM",
            "kafka.ssl.truststore.location": "/ca.pem",
            "kafka.heartbeat.interval.ms": "3000",
            "kafka.max.poll.records": "500",
        }.items()
    )


def test_credentials_require_password_based_sasl_mechanism():
    with pytest.raises(ConfigError, match="GSSAPI"):
        kafka.build_client_properties(
            replace(SOURCE_SETTINGS, sasl_mechanisms="GSSAPI", sasl_username="nobody")
        )


def test_bounded_read_assigns_partitions_instead_of_subscribing():
    options = kafka.build_bounded_read_options(SOURCE_SETTINGS, {2: range(5, 9)})
    assert "subscribe" not in options
    bounds = [
        json.loads(options[name])["events"]
        for name in ("assign", "startingOffsets", "endingOffsets")
    ]
    assert bounds == [[2], {"2": 5}, {"2": 9}]


def test_batch_size_and_timeout_map_to_trigger_options():
    processing = ProcessingSettings(
        batch_size=500, batch_timeout_ms=20_000, max_batch_size=9000
    )
    assert kafka.build_admission_options(processing) == {
        "minOffsetsPerTrigger": "500",
        "maxTriggerDelay": "20000ms",
        "maxOffsetsPerTrigger": "9000",
    }


@pytest.mark.parametrize(("rule", "reset"), [("earliest", -2), ("latest", -1)])
def test_starting_offsets_prefer_table_then_consumer_group_then_reset_policy(
    rule, reset
):
    retained_ranges = dict.fromkeys(range(5), range(10, 20))
    stored_offsets = {("events", 0): 11, ("other", 4): 15}
    committed_offsets = {0: 18, 1: 20, 2: 9, 3: 21}
    starting_offsets = kafka.resolve_starting_offsets(
        replace(SOURCE_SETTINGS, auto_offset_reset=rule),
        retained_ranges,
        stored_offsets,
        committed_offsets,
    )
    assert json.loads(starting_offsets) == {
        "events": {"0": 12, "1": 20, "2": reset, "3": reset, "4": reset}
    }


def test_converts_between_kafka_columns_and_records(spark):
    headers = [{"key": "h", "value": b"v"}]
    kafka_df = local_rows(
        spark, [(b"k", b"{}", "events", 0, 7, NOON, 0, headers)], CONNECTOR_SCHEMA
    )
    no_timestamp_df = local_rows(
        spark, [(None, None, "events", 0, 8, -1000, -1, None)], CONNECTOR_SCHEMA
    )
    expected_df = to_dataframe(
        spark, [record(7, msg_key=b"k", headers=[{"hdr_key": "h", "hdr_value": b"v"}])]
    )
    records_df = kafka.from_kafka_columns(kafka_df)
    assert (records_df.dtypes, to_tuples(records_df)) == (
        expected_df.dtypes,
        to_tuples(expected_df),
    )
    assert to_tuples(kafka.to_kafka_columns(records_df)) == [(b"k", b"{}", headers)]
    assert to_tuples(kafka.from_kafka_columns(no_timestamp_df).select("msg_ts")) == [
        (None,)
    ]


def test_job_publishes_dead_letters_and_commits_offsets_after_write(
    spark, inbox, table, monkeypatch
):
    calls = []

    def fake_stream(_source, _processing, stored):
        calls.append(("start", dict(stored)))
        return inbox.stream()

    def fake_commit(_source, stored):
        calls.append(("commit", dict(stored), Table(spark, table.path).read().count()))

    def fake_send(dead_letters_df, _broker, topic):
        calls.append((topic, to_tuples(dead_letters_df.select("payload"))))

    monkeypatch.setattr(kafka.KafkaSource, "stream", fake_stream)
    monkeypatch.setattr(kafka.KafkaSource, "commit", fake_commit)
    monkeypatch.setattr(configured, "send", fake_send)
    stream_settings = StreamSettings(
        name="live",
        source=SOURCE_SETTINGS,
        processing=ProcessingSettings(dead_letter_topic="events.dead"),
        sink=SinkSettings(
            path=table.path, table_name="t", table_schema=(declare_field("n", "int32"),)
        ),
    )
    inbox.add([record(0), record(1, b"[]")])
    configured.build_job(spark, stream_settings).run_once()
    configured.build_job(spark, stream_settings).run_once()
    expected_offsets = {("events", 0): 1}
    assert calls == [
        ("start", {}),
        ("commit", {}, 0),
        ("events.dead", [(b"[]",)]),
        ("commit", expected_offsets, 1),
        ("start", expected_offsets),
        ("commit", expected_offsets, 1),
    ]


@pytest.mark.parametrize(
    ("cause", "raised", "kind"),
    [
        ("TimeoutException", StreamError, "kafka.health_check"),
        ("UnknownTopicOrPartitionException", SourceUnavailable, "config.invalid"),
        ("SaslAuthenticationException", ConfigError, "config.invalid"),
    ],
)
def test_only_unknown_topic_and_authentication_errors_are_fatal(
    spark, cause, raised, kind
):
    with pytest.raises(raised) as exc_info, kafka.classified("kafka.health_check"):
        raise Py4JJavaError(
            "call failed",
            spark._jvm.java.lang.Exception(f"org.apache.kafka.common.errors.{cause}"),
        )
    assert exc_info.value.kind == kind
