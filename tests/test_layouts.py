"""Tests for converting records to table rows or dead letters. The malformed payloads are synthetic."""

from __future__ import annotations

import pytest

from landfall.config.types import declare_field
from landfall.errors import ConfigError
from landfall.operators.dead_letters import to_dead_letters, origin
from landfall.operators.layouts import DeclaredLayout
from tests.support.tables import NOON, to_dataframe, record, to_tuples


def test_reports_first_matching_rejection_reason(spark):
    fields = [
        declare_field("n", "int8", nullable=False),
        declare_field("kafka_timestamp", "timestamp", nullable=False),
    ]
    cases = [
        (record(0, None), None),
        (record(1, b'{"zone": 1, "n": 1}'), None),
        (record(2, b'{"zone": 1, "n": 1} x'), "invalid_json"),
        (record(3, b'{"n": 300}'), "missing_zone"),
        (record(4, b"[]"), "missing_zone"),
        (record(5, b'{"zone": null, "n": 300}', msg_ts=None), "misfit_n"),
        (record(6, b'{"zone": null, "n": null}', msg_ts=None), "null_n"),
        (record(7, b'{"zone": null, "n": 1}', msg_ts=None), "null_timestamp"),
    ]
    validated_df = DeclaredLayout(fields, ["zone"]).judge(
        to_dataframe(spark, [row for row, _ in cases])
    )
    assert to_tuples(validated_df.select("reason")) == [
        (reason,) for _, reason in cases
    ]
    assert to_tuples(validated_df.dropna(subset="row").select("row.*")) == [
        (1, NOON, "1")
    ]


def test_payload_is_not_parsed_unless_a_column_needs_it(spark):
    validated_df = DeclaredLayout([declare_field("payload", "utf8")]).judge(
        to_dataframe(spark, [record(0, b"not \xff json")])
    )
    assert to_tuples(validated_df.select("row.payload", "reason")) == [
        ("not \ufffd json", None)
    ]


def test_maps_record_fields_to_declared_columns(spark):
    fields = [
        declare_field("body", "binary", record_part="payload"),
        declare_field("kafka_key", "utf8"),
        declare_field("kafka_headers", "map<utf8,utf8>"),
        declare_field("kafka_offset", "utf8"),
        declare_field("kafka_timestamp_type", "utf8"),
    ]
    headers = [
        {"hdr_key": "h", "hdr_value": value} for value in (b"first", b"last", None)
    ]
    records_df = to_dataframe(
        spark, [record(7, b"\xff", msg_key=b"k", headers=headers, ts_type=1)]
    )
    result_df = DeclaredLayout(fields).judge(records_df).select("row.*")
    assert to_tuples(result_df) == [
        (b"\xff", "k", [("h", "last")], "7", "LogAppendTime")
    ]


def test_offset_overflow_rejects_record_without_failing(spark):
    layout = DeclaredLayout([declare_field("kafka_offset", "int32")])
    validated_df = layout.judge(to_dataframe(spark, [record(1), record(2**31)]))
    assert to_tuples(validated_df.select("reason")) == [
        (None,),
        ("misfit_kafka_offset",),
    ]


def test_partition_keys_differing_by_case_get_distinct_columns():
    layout = DeclaredLayout([declare_field("tier", "utf8")], ["Tier", "TIER"])
    assert layout.schema().names == ["tier", "Tier_key", "TIER_key_key"]


@pytest.mark.parametrize("data_type", ["list<int32>", "binary", "timestamp"])
def test_rejects_unsupported_partition_column_types(data_type):
    with pytest.raises(ConfigError, match="cannot name a folder"):
        DeclaredLayout(
            [declare_field("payload", "utf8"), declare_field("x", data_type)], ["x"]
        )


def test_dead_letter_references_source_record_despite_existing_origin_header(spark):
    existing_headers = [{"hdr_key": "origin", "hdr_value": b"older/0/1"}]
    records_df = to_dataframe(
        spark, [record(5, b"?"), record(6, b"?", headers=existing_headers)]
    )
    dead_letters_df = to_dead_letters(
        DeclaredLayout([declare_field("n", "int8")]).judge(records_df)
    )
    assert to_tuples(dead_letters_df.select(origin().alias("at")).select("at.*")) == [
        ("events", 0, 5),
        ("events", 0, 6),
    ]
