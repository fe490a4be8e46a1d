"""Decode raw records and normalize them to a source-independent schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import null_to_zero
from landfall.functions.records import (
    POSITION_COLUMNS,
    byte_count,
    decode_headers,
    is_tombstone,
    decode_utf8_lossy,
)
from landfall.operators.offsets import distinct_messages
from landfall.sources.shards import normalize_shard_records

POSITION_DIGITS = 64

_DECODING_METRICS = ("value_count", "raw_bytes", "malformed_count", "malformed_bytes")


def decode(records: DataFrame) -> DataFrame:
    """Decode keys, payloads and headers as lossy UTF-8, and convert timestamps to epoch milliseconds."""
    return records.select(
        *POSITION_COLUMNS,
        decode_utf8_lossy("msg_key").alias("key_text"),
        decode_utf8_lossy("payload").alias("payload_text"),
        F.unix_millis("msg_ts").alias("timestamp_ms"),
        decode_headers().alias("headers"),
    )


def normalize_records(records: DataFrame, shard_records: DataFrame) -> DataFrame:
    """Union Kafka and Kinesis records under a common schema, excluding tombstones.

    ``position_text`` is zero-padded so that lexicographic order matches source order within a partition.
    """
    shard_number = F.regexp_extract("partition_id", r"([0-9]+)\z", 1)
    kafka_envelopes = _to_envelope(records, "kafka", F.col("partition_id"))
    return kafka_envelopes.union(
        _to_envelope(normalize_shard_records(shard_records), "kinesis", shard_number)
    )


def summarize_decoding_errors(records: DataFrame) -> DataFrame:
    """Count total and invalid UTF-8 values and their bytes per topic and field (key, payload, header)."""
    metrics_by_field = {
        "key": _value_metrics(F.col("msg_key")),
        "payload": _value_metrics(F.col("payload")),
        "header": _array_metrics(F.array_compact("headers.hdr_value")),
    }
    metric_columns = {
        f"{field}_{name}": metric
        for field, metrics in metrics_by_field.items()
        for name, metric in zip(_DECODING_METRICS, metrics)
    }
    message_metrics = distinct_messages(
        records.withColumns(metric_columns).select(*POSITION_COLUMNS, *metric_columns)
    )
    totals = message_metrics.groupBy("topic").agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in metric_columns)
    )
    field_structs = (
        F.struct(
            F.lit(field).alias("field"),
            *(F.col(f"{field}_{name}").alias(name) for name in _DECODING_METRICS),
        )
        for field in metrics_by_field
    )
    return totals.select("topic", F.inline(F.array(*field_structs))).filter(
        "value_count > 0"
    )


def _to_envelope(records: DataFrame, source_kind: str, partition: Column) -> DataFrame:
    offset_text = F.col("msg_offset").cast("string")
    width = F.greatest(F.length(offset_text), F.lit(POSITION_DIGITS))
    return records.filter(~is_tombstone()).select(
        F.lit(source_kind).alias("source_kind"),
        "topic",
        partition.try_cast("long").alias("partition_no"),
        F.lpad(offset_text, width, "0").alias("position_text"),
        "msg_key",
        "payload",
        "msg_ts",
    )


def _is_malformed(value: Column) -> Column:
    return ~F.is_valid_utf8(value.cast("string"))


def _value_metrics(value: Column) -> list[Column]:
    malformed = _is_malformed(value).cast("int")
    size = byte_count(value)
    return [value.isNotNull().cast("int"), size, malformed, malformed * size]


def _array_metrics(values: Column) -> list[Column]:
    def compute_count_and_bytes(items: Column) -> list[Column]:
        size = F.aggregate(
            items, F.lit(0).cast("long"), lambda acc, x: acc + byte_count(x)
        )
        return [F.array_size(items), size]

    return compute_count_and_bytes(values) + compute_count_and_bytes(
        F.filter(values, _is_malformed)
    )
