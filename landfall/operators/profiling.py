"""Validate payloads against their streams' declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import null_to_zero
from landfall.functions.records import POSITION_COLUMNS
from landfall.functions.strict_json import is_non_null_value, value_kind
from landfall.operators.joins import LookupTable, join_lookup
from landfall.operators.payloads import parse_json_objects
from landfall.operators.tally import BitmapAggregator, max_aggregate, least, messages


def count_not_null_violations(streams: DataFrame, records: DataFrame) -> DataFrame:
    """Count the JSON objects with a missing or null value, per stream and required payload field.

    Each topic is parsed once, regardless of how many streams read it.
    """
    field_name = F.col("field_name")
    required_fields = (
        streams.select("stream_id", "topic", F.inline("table_schema"))
        .filter(
            ~F.col("is_nullable")
            & (field_name != "payload")
            & ~field_name.startswith("kafka_")
        )
        .select("stream_id", "topic", "field_name")
        .distinct()
    )
    fields_by_topic = required_fields.groupBy("topic").agg(
        F.collect_set(field_name).alias("names")
    )
    objects = parse_json_objects(
        join_lookup(records, fields_by_topic, ["topic"], spread="msg_offset")
    )
    value = F.try_element_at("entries", field_name)
    violation_stats = BitmapAggregator(
        ["topic", "field_name"],
        checked=messages(),
        absent_count=messages(value.isNull()),
        null_count=messages(F.is_variant_null(value)),
        first_violation=least(F.when(~is_non_null_value(value), F.col("msg_ts"))),
    )(objects.withColumn("field_name", F.explode("names")))
    count_cols = (
        null_to_zero(name).alias(name)
        for name in ("checked", "absent_count", "null_count")
    )
    return required_fields.join(
        violation_stats, ["topic", "field_name"], "left"
    ).select("stream_id", "field_name", *count_cols, "first_violation")


def detect_schema_drift(streams: DataFrame, records: DataFrame) -> DataFrame:
    """Find top-level keys that are undeclared in a typed stream's schema or have the wrong JSON type."""
    is_raw = F.array_contains("table_schema.field_name", "payload").eqNullSafe(True)
    schemas = streams.select("stream_id", "topic", "table_schema")
    typed_streams = LookupTable(schemas.filter((F.size("table_schema") > 0) & ~is_raw))
    objects = parse_json_objects(
        typed_streams.join(records, ["topic"], "left_semi", spread="msg_offset")
    )
    fields = objects.select(
        *POSITION_COLUMNS, "msg_ts", F.explode("entries").alias("field_name", "value")
    )
    observed_fields = BitmapAggregator(
        ["topic", "field_name", "json_kind"],
        messages=messages(),
        first_seen=least("msg_ts"),
        last_seen=max_aggregate("msg_ts"),
    )(fields.withColumn("json_kind", value_kind(F.col("value"))))
    declared_field = F.get(
        F.filter("table_schema", lambda f: f.field_name == F.col("field_name")), 0
    )
    is_type_mismatch = ~F.col("json_kind").isin(
        "null", _expected_json_kind(declared_field.data_type)
    )
    drift = F.when(declared_field.isNull(), "undeclared").when(
        is_type_mismatch, "wrong_kind"
    )
    classified = typed_streams.join(observed_fields, ["topic"]).withColumn(
        "drift", drift
    )
    return classified.filter(F.col("drift").isNotNull()).select(
        "stream_id",
        "field_name",
        "json_kind",
        "drift",
        "messages",
        "first_seen",
        "last_seen",
    )


def _expected_json_kind(data_type: Column) -> Column:
    return (
        F.when(data_type == "boolean", "boolean")
        .when(data_type.isin("utf8", "binary", "date32"), "string")
        .when(data_type.startswith("list"), "array")
        .when(data_type.startswith("struct") | data_type.startswith("map"), "object")
        .otherwise("number")
    )
