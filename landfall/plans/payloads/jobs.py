"""Jobs that validate, convert and profile JSON payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config.types import declare_field
from landfall.operators import inference, paths, payloads, profiling, sketches
from landfall.sources.archive import Archive

# Field types of a telemetry message, and the range of plausible years for its dates.
TELEMETRY_SCALAR_TYPES = {
    "device_id": "utf8",
    "badge": "binary",
    "online": "boolean",
    "rssi": "int8",
    "tilt": "int16",
    "ticks": "int32",
    "battery": "u_int8",
    "channel_no": "u_int16",
    "uptime": "u_int32",
    "odometer": "u_int64",
    "celsius": "float32",
    "pressure": "float64",
    "tariff": "decimal128(10,3)",
}
TELEMETRY_TEMPORAL_TYPES = {
    "made_on": "date32",
    "due_ms": "date64",
    "wake_ms": "time32_millisecond",
    "sync_us": "time64_microsecond",
    "boot_s": "timestamp_second",
    "sent_ms": "timestamp_millisecond",
    "seen_us": "timestamp_microsecond",
    "read_ns": "timestamp_nanosecond",
}
TELEMETRY_NESTED_TYPES = {
    "samples": "list<int32>",
    "geo": "struct<lat:float64,lon:float64>",
    "marks": "map<utf8,utf8>",
}
TELEMETRY_YEARS = range(1900, 2201)


def parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each payload as strict JSON and classify its JSON value type."""
    return payloads.classify_json_kinds(Archive(spark, data_dir).records())


def partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's partition values per listed stream, or report the first missing column."""
    archive = Archive(spark, data_dir)
    return payloads.extract_partition_values(
        archive.table("stream_specs"), archive.records()
    )


def typed_parse_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the string, boolean and numeric telemetry fields, flagging values that fail conversion."""
    return _parse_telemetry(spark, data_dir, TELEMETRY_SCALAR_TYPES)


def typed_parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, time and timestamp telemetry fields, flagging values that fail conversion."""
    return _parse_telemetry(spark, data_dir, TELEMETRY_TEMPORAL_TYPES)


def typed_parse_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the list, struct and map telemetry fields, keeping valid values; return the map as sorted entries."""
    sorted_marks = F.sort_array(F.map_entries("marks")).cast(
        "array<struct<mark_key string, mark_value string>>"
    )
    return (
        _parse_telemetry(spark, data_dir, TELEMETRY_NESTED_TYPES)
        .withColumn("marks", sorted_marks)
        .drop("misfits")
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that would violate a NOT NULL constraint, per listed stream and required field."""
    archive = Archive(spark, data_dir)
    return profiling.count_not_null_violations(
        archive.table("stream_specs"), archive.records()
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's undeclared payload fields and type mismatches, and when they were first seen."""
    archive = Archive(spark, data_dir)
    return profiling.detect_schema_drift(
        archive.table("stream_specs"), archive.records()
    )


def payload_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested JSON path and value type in each topic, as a basis for declaring a schema."""
    return paths.profile_json_paths(Archive(spark, data_dir).records())


def propose_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and nullability of each payload field, for use in a ``table_schema``."""
    return inference.propose_schema(Archive(spark, data_dir).records())


def partition_column_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many partitions each payload field would produce, and count the rows missing it."""
    return sketches.profile_partition_candidates(Archive(spark, data_dir).records())


def _parse_telemetry(
    spark: SparkSession, data_dir: str, field_types: Mapping[str, str]
) -> DataFrame:
    fields = [declare_field(name, data_type) for name, data_type in field_types.items()]
    records_df = Archive(spark, data_dir).records("telemetry")
    return payloads.parse_typed_fields(records_df, fields, years=TELEMETRY_YEARS).drop(
        "topic"
    )
