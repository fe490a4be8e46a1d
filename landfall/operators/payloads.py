"""Validate JSON payloads and extract typed fields and partition values from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.config.types import Field
from landfall.functions.columns import named, with_non_inlined_column
from landfall.functions.conversions import (
    ALL_YEARS,
    convert,
    has_schema_violation,
    needs_exact_numbers,
)
from landfall.functions.records import (
    PARTITION,
    POSITION_COLUMNS,
    is_tombstone,
    decode_utf8_lossy,
)
from landfall.functions.strict_json import (
    get_member,
    root_kind,
    variant_to_text,
    with_json_entries,
    with_json_members,
    with_json_validity,
)
from landfall.operators.joins import LookupTable


def parse_json_objects(records: DataFrame) -> DataFrame:
    """Return the rows whose payload is a single strict JSON object, parsed into ``entries``."""
    return with_json_entries(records, decode_utf8_lossy("payload")).dropna(
        subset="entries"
    )


def explode_json_fields(records: DataFrame) -> DataFrame:
    """Explode JSON objects into one row per top-level key, with position, ``field_name`` and ``value``.

    Each object also yields one row with a null name, so that the same pass can count the objects.
    """
    entries = F.array_append(F.map_entries("entries"), F.lit(None))
    return parse_json_objects(records).select(
        *POSITION_COLUMNS, F.inline(entries).alias("field_name", "value")
    )


def classify_json_kinds(records: DataFrame) -> DataFrame:
    """Return each message's ``json_kind``: its root JSON type, ``invalid`` or ``tombstone``."""
    json_kind = (
        F.when(is_tombstone(), "tombstone")
        .when(F.col("is_json"), root_kind(F.col("payload").cast("string")))
        .otherwise("invalid")
    )
    validated = with_json_validity(records)
    return validated.select(*POSITION_COLUMNS, json_kind.alias("json_kind")).distinct()


def extract_partition_values(streams: DataFrame, records: DataFrame) -> DataFrame:
    """Return string partition values, or the first missing column, per stream and valid JSON message."""
    partition_keys = F.array_compact("partition_columns").alias("keys")
    partitioned_streams = LookupTable(
        streams.select("stream_id", "topic", partition_keys).filter(
            F.array_size("keys") > 0
        )
    )
    matched_records = partitioned_streams.join(
        records, ["topic"], "left_semi", spread="msg_offset"
    )
    valid_records = with_json_entries(
        matched_records, decode_utf8_lossy("payload")
    ).filter("is_json")
    joined = partitioned_streams.join(valid_records, ["topic"], spread="msg_offset")
    # Build one expression per partition level, since a lambda over the keys would not use codegen.
    levels = range(partitioned_streams.rows.agg(F.max(F.size("keys"))).first()[0] or 1)
    partition_values = F.array(
        *(
            variant_to_text(F.try_element_at("entries", F.get("keys", level)))
            for level in levels
        )
    )
    missing_column = F.coalesce(
        *(
            F.when(F.get("texts", level).isNull(), F.get("keys", level))
            for level in levels
        )
    )
    return (
        with_non_inlined_column(joined, "texts", partition_values)
        .select(
            "stream_id",
            "partition_id",
            "msg_offset",
            F.when(missing_column.isNull(), F.slice("texts", 1, F.size("keys"))).alias(
                "partition_texts"
            ),
            missing_column.alias("missing_column"),
        )
        .distinct()
    )


def parse_typed_fields(
    records: DataFrame,
    fields: Sequence[Field],
    *,
    years: range = ALL_YEARS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per JSON object message, with its position, ``keep`` columns and typed fields.

    Values that violate the schema become null without affecting other fields. ``misfits`` holds
    the sorted names of the fields with violations.
    """
    typed_cols = {
        field.name: convert(get_member(field.name), field.type, years)
        for field in fields
    }
    violations = (
        F.when(
            has_schema_violation(get_member(field.name), named(field.name), field.type),
            field.name,
        )
        for field in sorted(fields, key=lambda field: field.name)
    )
    invalid_fields = F.array_compact(F.array(*violations)).alias("misfits")
    exact = any(needs_exact_numbers(field.type) for field in fields)
    objects = with_json_members(
        records, decode_utf8_lossy("payload"), typed_cols, exact=exact
    ).dropna(subset="members")
    typed_records = objects.withColumns(typed_cols).select(
        *POSITION_COLUMNS, *keep, *map(named, typed_cols), invalid_fields
    )
    # Spark sorts by these columns, which is fastest with a high-cardinality column first.
    return typed_records.dropDuplicates(["msg_offset", *PARTITION])
