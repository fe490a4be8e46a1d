"""Table layouts that convert records to rows or reject them with a reason."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, StructType

from landfall.config.types import Field, Scalar, build_schema, declare_field
from landfall.errors import ConfigError
from landfall.functions.conversions import (
    convert,
    has_schema_violation,
    needs_exact_numbers,
)
from landfall.functions.records import decode_headers, is_tombstone, decode_utf8_lossy
from landfall.functions.strict_json import (
    get_member,
    variant_to_text,
    with_json_members,
    with_json_validity,
)

# Fields with these names, or with one of them as their ``record_part`` metadata, are populated from
# the record itself. All other fields are read from the payload.
RECORD_FIELD_EXPRS: dict[str, Callable[[], Column]] = {
    "payload": lambda: F.col("payload"),
    "kafka_key": lambda: F.col("msg_key"),
    "kafka_headers": lambda: F.map_from_entries(decode_headers()),
    "kafka_topic": lambda: F.col("topic"),
    "kafka_partition": lambda: F.col("partition_id"),
    "kafka_offset": lambda: F.col("msg_offset"),
    "kafka_timestamp": lambda: F.col("msg_ts"),
    "kafka_timestamp_type": lambda: F.expr(
        "if(ts_type = 1, 'LogAppendTime', 'CreateTime')"
    ),
}

# Standard raw table schema: the payload as text, with its position and timestamp.
RAW_TEXT_FIELDS = (
    declare_field("kafka_topic", "utf8", nullable=False),
    declare_field("kafka_partition", "int", nullable=False),
    declare_field("kafka_offset", "long", nullable=False),
    declare_field("kafka_timestamp", "timestamp", nullable=False),
    declare_field("kafka_timestamp_type", "utf8", nullable=False),
    declare_field("payload", "utf8", nullable=False),
)

# Types whose values round-trip through a partition directory name in any time zone.
_PARTITION_COLUMN_TYPES = (StringType, BooleanType, NumericType, DateType)


class TableLayout(Protocol):
    """A table's schema, partitioning and record-to-row mapping."""

    partition_by: tuple[str, ...]
    can_reject: bool

    def schema(self, records: DataFrame) -> StructType:
        """Return the table's schema."""

    def judge(self, records: DataFrame) -> DataFrame:
        """Add a ``row`` struct for valid records or a rejection ``reason``. Both are null for tombstones."""


class ProjectionLayout:
    """A layout of column expressions. Accepts every payload, and tombstones if ``tombstones`` is set."""

    can_reject = False

    def __init__(
        self,
        *columns: Column | str,
        partition_by: Sequence[str] = (),
        tombstones: bool = False,
    ) -> None:
        self._row = F.when(~is_tombstone() | tombstones, F.struct(*columns))
        self.partition_by = tuple(partition_by)

    def schema(self, records: DataFrame) -> StructType:
        return self.judge(records).schema["row"].dataType.toNullable()

    def judge(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {"row": self._row, "reason": F.lit(None).cast("string")}
        )


class ValidJsonLayout(ProjectionLayout):
    """A ``ProjectionLayout`` that rejects a payload as ``invalid_json`` unless it is a single JSON value."""

    can_reject = True

    def judge(self, records: DataFrame) -> DataFrame:
        is_json = F.col("is_json")
        columns = {
            "row": F.when(is_json, self._row),
            "reason": F.when(~is_tombstone() & ~is_json, "invalid_json"),
        }
        return with_json_validity(records).withColumns(columns).drop("is_json")


def raw_bytes_layout() -> ProjectionLayout:
    """Return a fixed layout that accepts any source and payload, so writes never fail on content."""
    return ProjectionLayout(
        F.col("topic").alias("stream_topic"),
        F.col("partition_id").cast("string").alias("stream_partition"),
        F.col("msg_offset").cast("string").alias("stream_offset"),
        F.col("msg_ts").alias("message_timestamp"),
        F.col("payload").alias("message_payload"),
    )


class DeclaredLayout:
    """A layout defined by declared fields and partition columns.

    An undeclared partition column becomes a string column holding the payload's value for that key.
    The payload is parsed only if some column needs it. A record is rejected for the first of these
    reasons that applies:

    - ``invalid_json``: the payload is not exactly one JSON value;
    - ``missing_<key>``: the payload has no top-level key for a partition column;
    - ``not_an_object``: the payload is valid JSON but not an object;
    - ``misfit_<field>``: a value, or a value nested in it, does not conform to the declared type;
    - ``null_<field>``: a required field would be null (``null_timestamp`` for the record's timestamp).
    """

    can_reject = True

    def __init__(
        self, fields: Sequence[Field], partition_columns: Sequence[str] = ()
    ) -> None:
        _validate_partition_columns(fields, partition_columns)
        self._fields = tuple(fields)
        self._from_payload = [
            field for field in fields if _get_record_part(field) is None
        ]
        self._exact = any(
            needs_exact_numbers(field.type) for field in self._from_payload
        )
        record_field_names = {field.name for field in fields if _get_record_part(field)}
        self._required_keys = [
            key for key in partition_columns if key not in record_field_names
        ]
        self._text_columns = _resolve_partition_column_names(
            partition_columns, [f.name for f in fields]
        )
        self.partition_by = tuple(
            self._text_columns.get(key, key) for key in partition_columns
        )

    def schema(self, records: DataFrame | None = None) -> StructType:
        text_fields = [
            declare_field(name, "utf8") for name in self._text_columns.values()
        ]
        return build_schema([*self._fields, *text_fields])

    def judge(self, records: DataFrame) -> DataFrame:
        if self._payload_keys:
            records = with_json_members(
                records,
                decode_utf8_lossy("payload"),
                self._payload_keys,
                exact=self._exact,
            )
        with_values = records.withColumns(self._values).withColumn(
            "reason", self._reason
        )
        row = F.struct(
            *(
                F.col(temp_name).alias(f.name)
                for temp_name, f in zip(self._values, self.schema())
            )
        )
        is_accepted = ~is_tombstone() & F.col("reason").isNull()
        validated = with_values.withColumn("row", F.when(is_accepted, row))
        return validated.drop("is_json", "members", *self._values)

    @property
    def _payload_keys(self) -> list[str]:
        return [*self._required_keys, *(field.name for field in self._from_payload)]

    @cached_property
    def _values(self) -> Mapping[str, Column]:
        """Output column expressions, keyed by temporary names that cannot collide with record columns."""
        values = [extract_field_value(field) for field in self._fields]
        values += [
            variant_to_text(get_member(key), exact=self._exact)
            for key in self._text_columns
        ]
        return {f"_value_{index}": value for index, value in enumerate(values)}

    @cached_property
    def _reason(self) -> Column:
        field_values = [
            (field, F.col(temp_name))
            for field, temp_name in zip(self._fields, self._values)
        ]
        rejection_rules = []
        if self._payload_keys:
            rejection_rules.append((~F.col("is_json"), "invalid_json"))
            rejection_rules += [
                (get_member(key).isNull(), f"missing_{key}")
                for key in self._required_keys
            ]
            rejection_rules.append((F.col("members").isNull(), "not_an_object"))
        rejection_rules += [
            (_is_conversion_failure(field, value), f"misfit_{field.name}")
            for field, value in field_values
        ]
        rejection_rules += [
            (value.isNull(), f"null_{field.name.removeprefix('kafka_')}")
            for field, value in field_values
            if not field.nullable
        ]
        reason = F.when(is_tombstone(), F.lit(None).cast("string"))
        for condition, reason_code in rejection_rules:
            reason = reason.when(condition, reason_code)
        return reason


def extract_field_value(field: Field) -> Column:
    """Extract a declared field's value from the record or from the payload's ``members``."""
    part = _get_record_part(field)
    if part is None:
        return convert(get_member(field.name), field.type)
    value = RECORD_FIELD_EXPRS[part]()
    return (
        decode_utf8_lossy(value)
        if field.type == Scalar("utf8")
        else value.try_cast(field.type.storage())
    )


def _is_conversion_failure(field: Field, value: Column) -> Column:
    if part := _get_record_part(field):
        return value.isNull() & RECORD_FIELD_EXPRS[part]().isNotNull()
    return has_schema_violation(get_member(field.name), value, field.type)


def _validate_partition_columns(
    fields: Sequence[Field], partition_columns: Sequence[str]
) -> None:
    partition_fields = [field for field in fields if field.name in partition_columns]
    if len(partition_fields) == len(fields):
        raise ConfigError("a table needs a column besides its partition columns")
    for field in partition_fields:
        if not isinstance(field.type.storage(), _PARTITION_COLUMN_TYPES):
            raise ConfigError(
                f"{field.name} is {field.type}, which cannot name a folder"
            )


def _get_record_part(field: Field) -> str | None:
    part = field.metadata.get("record_part")
    if part is None:
        return field.name if field.name in RECORD_FIELD_EXPRS else None
    if part not in RECORD_FIELD_EXPRS:
        raise ConfigError(
            f"record_part of {field.name} must be one of {', '.join(RECORD_FIELD_EXPRS)}"
        )
    return part


def _resolve_partition_column_names(
    keys: Sequence[str], declared_names: Sequence[str]
) -> dict[str, str]:
    """Map undeclared partition keys to unique column names. Keys are case-sensitive; columns are not."""
    used_names = {"", *(name.lower() for name in declared_names)}
    column_names = {}
    for key in keys:
        if key not in declared_names:
            name = key
            while name.lower() in used_names:
                name += "_key"
            used_names.add(name.lower())
            column_names[key] = name
    return column_names
