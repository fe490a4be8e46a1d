"""Convert JSON values to declared types.

There is no implicit coercion: a quoted number is not a number and ``1.0`` is not an integer. Invalid
values convert to null; ``has_schema_violation`` distinguishes them from null or missing input.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.config.types import (
    DecimalOf,
    DeclaredType,
    Field,
    ListOf,
    MapOf,
    Scalar,
    StructOf,
)
from landfall.functions.columns import floor_div
from landfall.functions.strict_json import (
    ELEMENTS_TYPE,
    ENTRIES_TYPE,
    is_non_null_value,
    number_literal,
    to_wide_integer,
)

ALL_YEARS = range(1, 10_000)

_SECONDS_PER_DAY = 86_400
_TEXT_TYPES = (Scalar("utf8"), Scalar("binary"), Scalar("date32"))


def convert(value: Column, data_type: DeclaredType, years: range = ALL_YEARS) -> Column:
    """Convert ``value`` to ``data_type``. Nested types keep valid elements and set the rest to null.

    Dates and timestamps are valid only within ``years``.
    """
    match data_type:
        case Scalar(name) if name in _TEMPORAL_CONVERTERS:
            return _TEMPORAL_CONVERTERS[name](value, _epoch_day_range(years))
        case Scalar(name):
            return _SCALAR_CONVERTERS[name](value).cast(data_type.storage())
        case DecimalOf():
            return _to_decimal(value, data_type.storage().simpleString())
        case ListOf(element_type):
            return F.transform(
                _try_cast_variant(value, ELEMENTS_TYPE),
                lambda item: convert(item, element_type, years),
            )
        case StructOf(fields):
            return _apply_to_members(
                value, lambda members: _to_struct(members, fields, years)
            )
        case MapOf():
            return _apply_to_members(
                value, lambda members: _to_map(members, data_type, years)
            )
    raise TypeError(f"not a declared type: {data_type!r}")


def needs_exact_numbers(data_type: DeclaredType) -> bool:
    """Return whether ``data_type`` requires JSON to be parsed in ``exact`` mode."""
    match data_type:
        case ListOf(inner_type) | MapOf(_, inner_type):
            return needs_exact_numbers(inner_type)
        case StructOf(fields):
            return any(needs_exact_numbers(field.type) for field in fields)
    return isinstance(data_type, DecimalOf) or data_type == Scalar("u_int64")


def has_schema_violation(
    value: Column, converted: Column, data_type: DeclaredType
) -> Column:
    """Check whether any part of ``value`` failed to convert or a required nested field is null."""
    match data_type:
        case ListOf(element_type):
            nested_violation = _has_invalid_element(
                _try_cast_variant(value, ELEMENTS_TYPE), converted, element_type
            )
        case MapOf(_, value_type):
            nested_violation = _has_invalid_element(
                F.map_values(_try_cast_variant(value, ENTRIES_TYPE)),
                F.map_values(converted),
                value_type,
            )
        case StructOf(fields):
            nested_violation = _apply_to_members(
                value, lambda members: _has_invalid_field(members, converted, fields)
            )
        case _:
            nested_violation = F.lit(False)
    return F.when(converted.isNull(), is_non_null_value(value)).otherwise(
        nested_violation
    )


def _try_cast_variant(value: Column, spark_type: str) -> Column:
    return F.try_variant_get(value, "$", spark_type)


def _cast_if_exact_type(value: Column, spark_type: str) -> Column:
    """Cast the variant if its parsed type is exactly ``spark_type``; otherwise return null."""
    return F.when(
        F.schema_of_variant(value) == spark_type, _try_cast_variant(value, spark_type)
    )


def _to_number(value: Column, spark_type: str) -> Column:
    """Cast a JSON number that fits ``spark_type``. Exclude strings and booleans, the only other castable types."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        _try_cast_variant(value, spark_type),
    )


def _to_string(value: Column) -> Column:
    return F.when(number_literal(value).isNull(), _cast_if_exact_type(value, "STRING"))


def _to_decimal(value: Column, spark_type: str) -> Column:
    """Convert to decimal, rounding from the original literal. Extreme exponents are handled without expansion."""
    literal = number_literal(value)
    magnitude = F.abs(literal.cast("double"))
    bounded_literal = F.when(magnitude < 1e-50, "0").when(magnitude < 1e50, literal)
    return F.coalesce(
        _to_number(value, spark_type), bounded_literal.try_cast(spark_type)
    )


def _to_finite_float(value: Column, spark_type: str) -> Column:
    number = F.coalesce(
        _to_number(value, spark_type), number_literal(value).cast(spark_type)
    )
    return F.when(F.abs(number) < float("inf"), number)


def _to_integer(value: Column, allowed: range) -> Column:
    low = max(allowed.start, -(2**63))
    high = min(allowed.stop, 2**63) - 1
    return F.when(
        _try_cast_variant(value, "bigint").between(low, high),
        _cast_if_exact_type(value, "BIGINT"),
    )


def _to_uint64(value: Column) -> Column:
    return F.when(_to_number(value, "decimal(20,0)") >= 0, to_wide_integer(value))


def _epoch_day_range(years: range) -> range:
    epoch = date(1970, 1, 1)
    return range(
        (date(years[0], 1, 1) - epoch).days, (date(years[-1], 12, 31) - epoch).days + 1
    )


def _to_epoch_ticks(value: Column, days: range, per_second: int) -> Column:
    """Return ``value`` as integer ticks since the epoch, or null if it falls outside ``days``."""
    ticks_per_day = per_second * _SECONDS_PER_DAY
    return _to_integer(
        value, range(days.start * ticks_per_day, days.stop * ticks_per_day)
    )


def _date_from_text(value: Column, days: range) -> Column:
    text = _cast_if_exact_type(value, "STRING")
    parsed_date = _try_cast_variant(value, "date")
    in_range = F.unix_date(parsed_date).between(days[0], days[-1])
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & in_range, parsed_date)


def _date_from_millis(value: Column, days: range) -> Column:
    epoch_day = floor_div(_to_epoch_ticks(value, days, 1000), 1000 * _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_day.cast("int"))


def _to_timestamp(value: Column, days: range, per_second: int) -> Column:
    ticks = _to_epoch_ticks(value, days, per_second)
    if per_second > 10**6:
        return F.timestamp_micros(floor_div(ticks, per_second // 10**6))
    return F.timestamp_micros(ticks * (10**6 // per_second))


_SCALAR_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "boolean": partial(_cast_if_exact_type, spark_type="BOOLEAN"),
    "int8": partial(_to_integer, allowed=range(-(2**7), 2**7)),
    "int16": partial(_to_integer, allowed=range(-(2**15), 2**15)),
    "int32": partial(_to_integer, allowed=range(-(2**31), 2**31)),
    "int64": partial(_cast_if_exact_type, spark_type="BIGINT"),
    "u_int8": partial(_to_integer, allowed=range(2**8)),
    "u_int16": partial(_to_integer, allowed=range(2**16)),
    "u_int32": partial(_to_integer, allowed=range(2**32)),
    "u_int64": _to_uint64,
    "float32": partial(_to_finite_float, spark_type="float"),
    "float64": partial(_to_finite_float, spark_type="double"),
    "utf8": _to_string,
    "binary": _to_string,
    "time32_millisecond": partial(_to_integer, allowed=range(_SECONDS_PER_DAY * 10**3)),
    "time64_microsecond": partial(_to_integer, allowed=range(_SECONDS_PER_DAY * 10**6)),
}

_TEMPORAL_CONVERTERS: dict[str, Callable[[Column, range], Column]] = {
    "date32": _date_from_text,
    "date64": _date_from_millis,
    "timestamp_second": partial(_to_timestamp, per_second=1),
    "timestamp_millisecond": partial(_to_timestamp, per_second=10**3),
    "timestamp_microsecond": partial(_to_timestamp, per_second=10**6),
    "timestamp_nanosecond": partial(_to_timestamp, per_second=10**9),
}


def _apply_to_members(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a JSON object's members, extracting them only once. Return null for non-objects."""
    return F.transform(
        F.array(_try_cast_variant(value, ENTRIES_TYPE)),
        lambda m: F.when(m.isNotNull(), func(m)),
    )[0]


def _to_struct(members: Column, fields: tuple[Field, ...], years: range) -> Column:
    return F.struct(
        *(convert(members[f.name], f.type, years).alias(f.name) for f in fields)
    )


def _to_map(members: Column, map_type: MapOf, years: range) -> Column:
    """Convert object members to a map. Return null if any converted key is null or duplicated."""
    values = F.transform(
        F.map_values(members), lambda item: convert(item, map_type.value, years)
    )
    if map_type.key == Scalar("utf8"):
        return F.map_from_arrays(F.map_keys(members), values)
    keys = F.transform(
        F.map_keys(members), lambda name: _to_map_key(name, map_type.key, years)
    )
    distinct_key_count = F.size(
        F.array_distinct(F.filter(keys, lambda key: key.isNotNull()))
    )
    return F.when(
        distinct_key_count == F.size(members), F.map_from_arrays(keys, values)
    )


def _to_map_key(name: Column, key_type: DeclaredType, years: range) -> Column:
    """Convert a JSON key to ``key_type``. Keys are always strings, so other types are parsed from the text."""
    if key_type in _TEXT_TYPES:
        return convert(name.cast("variant"), key_type, years)
    return convert(
        F.when(name.rlike(r"\A[\w.+-]+\z"), F.try_parse_json(name)), key_type, years
    )


def _has_invalid_element(
    values: Column, converted: Column, element_type: DeclaredType
) -> Column:
    violations = F.zip_with(
        values,
        converted,
        lambda value, converted_value: has_schema_violation(
            value, converted_value, element_type
        ),
    )
    return F.array_contains(violations, True)


def _has_invalid_field(
    members: Column, converted: Column, fields: tuple[Field, ...]
) -> Column:
    schema_violations = [
        has_schema_violation(members[f.name], converted[f.name], f.type) for f in fields
    ]
    null_violations = [converted[f.name].isNull() for f in fields if not f.nullable]
    return reduce(or_, schema_violations + null_violations)
