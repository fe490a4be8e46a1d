"""Data types supported in table schemas, and their Spark storage types.

A type is declared either as a string, such as ``map<utf8,list<decimal128(18,2)>>``, or as nested YAML,
such as ``{list: int64}``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from landfall.errors import ConfigError

# Spark storage type for each declared scalar type. Unsigned integers use the next wider type, and
# time-of-day values are stored as integer units since midnight.
SCALAR_SPARK_TYPES = {
    "boolean": BooleanType(),
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "u_int8": ShortType(),
    "u_int16": IntegerType(),
    "u_int32": LongType(),
    "u_int64": DecimalType(20, 0),
    "float32": FloatType(),
    "float64": DoubleType(),
    "utf8": StringType(),
    "binary": BinaryType(),
    "date32": DateType(),
    "date64": DateType(),
    "time32_millisecond": LongType(),
    "time64_microsecond": LongType(),
    "timestamp_second": TimestampType(),
    "timestamp_millisecond": TimestampType(),
    "timestamp_microsecond": TimestampType(),
    "timestamp_nanosecond": TimestampType(),
}

# Accepted aliases for the scalar types.
TYPE_ALIASES = {
    "int": "int32",
    "long": "int64",
    "timestamp": "timestamp_microsecond",
    "uint8": "u_int8",
    "uint16": "u_int16",
    "uint32": "u_int32",
    "uint64": "u_int64",
}


@dataclass(frozen=True)
class Scalar:
    name: str

    def storage(self) -> DataType:
        return SCALAR_SPARK_TYPES[self.name]

    def __str__(self) -> str:
        return self.name


@dataclass(frozen=True)
class DecimalOf:
    precision: int
    scale: int

    def __post_init__(self) -> None:
        if not (1 <= self.precision <= 38 and 0 <= self.scale <= self.precision):
            raise ConfigError(
                f"{self} needs 1 to 38 digits and a scale between 0 and the digits"
            )

    def storage(self) -> DataType:
        return DecimalType(self.precision, self.scale)

    def __str__(self) -> str:
        return f"decimal128({self.precision},{self.scale})"


@dataclass(frozen=True)
class ListOf:
    element: DeclaredType

    def storage(self) -> DataType:
        return ArrayType(self.element.storage())

    def __str__(self) -> str:
        return f"list<{self.element}>"


@dataclass(frozen=True)
class MapOf:
    key: DeclaredType
    value: DeclaredType

    def __post_init__(self) -> None:
        if not isinstance(self.key, (Scalar, DecimalOf)):
            raise ConfigError(f"the keys of {self} must be scalars")

    def storage(self) -> DataType:
        return MapType(self.key.storage(), self.value.storage())

    def __str__(self) -> str:
        return f"map<{self.key},{self.value}>"


@dataclass(frozen=True)
class StructOf:
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        names = [member.name.lower() for member in self.fields]
        if not names or "" in names or len(set(names)) < len(names):
            raise ConfigError(f"{self} needs fields with distinct, non-empty names")

    def storage(self) -> DataType:
        return build_schema(self.fields)

    def __str__(self) -> str:
        return f"struct<{','.join(f'{member.name}:{member.type}' for member in self.fields)}>"


DeclaredType = Scalar | DecimalOf | ListOf | MapOf | StructOf


@dataclass(frozen=True)
class Field:
    name: str
    type: DeclaredType
    nullable: bool = True
    metadata: Mapping[str, str] = field(default_factory=dict)


def declare_field(
    name: str, data_type: object, nullable: bool = True, **metadata: str
) -> Field:
    """Create a field, parsing ``data_type`` with the settings file syntax."""
    return Field(name, parse_type(data_type), nullable, metadata)


def build_schema(fields: Sequence[Field]) -> StructType:
    """Build a Spark schema from declared fields, preserving nullability and metadata."""
    return StructType(
        [
            StructField(f.name, f.type.storage(), f.nullable, dict(f.metadata))
            for f in fields
        ]
    )


def parse_field(entry: object) -> Field:
    """Parse one entry of a ``table_schema`` list."""
    match entry:
        case {"name": str(name), "data_type": data_type, **rest}:
            nullable = rest.pop("nullable", True)
            metadata = rest.pop("metadata", None) or {}
            if (
                isinstance(nullable, bool)
                and isinstance(metadata, Mapping)
                and not rest
            ):
                return Field(name, parse_type(data_type), nullable, metadata)
    raise ConfigError(
        f"a field takes name, data_type, nullable and metadata, not {entry!r}"
    )


def parse_type(type_spec: object) -> DeclaredType:
    """Parse a type declared as a string or as nested YAML."""
    match type_spec:
        case str(text):
            return _parse_type_string(text.strip())
        case {"decimal128": {"precision": int(precision), "scale": int(scale)}}:
            return DecimalOf(precision, scale)
        case {"list": element}:
            return ListOf(parse_type(element))
        case {"struct": list(entries)}:
            return StructOf(tuple(parse_field(entry) for entry in entries))
        case {"map": {"key": key, "value": value}}:
            return MapOf(parse_type(key), parse_type(value))
    raise ConfigError(f"unknown data type {type_spec!r}")


def _parse_type_string(text: str) -> DeclaredType:
    name = TYPE_ALIASES.get(text, text)
    if name in SCALAR_SPARK_TYPES:
        return Scalar(name)
    if decimal_match := re.fullmatch(r"decimal128\(\s*(\d+)\s*,\s*(-?\d+)\s*\)", text):
        return DecimalOf(int(decimal_match[1]), int(decimal_match[2]))
    if nested_match := re.fullmatch(r"(\w+)<(.*)>", text, re.DOTALL):
        match nested_match[1], _split_type_arguments(nested_match[2]):
            case "list", [element]:
                return ListOf(parse_type(element))
            case "map", [key, value]:
                return MapOf(parse_type(key), parse_type(value))
            case "struct", members:
                parts = (member.partition(":") for member in members)
                return StructOf(
                    tuple(
                        declare_field(key.strip(), data_type)
                        for key, _, data_type in parts
                    )
                )
    raise ConfigError(f"unknown data type {text!r}")


def _split_type_arguments(text: str) -> list[str]:
    """Split on top-level commas, ignoring those inside brackets."""
    arguments, depth = [""], 0
    for character in text:
        depth += (character in "<(") - (character in ">)")
        if character == "," and depth == 0:
            arguments.append("")
        else:
            arguments[-1] += character
    return arguments
