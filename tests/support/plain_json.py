"""Reference implementation of the library's JSON rules, using Python's built-in parser."""

from __future__ import annotations

import json
import math
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial

import numpy as np

from landfall.config.types import DecimalOf, DeclaredType, ListOf, MapOf, StructOf

INVALID = object()
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def decode_text(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode(errors="replace")


def parse_json(payload: bytes | str | None) -> object:
    """Parse the payload as a single JSON value, returning ``INVALID`` on failure."""
    try:
        text = decode_text(payload) if isinstance(payload, bytes) else payload
        return json.loads(text, parse_float=Decimal, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def parse_json_object(payload: bytes | str | None) -> dict | None:
    value = parse_json(payload)
    return value if isinstance(value, dict) else None


def kind(value: object) -> str:
    kinds = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return "invalid" if value is INVALID else kinds.get(type(value), "number")


def format_partition_value(value: object) -> str:
    if isinstance(value, str):
        return value
    return json.dumps(
        value, separators=(",", ":"), sort_keys=True, ensure_ascii=False, default=float
    )


def of_type(wanted: type, value: object) -> object:
    return value if type(value) is wanted else None


string = partial(of_type, str)
boolean = partial(of_type, bool)


def integer(value: object, low: int = -(2**63), beyond: int = 2**63) -> int | None:
    return value if type(value) is int and low <= value < beyond else None


def double(value: object) -> float | None:
    return (
        float(value)
        if kind(value) == "number" and math.isfinite(float(value))
        else None
    )


def single(value: object) -> float | None:
    in_range = double(value) is not None and abs(value) <= float(
        np.finfo(np.float32).max
    )
    return float(np.float32(value)) if in_range else None


def decimal(value: object, precision: int, scale: int) -> Decimal | None:
    if kind(value) != "number":
        return None
    rounded = Decimal(value).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=400)
    )
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def day(value: object, years: range = range(1, 10_000)) -> date | None:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", string(value) or ""):
        return None
    try:
        return date.fromisoformat(value) if int(value[:4]) in years else None
    except ValueError:
        return None


def instant(value: object, per_second: int, years: range) -> datetime | None:
    try:
        timestamp = EPOCH + timedelta(microseconds=integer(value) * 10**6 // per_second)
    except (TypeError, OverflowError):
        return None
    return timestamp if timestamp.year in years else None


_VALID_YEARS = range(1, 10_000)
_TICKS_PER_SECOND = {
    "second": 1,
    "millisecond": 10**3,
    "microsecond": 10**6,
    "nanosecond": 10**9,
}
_TYPE_CONVERTERS = {
    "boolean": boolean,
    "float32": single,
    "float64": double,
    "utf8": string,
    "binary": string,
    "date32": day,
    "date64": partial(instant, per_second=1000, years=_VALID_YEARS),
    "time32_millisecond": partial(integer, low=0, beyond=86_400 * 10**3),
    "time64_microsecond": partial(integer, low=0, beyond=86_400 * 10**6),
    **{
        f"timestamp_{unit}": partial(instant, per_second=n, years=_VALID_YEARS)
        for unit, n in _TICKS_PER_SECOND.items()
    },
    **{
        f"int{n}": partial(integer, low=-(2 ** (n - 1)), beyond=2 ** (n - 1))
        for n in (8, 16, 32, 64)
    },
    **{f"u_int{n}": partial(integer, low=0, beyond=2**n) for n in (8, 16, 32, 64)},
}


def conforms_to_type(value: object, declared_type: DeclaredType) -> bool:
    """Return whether a value is null or fully conforms to ``declared_type``. Assumes map keys are strings."""
    if value is None:
        return True
    match declared_type:
        case ListOf(element_type):
            return isinstance(value, list) and all(
                conforms_to_type(item, element_type) for item in value
            )
        case MapOf(_, element_type):
            return isinstance(value, dict) and all(
                conforms_to_type(item, element_type) for item in value.values()
            )
        case StructOf(fields):
            return isinstance(value, dict) and all(
                conforms_to_type(value.get(f.name), f.type) for f in fields
            )
        case DecimalOf(precision, scale):
            return decimal(value, precision, scale) is not None
    return _TYPE_CONVERTERS[declared_type.name](value) is not None
