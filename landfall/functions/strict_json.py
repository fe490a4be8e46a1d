"""Strict JSON (RFC 8259) parsing on Spark's ``VARIANT`` type, with one parse per payload.

Spark's parser is strict except that it ignores trailing content after the first value. Each input is
therefore parsed as ``[<text>,"<sentinel>"]``. The sentinel is a random string that payloads cannot
predict, and it ends up as the second element only if the input was exactly one value.

The parser also rejects very long numbers and keys, and converts some literals to doubles. These tokens
are rewritten before parsing, using patterns that skip string contents and never make invalid JSON valid.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import quote_identifier, with_non_inlined_column

ENTRIES_TYPE = "map<string,variant>"
ELEMENTS_TYPE = "array<variant>"

_SENTINEL = uuid.uuid4().hex
# Valid JSON either starts with an object, array or string delimiter, or is a single token.
_JSON_CANDIDATE_PATTERN = r'\A\s*+(?:[{\["]|[\w.+-]++\s*+\z)'

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+(?:[,\]}]|\z))"
# Numbers that the parser would not preserve: those with an exponent, with more digits than a decimal
# supports, or too large for a bigint and with a fractional part, which the parser drops if it is zero.
_INEXACT_NUMBER_PATTERN = (
    rf"(?=-?(?:[\d.]++[eE]|[\d.]{{39}}|\d{{19,}}+\.)){_NUMBER_PATTERN}"
)
_STRING_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""
# Truncation lengths for fractional parts and keys that would exceed the parser's limits.
_FRACTION_DIGITS, _KEY_CHARACTERS = 500, 24_000
_LONG_FRACTION_PATTERN = rf"(-?\d++\.\d{{{_FRACTION_DIGITS}}})\d++"
_LONG_KEY_PATTERN = rf'("{_STRING_CHAR_PATTERN}{{{_KEY_CHARACTERS}}}+){_STRING_CHAR_PATTERN}++"(?=\s*+:)'


def with_json_validity(df: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``is_json``: whether the text or bytes in ``column`` are exactly one JSON value.

    Null is invalid. The parser treats malformed UTF-8 as U+FFFD, so no separate decoding pass is needed.
    """
    _allow_duplicate_keys(df)
    return df.withColumn(
        "is_json", _has_sentinel(_try_parse_json(F.col(column).cast("string")))
    )


def with_json_members(
    df: DataFrame, text: Column, keys: Iterable[str], *, exact: bool = False
) -> DataFrame:
    """Add ``is_json`` and a ``members`` struct with the values of ``keys``, to be read with ``get_member``.

    ``members`` is null unless the text is a JSON object. Other keys are not extracted.
    With ``exact``, numbers that the parser would alter are preserved verbatim; see ``number_literal``.
    """
    keys = list(dict.fromkeys(keys))
    members = _extract_root(_variant_struct_ddl(keys)).cast(
        _variant_struct_ddl(map(_field_name_for_key, keys))
    )
    return _with_parsed_json(df, text, "members", members, exact)


def number_literal(value: Column) -> Column:
    """Return the original text of a number preserved as a sentinel-prefixed string, or null for other values."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(text.startswith(_SENTINEL), F.substr(text, F.lit(len(_SENTINEL) + 1)))


def get_member(key: str) -> Column:
    """Return the value of a literal top-level key. A missing key gives SQL null; JSON null gives a variant null."""
    return F.col(f"members.{_field_name_for_key(key)}")


def with_json_entries(df: DataFrame, text: Column) -> DataFrame:
    """Add ``is_json`` and ``entries``: a map of all members of a JSON object, or null for any other input."""
    return _with_parsed_json(df, text, "entries", _extract_root(ENTRIES_TYPE))


def is_non_null_value(value: Column) -> Column:
    """Check that a value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def root_kind(text: Column) -> Column:
    """Infer the root type of valid JSON text from its first non-whitespace character."""
    first_char = F.left(F.ltrim(text, F.lit(" \t\r\n")), F.lit(1))
    kinds = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return _lookup_json_kind(first_char, kinds)


def value_kind(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null`` for a present value."""
    kinds = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    return _lookup_json_kind(F.left(F.schema_of_variant(value), F.lit(3)), kinds)


def to_wide_integer(value: Column) -> Column:
    """Convert a signed or unsigned 64-bit integer to ``decimal(20,0)``; return null for other values.

    Above the signed range, only an ``exact`` parse distinguishes an integer from a number ending in ``.0``.
    """
    variant_type = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "decimal(20,0)")
    needs_unsigned = (number > 2**63 - 1) & (
        number < F.lit(str(2**64)).cast("decimal(20,0)")
    )
    is_unsigned = variant_type.isin("DECIMAL(19,0)", "DECIMAL(20,0)") & needs_unsigned
    return F.when((variant_type == "BIGINT") | is_unsigned, number)


def to_lossy_text(value: Column) -> Column:
    """Convert a variant to text. Cheaper than ``variant_to_text``, but does not distinguish ``2.0`` from ``2``."""
    return F.when(value.isNotNull(), F.coalesce(value.cast("string"), F.lit("null")))


def variant_to_text(value: Column, *, exact: bool = False) -> Column:
    """Return a string's content, or compact JSON with sorted keys for any other value; null if absent.

    Integers keep their digits. Other numbers are formatted as doubles, so ``2.0`` stays distinct from
    ``2``. Set ``exact`` if the value comes from an ``exact`` parse.
    """
    if exact:
        unquoted = F.regexp_replace(
            variant_to_text(value), f'"{_SENTINEL}([^"]*)"', "$1"
        )
        return F.coalesce(number_literal(value).cast("double").cast("string"), unquoted)
    is_decimal_or_double = F.schema_of_variant(value).startswith("D")
    number = F.coalesce(
        to_wide_integer(value).cast("string"), value.cast("double").cast("string")
    )
    return F.when(is_decimal_or_double, number).otherwise(to_lossy_text(value))


def is_literal_field_match(text: Column, key: str, expected: Column) -> Column:
    """Return true only if ``text`` cannot be an object whose ``key`` has a value other than ``expected``.

    Uses string searches, which are much faster than parsing, to check that ``expected`` follows every
    occurrence of the key. Returns false for text with escapes and for any other inconclusive case.
    """
    if not key.isidentifier():
        return F.lit(False)
    quoted_key, remainder = f'"{key}"', text
    for colon in (":", ": "):
        remainder = F.replace(
            remainder,
            F.concat(F.lit(f'{quoted_key}{colon}"'), expected, F.lit('"')),
            F.lit(" "),
        )
    has_no_escapes = ~text.contains("\\") & ~expected.contains('"')
    return (
        has_no_escapes & (remainder != text) & ~remainder.contains(quoted_key)
    ).eqNullSafe(True)


def _with_parsed_json(
    df: DataFrame,
    text: Column,
    output_col: str,
    extract_expr: Column,
    exact: bool = False,
) -> DataFrame:
    _allow_duplicate_keys(df)
    parsed_df = with_non_inlined_column(df, "_parsed", _try_parse_json(text, exact))
    validated_df = parsed_df.withColumn("is_json", _has_sentinel(F.col("_parsed")))
    return with_non_inlined_column(validated_df, output_col, extract_expr).drop(
        "_parsed"
    )


def _extract_root(spark_type: str) -> Column:
    return F.when(F.col("is_json"), F.try_variant_get("_parsed", "$[0]", spark_type))


def _variant_struct_ddl(names: Iterable[str]) -> str:
    return (
        f"struct<{', '.join(f'{quote_identifier(name)}: variant' for name in names)}>"
    )


def _field_name_for_key(key: str) -> str:
    """Hex-encode a key as a field name, because JSON keys are case-sensitive and Spark field names are not."""
    return f"key_{key.encode().hex()}"


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Allow duplicate keys, which are valid JSON. Spark only exposes this as a session setting."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _try_parse_json(text: Column, exact: bool = False) -> Column:
    """Parse ``text`` with the sentinel. Plain text and binary are skipped, as each failure costs an exception."""
    size = F.octet_length(text)
    is_oversized = (size > _FRACTION_DIGITS) & (
        (size > _KEY_CHARACTERS) | text.rlike(r"\.\d{400}")
    )
    truncated = _replace_outside_strings(
        _replace_outside_strings(text, _LONG_FRACTION_PATTERN, "$3"),
        _LONG_KEY_PATTERN,
        '$3"',
    )
    value = F.when(is_oversized, truncated).otherwise(text)
    if exact:
        value = _replace_outside_strings(
            value, f"({_INEXACT_NUMBER_PATTERN})", f'"{_SENTINEL}$3"'
        )
    wrapped = F.concat(F.lit("["), value, F.lit(f',"{_SENTINEL}"]'))
    return F.when(
        text.startswith("{") | text.rlike(_JSON_CANDIDATE_PATTERN),
        F.try_parse_json(wrapped),
    )


def _replace_outside_strings(text: Column, pattern: str, replacement: str) -> Column:
    """Replace each match of ``pattern`` that is not inside a JSON string. Its single capture group is ``$3``."""
    skip_pattern = r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++'
    return F.regexp_replace(
        text,
        rf'\G((?:[^"\w.+-]++|(?!{pattern})(?:{skip_pattern}))*+){pattern}',
        f"$1{replacement}",
    )


def _has_sentinel(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(_SENTINEL)


def _lookup_json_kind(prefix: Column, kinds: dict[str, str]) -> Column:
    kind_map = F.create_map(*(F.lit(item) for pair in kinds.items() for item in pair))
    return F.coalesce(F.try_element_at(kind_map, prefix), F.lit("number"))
