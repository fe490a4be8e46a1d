"""Tests comparing column expressions with Python reference implementations. Malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.config.types import Field, StructOf, parse_type
from landfall.functions import strict_json
from landfall.functions.columns import floor_div
from landfall.functions.conversions import (
    convert,
    has_schema_violation,
    needs_exact_numbers,
)
from landfall.functions.records import decode_utf8_lossy, parse_address
from landfall.functions.strict_json import get_member, with_json_members
from landfall.functions.times import period_start, utc_day
from landfall.sources.local import local_rows
from tests.support import plain_json
from tests.support.tables import to_tuples

TEXT_COLUMN = "text"

JSON_TOKENS = ["null", "true", "NaN", '"a"', '{"a":1}', "[]", "\\u00e9", "/**/"]
JSON_FRAGMENTS = [*"{}[]\",:\\ \t\n\x00\ufeff-+.e01'", *JSON_TOKENS]
UTF8_BOUNDARY_BYTES = [
    bytes([b])
    for b in b"\x00a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
]

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children, max_size=3),
    max_leaves=6,
)
json_noise = st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=5).map("".join)
malformed_utf8 = st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES), max_size=6).map(
    b"".join
)


@st.composite
def nearly_json(draw) -> str:
    text = json.dumps(draw(json_values), ensure_ascii=draw(st.booleans()))
    split_index = draw(st.integers(0, len(text)))
    return (
        text[:split_index]
        + draw(json_noise)
        + text[split_index + draw(st.integers(0, 1)) :]
    )


def make_single_column_df(spark, values, data_type: str = "string"):
    return local_rows(
        spark, [(value,) for value in values], f"{TEXT_COLUMN} {data_type}"
    )


def classify_json_texts(spark, texts):
    kind = F.when(
        F.col("is_json"), strict_json.root_kind(F.col(TEXT_COLUMN))
    ).otherwise("invalid")
    return to_tuples(
        strict_json.with_json_validity(
            make_single_column_df(spark, texts), TEXT_COLUMN
        ).select(TEXT_COLUMN, kind)
    )


def parse_as_object_members(spark, literals, exact: bool = False):
    objects_df = make_single_column_df(spark, [f'{{"v": {text}}}' for text in literals])
    return with_json_members(objects_df, F.col(TEXT_COLUMN), ["v"], exact=exact)


def test_json_validation_requires_single_well_formed_value(spark):
    texts = ["", " ", "1 2", "1,2", "{} x", "{}]", "1],[2", '1,"x"]', '"open']
    texts += ["{'a':1}", "[1,]", "01", "+1", "1."]
    texts += [
        "Infinity",
        "\ufeff{}",
        '"\t"',
        "\f1",
        "nul",
        " null\r\n",
        '{"a":1,"a":2}',
        "-0.0e-1",
        '"\\""',
    ]
    assert classify_json_texts(spark, texts) == [
        (text, plain_json.kind(plain_json.parse_json(text))) for text in texts
    ]


@given(texts=st.lists(nearly_json() | json_noise, min_size=60, max_size=60))
def test_json_validation_matches_python(spark, texts):
    assert classify_json_texts(spark, texts) == [
        (text, plain_json.kind(plain_json.parse_json(text))) for text in texts
    ]


@given(texts=st.lists(nearly_json() | json_noise, min_size=60, max_size=60))
def test_exact_number_parsing_does_not_affect_validity(spark, texts):
    texts = [
        *texts,
        "{1e5: 2}",
        "{1e5}",
        "[01e5]",
        "[1e5.0]",
        "[1e5 1e5]",
        "1e5",
        '["1e5, 1e5]',
    ]
    validity_df = with_json_members(
        make_single_column_df(spark, texts), F.col(TEXT_COLUMN), ["v"], exact=True
    ).select(TEXT_COLUMN, "is_json")
    assert to_tuples(validity_df) == [
        (text, plain_json.parse_json(text) is not plain_json.INVALID) for text in texts
    ]


def test_json_parsing_handles_very_long_fractions_and_keys(spark):
    fraction, key = "0." + "1" * 1200, "k" * 60_000
    texts = [
        f"[{fraction}e2]",
        f"[{fraction}.5]",
        f'{{"{key}": 1}}',
        f'{{"{key}\\x": 1}}',
        f'{{"{key}\t": 1}}',
    ]
    assert [kind for _, kind in classify_json_texts(spark, texts)] == [
        "array",
        "invalid",
        "object",
        "invalid",
        "invalid",
    ]
    strings_df = parse_as_object_members(
        spark, [f'"{fraction}"', f'"{key}", "{key}": 0']
    ).select(get_member("v").cast("string"))
    assert to_tuples(strings_df) == [(fraction,), (key,)]


@given(values=st.lists(malformed_utf8, min_size=200))
def test_lossy_utf8_decoding_matches_python(spark, values):
    decoded_df = make_single_column_df(spark, values, "binary").select(
        decode_utf8_lossy(TEXT_COLUMN)
    )
    assert to_tuples(decoded_df) == [
        (value.decode(errors="replace"),) for value in values
    ]


@given(values=st.lists(malformed_utf8, min_size=100))
def test_malformed_bytes_are_valid_inside_strings_only(spark, values):
    payloads = [
        template % value for value in values for template in (b'{"a":"%b"}', b"[1]%b")
    ]
    validity_df = strict_json.with_json_validity(
        make_single_column_df(spark, payloads, "binary"), TEXT_COLUMN
    )
    assert to_tuples(validity_df) == [
        (raw, plain_json.parse_json(raw) is not plain_json.INVALID) for raw in payloads
    ]


def test_keys_match_literally_and_duplicates_use_last_value(spark):
    keys = ["a", "A", "a.b", "", 'it\'s `"?"`', "absent"]
    text = '{"a": 1, "A": 2, "a.b": 3, "": 4, "it\'s `\\"?\\"`": null, "\\u0061": {"b": 5}}'
    parsed_df = with_json_members(
        make_single_column_df(spark, [text]), F.col(TEXT_COLUMN), keys
    )
    result_df = parsed_df.select(
        F.array(*(strict_json.variant_to_text(get_member(key)) for key in keys))
    )
    assert to_tuples(result_df) == [(['{"b":5}', "2", "3", "4", "null", None],)]


@pytest.mark.parametrize("exact", [False, True])
def test_variant_to_text_distinguishes_integers_from_floats(spark, exact):
    expected = {
        '" a "': " a ",
        "2": "2",
        "2.0": "2.0",
        "2e0": "2.0",
        "0.10": "0.1",
        "18446744073709551615": "18446744073709551615",
        '{"b": [1, "x"], "a": true}': '{"a":true,"b":[1,"x"]}',
    }
    result_df = parse_as_object_members(spark, expected, exact).select(
        strict_json.variant_to_text(get_member("v"), exact=exact)
    )
    assert to_tuples(result_df) == [(text,) for text in expected.values()]


def test_literal_field_match_has_no_false_positives(spark):
    expected = {
        '{"k": "x"}': True,
        '{"k": "xy"}': False,
        '{"k": "y", "in": {"k": "x"}}': False,
        '{"k": "x", "\\u006b": "y"}': False,
        '{"other": "x"}': False,
    }
    is_match = strict_json.is_literal_field_match(F.col(TEXT_COLUMN), "k", F.lit("x"))
    result_df = make_single_column_df(spark, expected).select(TEXT_COLUMN, is_match)
    assert dict(to_tuples(result_df)) == expected


@pytest.mark.parametrize(
    ("declared", "fitting", "misfitting"),
    [
        ("boolean", {"true": True, "null": None}, ["1", '"true"']),
        ("int8", {"-128": -128, "127": 127}, ["128", "1.0", "1e0", '"1"', "true"]),
        ("u_int16", {"0": 0, "65535": 65535}, ["-1", "65536"]),
        ("int64", {str(2**63 - 1): 2**63 - 1}, [str(2**63)]),
        (
            "u_int64",
            {str(2**64 - 1): 2**64 - 1},
            [str(2**64), "-1", "1e19", "10000000000000000000.0"],
        ),
        ("float32", {"0.5": 0.5, "3": 3.0}, ["3.5e38", '"NaN"']),
        (
            "decimal128(4,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["99.995", '"1"'],
        ),
        (
            "decimal128(18,2)",
            {
                "1.23456789012345678e15": Decimal("1234567890123456.78"),
                "9999999999999999.99e0": Decimal("9999999999999999.99"),
                "-5E-3": Decimal("-0.01"),
                "1e-999999999": Decimal(0),
                "0." + "3" * 1200: Decimal("0.33"),
            },
            ["1e16", "1e999999999", '"1e3"'],
        ),
        ("decimal128(10,3)", {"0.0004" + "9" * 40: Decimal(0)}, ["9" * 40]),
        (
            "struct<a:list<decimal128(3,1)>,b:float32,c:utf8>",
            {
                '{"c":"\\" 1e1,","a":[1e1,25e-2],"b":5e-1}': {
                    "a": [10, Decimal("0.3")],
                    "b": 0.5,
                    "c": '" 1e1,',
                }
            },
            ['{"c":1e1}', '{"b":1e39}'],
        ),
        ("binary", {'"é"': "é".encode()}, ["7", "[]"]),
        (
            "date32",
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2025-02-29"', '"2025-3-5"', "20000"],
        ),
        ("date64", {"-1": date(1969, 12, 31)}, [str(2**62)]),
        ("time32_millisecond", {"86399999": 86_399_999}, ["86400000", "-1"]),
        ("timestamp_second", {"86400": datetime(1970, 1, 2, tzinfo=UTC)}, [str(2**62)]),
        (
            "timestamp_nanosecond",
            {"-1": datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)},
            ["1.5"],
        ),
        (
            "list<list<int8>>",
            {"[[1, null], []]": [[1, None], []]},
            ["[[300]]", "[1]", "{}"],
        ),
        (
            "map<int32,int8>",
            {'{"7": 1}': [(7, 1)]},
            ['{"x": 1}', '{"7": true}', '{"0": 1, "-0": 1}'],
        ),
        (
            "struct<a:list<struct<b:utf8>>>",
            {'{"a":[{}],"z":1}': {"a": [{"b": None}]}},
            ['{"a":[{"b":1}]}'],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_converts_valid_values_and_flags_schema_violations(
    spark, declared, fitting, misfitting
):
    data_type = parse_type(declared)
    parsed_df = parse_as_object_members(
        spark, [*fitting, *misfitting], needs_exact_numbers(data_type)
    )
    converted_df = parsed_df.withColumn("value", convert(get_member("v"), data_type))
    has_violation = has_schema_violation(
        get_member("v"), F.col("value"), data_type
    ).eqNullSafe(True)
    rows = to_tuples(converted_df.select("value", has_violation))
    assert rows[: len(fitting)] == [(value, False) for value in fitting.values()]
    assert [flagged for _, flagged in rows[len(fitting) :]] == [True] * len(misfitting)


def test_flags_null_or_missing_required_nested_field(spark):
    data_type = StructOf((Field("id", parse_type("int32"), nullable=False),))
    has_violation = has_schema_violation(
        get_member("v"), convert(get_member("v"), data_type), data_type
    )
    result_df = parse_as_object_members(
        spark, ['{"id": 1}', '{"id": null}', "{}", "null"]
    ).select(has_violation)
    assert to_tuples(result_df) == [(False,), (True,), (True,), (False,)]


def test_parse_address_accepts_only_canonical_format(spark):
    texts = [
        "a/b/3/17",
        "/0/0",
        "t/0/007",
        "t/0/+1",
        "t/0/1 ",
        "0/1",
        "",
        f"t/0/{2**63}",
    ]
    parsed_df = (
        make_single_column_df(spark, texts)
        .select(parse_address(F.col(TEXT_COLUMN)).alias("position"))
        .select("position.*")
    )
    assert (
        to_tuples(parsed_df) == [("a/b", 3, 17), ("", 0, 0)] + [(None, None, None)] * 6
    )


def test_floor_division_is_exact(spark):
    numbers = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]
    quotients_df = make_single_column_df(spark, numbers, "long").select(
        floor_div(F.col(TEXT_COLUMN), 1000)
    )
    assert to_tuples(quotients_df) == [(number // 1000,) for number in numbers]


def test_days_and_periods_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(2025, 3, 5, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    hour_start = period_start(TEXT_COLUMN, timedelta(hours=1))
    result_df = make_single_column_df(spark, timestamps, "timestamp").select(
        utc_day(TEXT_COLUMN), hour_start
    )
    assert to_tuples(result_df) == [
        (ts.date(), ts.replace(minute=0, second=0, microsecond=0)) for ts in timestamps
    ]
