"""Profile the nested paths in JSON payloads.

Spark validates each payload, masks its string and number values and counts the resulting shapes.
No built-in function traverses JSON to arbitrary depth, so a UDF does. Most messages share a few
shapes, so the traversal runs once per shape rather than once per message.
"""

from __future__ import annotations

import json
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.records import POSITION_COLUMNS, decode_utf8_lossy
from landfall.functions.strict_json import root_kind, with_json_validity
from landfall.operators.tally import BitmapAggregator, messages

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_JSON_TOKEN_PATTERN = rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")|[-0-9][0-9.eE+-]*+'
# Appended to every match so masked numbers leave a placeholder. Never appears unescaped in valid JSON.
_MARKER = "\x01"

_JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
}


def profile_json_paths(records: DataFrame) -> DataFrame:
    """Count occurrences and messages per topic, ``json_path`` and ``json_kind``.

    Paths are JSON Pointers with ``*`` for every array index. Only object payloads are profiled.
    """
    payload_text = decode_utf8_lossy("payload")
    objects = with_json_validity(records).where(
        F.col("is_json") & (root_kind(payload_text) == "object")
    )
    shape = F.regexp_replace(
        payload_text, _JSON_TOKEN_PATTERN, f"$1$2$3{_MARKER}"
    ).alias("shape")
    shapes = BitmapAggregator(["topic", "shape"], holders=messages())(
        objects.select(*POSITION_COLUMNS, shape)
    )
    count_paths_udf = F.pandas_udf(
        _count_paths_per_shape,
        "array<struct<json_path string, json_kind string, times long>>",
    )
    return (
        shapes.select("topic", "holders", F.inline(count_paths_udf("shape")))
        .groupBy("topic", "json_path", "json_kind")
        .agg(
            F.sum(F.col("times") * F.col("holders")).alias("occurrences"),
            F.sum("holders").alias("messages"),
        )
    )


def _count_paths_per_shape(shapes: pd.Series) -> pd.Series:
    return shapes.map(_count_paths)


def _count_paths(shape: str) -> list[dict]:
    masked_json = (
        shape.replace(f":{_MARKER}", ":")
        .replace(f'"{_MARKER}', '"')
        .replace(_MARKER, "0")
    )
    path_counts = Counter()
    stack = [("", json.loads(masked_json))]
    while stack:
        path, value = stack.pop()
        if path:
            path_counts[path, _JSON_KINDS.get(type(value), "null")] += 1
        if isinstance(value, dict):
            stack += [
                (f"{path}/{_escape_pointer_segment(key)}", item)
                for key, item in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}/*", item) for item in value]
    return [
        {"json_path": p, "json_kind": k, "times": count}
        for (p, k), count in path_counts.items()
    ]


def _escape_pointer_segment(key: str) -> str:
    """Escape a key as a JSON Pointer segment. Unpaired surrogates become ``?``, as in Spark's parser."""
    return key.encode(errors="replace").decode().replace("~", "~0").replace("/", "~1")
