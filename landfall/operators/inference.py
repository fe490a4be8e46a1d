"""Infer a table schema from a topic's payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import null_to_zero
from landfall.operators.joins import join_lookup, union_by_name
from landfall.operators.payloads import explode_json_fields
from landfall.operators.tally import BitmapAggregator, messages
from landfall.workspace import materialize

# Numeric types, narrowest first. Widening requires a relative gain of MIN_WIDENING_GAIN in compatible values.
NUMBER_TYPES = ("int64", "decimal128(38,0)", "float64")
MIN_WIDENING_GAIN = 0.01

_TYPE_END_PATTERN = r"(?=[,>]|\z)"
# Patterns for the Spark types that map to each of NUMBER_TYPES, then replacements for the remaining type syntax.
_INFERRED_NUMBER_PATTERNS = (
    r"BIGINT",
    r"DECIMAL\((?:19|[23]\d),0\)",
    r"(?:DECIMAL\(\d+,\d+\)|DOUBLE)",
)
_TYPE_NAME_REPLACEMENTS = {
    "OBJECT<": "struct<",
    "ARRAY<": "list<",
    f"STRING{_TYPE_END_PATTERN}": "utf8",
    f"BOOLEAN{_TYPE_END_PATTERN}": "boolean",
    " ": "",
}
# Nulls, empty or mixed-type containers and keys that need quoting cannot be declared in a schema.
_UNSUPPORTED_TYPE_PATTERN = rf"(?:VOID|VARIANT){_TYPE_END_PATTERN}|<>|`"

_FIELD_KEY = ["topic", "field_name"]


def propose_schema(records: DataFrame) -> DataFrame:
    """Infer the narrowest ``data_type`` compatible with most values, per topic and top-level key.

    ``filled_messages`` counts messages with a non-null value for the key, and ``suited_messages``
    those whose value is compatible with the type. ``is_nullable`` is true if the key is missing or
    null in any object. The type is null if it cannot be inferred from any value.
    Payloads are aggregated into counts per observed type; all later steps use only those counts.
    """
    values = explode_json_fields(records).withColumn(
        "found", F.schema_of_variant("value")
    )
    counts = materialize(
        BitmapAggregator([*_FIELD_KEY, "found"], held=messages())(values)
    )
    observed_type = F.col("found")
    message_count = F.col("held")
    data_type = F.col("data_type")
    field_counts = counts.dropna(subset="field_name")
    candidates = field_counts.withColumn(
        "data_type", F.explode(_compatible_types(observed_type))
    )
    compatible_counts = candidates.groupBy(*_FIELD_KEY, data_type).agg(
        F.sum(message_count).alias("suited")
    )
    score = F.col("suited") * F.pow(
        F.lit(1 - MIN_WIDENING_GAIN), _widening_rank(data_type)
    )
    fields = (
        union_by_name(field_counts, compatible_counts)
        .groupBy(*_FIELD_KEY)
        .agg(
            F.min_by(
                data_type, F.when(data_type.isNotNull(), F.struct(-score, data_type))
            ).alias("data_type"),
            null_to_zero(F.sum(F.when(observed_type != "VOID", message_count))).alias(
                "filled_messages"
            ),
            null_to_zero(F.max_by("suited", score)).alias("suited_messages"),
        )
    )
    object_counts = counts.filter(F.col("field_name").isNull()).select(
        "topic", message_count.alias("objects")
    )
    is_nullable = (F.col("filled_messages") < F.col("objects")).alias("is_nullable")
    return join_lookup(fields, object_counts, ["topic"]).select(
        *_FIELD_KEY, "data_type", is_nullable, "filled_messages", "suited_messages"
    )


def _compatible_types(observed_type: Column) -> Column:
    """Return the declarable types that can hold ``observed_type``: its equivalent and numeric widenings."""
    normalized = observed_type
    for pattern, replacement in _TYPE_NAME_REPLACEMENTS.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    types = []
    for min_rank in range(len(NUMBER_TYPES)):
        widened = normalized
        for required_rank, pattern in enumerate(_INFERRED_NUMBER_PATTERNS):
            widened = F.regexp_replace(
                widened,
                pattern + _TYPE_END_PATTERN,
                NUMBER_TYPES[max(required_rank, min_rank)],
            )
        types.append(widened)
    return F.when(
        ~observed_type.rlike(_UNSUPPORTED_TYPE_PATTERN),
        F.array_distinct(F.array(*types)),
    )


def _widening_rank(data_type: Column) -> Column:
    int_type, decimal_type, _ = NUMBER_TYPES
    return (
        F.when(data_type.contains(int_type), 0)
        .when(data_type.contains(decimal_type), 1)
        .otherwise(2)
    )
