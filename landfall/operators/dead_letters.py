"""Create and trace dead-letter messages, whose ``origin`` header references their source message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.records import (
    PARTITION,
    POSITION_COLUMNS,
    format_position,
    header_value,
    parse_address,
)
from landfall.operators.chains import resolve_chains
from landfall.operators.tally import (
    BitmapAggregator,
    bitmap_bit,
    messages,
    bitmap_word_index,
)
from landfall.workspace import materialize

ORIGIN_HEADER = "origin"
REASON_HEADER = "reject-reason"


def origin_text() -> Column:
    """Return a dead letter's unparsed ``origin`` header as a string."""
    return header_value(ORIGIN_HEADER).cast("string")


def origin() -> Column:
    """Parse the ``origin`` header into a position, or null if it is missing or malformed."""
    return F.transform(F.array(F.try_validate_utf8(origin_text())), parse_address)[0]


def to_dead_letters(rejected: DataFrame) -> DataFrame:
    """Convert rejected records to dead-letter messages with origin and reject reason headers."""
    header_values = {
        ORIGIN_HEADER: format_position(*POSITION_COLUMNS),
        REASON_HEADER: F.col("reason"),
    }
    new_headers = F.array(
        *(
            F.struct(
                F.lit(key).alias("hdr_key"), value.cast("binary").alias("hdr_value")
            )
            for key, value in header_values.items()
        )
    )
    headers = F.concat(F.coalesce("headers", F.array()), new_headers).alias("headers")
    return rejected.select("msg_key", "payload", headers)


def trace_origins(records: DataFrame, dead_letter_topic: str) -> DataFrame:
    """Trace each message in ``dead_letter_topic`` through other dead letters to the original message.

    ``outcome`` is ``traced``, with the root's position and the number of ``hops``, or else
    ``no_origin``, ``dangling`` or ``loop``.
    """
    dead_letters = records.filter(F.col("topic") == dead_letter_topic).select(
        F.struct("partition_id", "msg_offset").alias("node"),
        origin_text().isNotNull().alias("points"),
        origin().alias("target"),
    )
    # Materialize so that adaptive query execution can handle join skew when many dead letters share a target.
    offset_bitmaps = materialize(
        BitmapAggregator(PARTITION, bits=messages()).words(records)
    )
    target = F.col("target")
    join_conditions = [offset_bitmaps[name] == target[name] for name in PARTITION]
    join_conditions.append(offset_bitmaps.word == bitmap_word_index(target.msg_offset))
    target_exists = (
        F.col("bits").bitwiseAND(bitmap_bit(target.msg_offset)) != 0
    ).eqNullSafe(True)
    has_successor = target_exists & (target.topic == dead_letter_topic)
    outcome = (
        F.when(target_exists, "traced")
        .when(F.col("points"), "dangling")
        .otherwise("no_origin")
    )
    terminal_value = F.struct(
        outcome.alias("outcome"), F.when(target_exists, target).alias("root")
    )
    links = (
        dead_letters.distinct()
        .join(offset_bitmaps, join_conditions, "left")
        .select(
            "node",
            F.when(has_successor, target.dropFields("topic")).alias("successor"),
            F.when(~has_successor, terminal_value).alias("ending"),
        )
    )
    root = F.col("ending.root")
    return resolve_chains(links).select(
        "node.*",
        F.coalesce("ending.outcome", F.lit("loop")).alias("outcome"),
        root.topic.alias("root_topic"),
        root.partition_id.alias("root_partition"),
        root.msg_offset.alias("root_offset"),
        F.when(root.isNotNull(), F.col("hops") + 1).cast("int").alias("hops"),
    )
