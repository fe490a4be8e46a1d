"""Verify exactly-once delivery from source to sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.records import (
    PARTITION,
    POSITION_COLUMNS,
    byte_count,
    checksums,
    digest,
    is_tombstone,
    decode_utf8_lossy,
)
from landfall.operators.dead_letters import origin
from landfall.operators.joins import join_lookup, union_by_name
from landfall.operators.ordered import RunningAggregate, with_running_aggregates

SINK_POSITION_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset"]


def with_source_column_names(sink: DataFrame) -> DataFrame:
    """Rename the sink's position columns to match the source."""
    return sink.withColumnsRenamed(dict(zip(SINK_POSITION_COLUMNS, POSITION_COLUMNS)))


def find_duplicates_and_gaps(sink: DataFrame) -> DataFrame:
    """Find duplicate offsets and missing offset ranges in a sink table.

    Compacted and transactional topics have legitimate gaps, so a gap does not necessarily mean data loss.
    """
    *partition_columns, offset_column = SINK_POSITION_COLUMNS
    offset = F.col(offset_column)
    previous_offset = F.col("before")
    counts = sink.groupBy(*SINK_POSITION_COLUMNS).count()
    with_previous = with_running_aggregates(
        counts,
        partition_columns,
        offset,
        before=RunningAggregate(F.max, offset, inclusive=False),
    )
    field_names = ("first_offset", "last_offset", "finding", "affected")
    findings = (
        F.struct(*(value.alias(name) for value, name in zip(values, field_names)))
        for values in (
            (offset, offset, F.lit("duplicate"), F.col("count") - 1),
            (
                previous_offset + 1,
                offset - 1,
                F.lit("gap"),
                offset - previous_offset - 1,
            ),
        )
    )
    return with_previous.select(
        *partition_columns, F.inline(F.array(*findings))
    ).filter("affected > 0")


def reconcile_delivery(
    records: DataFrame, sink: DataFrame, dead_letters: DataFrame | None = None
) -> DataFrame:
    """Return one row per position in the source or sink, with its ``copies`` and a ``verdict``.

    ``verdict`` is the first matching status of ``not_in_source``, ``altered``, ``duplicated``, ``ok``,
    ``tombstone``, ``pending`` (no later offset has reached the sink), ``dead_lettered`` (referenced
    by one of ``dead_letters``) and ``missing``. Payloads are shuffled only as checksums, and only once.
    """
    sink = with_source_column_names(sink)
    decoded = records.withColumn("payload", decode_utf8_lossy("payload"))
    dead_letters = records.limit(0) if dead_letters is None else dead_letters
    dead_letter_origins = (
        dead_letters.select(origin().alias("origin")).dropna().select("origin.*")
    )
    checksum_columns = dict(zip(("first_sum", "second_sum"), checksums("payload")))
    combined = union_by_name(
        decoded.withColumns(checksum_columns).select(
            *POSITION_COLUMNS, *checksum_columns, F.lit(True).alias("sent")
        ),
        sink.withColumns(checksum_columns).select(
            *POSITION_COLUMNS, *checksum_columns, F.lit(1).alias("copies")
        ),
        dead_letter_origins.withColumn("parked", F.lit(True)),
    )
    in_source, copies = F.col("sent"), F.col("copies")
    positions = combined.groupBy(*POSITION_COLUMNS).agg(
        (F.count(in_source) > 0).alias("sent"),
        F.count(copies).alias("copies"),
        F.bool_or(in_source & F.col("first_sum").isNull()).alias("tombstone"),
        F.greatest(*(F.min(name) != F.max(name) for name in checksum_columns)).alias(
            "texts_differ"
        ),
        F.bool_or("parked").alias("parked"),
    )
    max_offsets = sink.groupBy(*PARTITION).agg(F.max("msg_offset").alias("head"))
    status = (
        F.when(~in_source, "not_in_source")
        .when(F.col("texts_differ") | (F.col("tombstone") & (copies > 0)), "altered")
        .when(copies > 1, "duplicated")
        .when(copies == 1, "ok")
        .when(F.col("tombstone"), "tombstone")
        .when(F.col("head").isNull() | (F.col("head") < F.col("msg_offset")), "pending")
        .when(F.col("parked"), "dead_lettered")
        .otherwise("missing")
    )
    known_positions = join_lookup(
        positions.filter(in_source | (copies > 0)), max_offsets, PARTITION, "left"
    )
    return known_positions.select(*POSITION_COLUMNS, "copies", status.alias("verdict"))


def find_producer_duplicates(records: DataFrame) -> DataFrame:
    """Find groups of messages with the same topic, key and payload at different positions."""
    fingerprints = records.filter(~is_tombstone()).select(
        *POSITION_COLUMNS,
        "msg_ts",
        "msg_key",
        digest("payload").alias("content"),
        byte_count().alias("bytes"),
    )
    groups = (
        fingerprints.distinct()
        .groupBy("content", "bytes", "topic", "msg_key")
        .agg(
            F.min(F.struct("partition_id", "msg_offset")).alias("first"),
            F.count("*").alias("copies"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
    )
    return groups.filter("copies > 1").select(
        "topic",
        F.col("first.partition_id").alias("first_partition"),
        F.col("first.msg_offset").alias("first_offset"),
        "copies",
        (F.col("bytes") * (F.col("copies") - 1)).alias("wasted_bytes"),
        "first_ts",
        "last_ts",
    )
