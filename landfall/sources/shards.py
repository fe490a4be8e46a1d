"""Sharded sources, whose decimal sequence numbers are too large for any integer type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_shard_records(shard_records: DataFrame) -> DataFrame:
    """Map shard records to the broker record schema, keeping shard ID and sequence number as strings."""
    return shard_records.select(
        F.col("shard_stream").alias("topic"),
        F.col("shard_id").alias("partition_id"),
        F.col("sequence_number").alias("msg_offset"),
        F.col("partition_key").cast("binary").alias("msg_key"),
        "payload",
        F.col("arrived_at").alias("msg_ts"),
        F.lit(1).alias("ts_type"),
        F.lit(None)
        .cast("array<struct<hdr_key: string, hdr_value: binary>>")
        .alias("headers"),
    )
