"""Topic traffic metrics: volume, throughput, partition skew and event lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import clamp_non_negative, floor_div, null_to_zero
from landfall.functions.records import (
    PARTITION,
    POSITION_COLUMNS,
    byte_count,
    is_tombstone,
)
from landfall.functions.strict_json import with_json_validity
from landfall.functions.times import utc_day
from landfall.operators.joins import union_by_name
from landfall.operators.ordered import RunningAggregate, with_running_aggregates
from landfall.operators.tally import BitmapAggregator, max_aggregate, messages


def summarize_topic_health(
    streams: DataFrame, topic_partitions: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the broker status and the partition, stream and message counts for each topic in any input."""
    one = F.lit(1)
    has_partition_id = F.col("partition_id").isNotNull()
    active_partitions = BitmapAggregator(
        PARTITION, messages=messages(), newest_ts=max_aggregate("msg_ts")
    )(records)
    combined = union_by_name(
        topic_partitions.select(
            "topic",
            has_partition_id.cast("int").alias("listed_partitions"),
            (has_partition_id & F.col("leader").isNull())
            .cast("int")
            .alias("leaderless"),
        ),
        streams.select("topic", one.alias("configured_streams")),
        active_partitions.select(
            "topic", one.alias("active_partitions"), "messages", "newest_ts"
        ),
    )
    partition_count = F.sum("listed_partitions")
    status = (
        F.when(partition_count > 0, "healthy")
        .when(partition_count == 0, "no_partitions")
        .otherwise("not_found")
    )
    count_columns = (
        "listed_partitions",
        "leaderless",
        "configured_streams",
        "active_partitions",
        "messages",
    )
    return combined.groupBy("topic").agg(
        status.alias("status"),
        *(null_to_zero(F.sum(name)).alias(name) for name in count_columns),
        F.max("newest_ts").alias("newest_ts"),
    )


def compute_daily_peak_rates(
    records: DataFrame, cluster_rate_threshold: int
) -> DataFrame:
    """Return mean and peak rates per topic and UTC day, and whether any second reached the cluster threshold."""
    timestamped = records.filter(F.col("msg_ts").isNotNull()).select(
        *POSITION_COLUMNS,
        F.unix_seconds("msg_ts").alias("second"),
        byte_count().alias("bytes"),
    )
    per_second = (
        timestamped.distinct()
        .groupBy("topic", F.timestamp_seconds("second").alias("second"))
        .agg(F.count("*").alias("rate"), F.sum("bytes").alias("bytes"))
    )
    busy_seconds = F.count_if(F.col("rate") >= cluster_rate_threshold)
    return per_second.groupBy("topic", utc_day("second").alias("msg_day")).agg(
        F.sum("rate").alias("messages"),
        (F.sum("rate") / 86_400).alias("mean_rate"),
        F.max("rate").alias("peak_rate"),
        F.min_by("second", F.struct(-F.col("rate"), "second")).alias("peak_second"),
        F.max("bytes").alias("peak_bytes"),
        busy_seconds.alias("busy_seconds"),
        F.when(busy_seconds > 0, "cluster").otherwise("scheduled").alias("backend"),
    )


def compute_partition_skew(
    records: DataFrame, topic_partitions: DataFrame
) -> DataFrame:
    """Return each partition's load relative to its topic's mean and its most frequent key. Includes idle partitions."""
    message_sizes = records.select(
        *POSITION_COLUMNS, "msg_key", byte_count().alias("bytes")
    ).distinct()
    per_key = message_sizes.groupBy(*PARTITION, "msg_key").agg(
        F.count("*").alias("held"), F.sum("bytes").alias("bytes")
    )
    message_count = F.col("held")
    has_key = F.col("msg_key").isNotNull()
    per_partition = (
        union_by_name(per_key, topic_partitions.select(*PARTITION).dropna())
        .groupBy(*PARTITION)
        .agg(
            null_to_zero(F.sum(message_count)).alias("messages"),
            null_to_zero(F.sum(F.when(~has_key, message_count))).alias("keyless"),
            null_to_zero(F.sum("bytes")).alias("payload_bytes"),
            F.min_by(
                "msg_key", F.when(has_key, F.struct(-message_count, "msg_key"))
            ).alias("top_key"),
            null_to_zero(F.max(F.when(has_key, message_count))).alias(
                "top_key_messages"
            ),
        )
    )
    load_ratio = F.try_divide(
        "messages", F.avg("messages").over(Window.partitionBy("topic"))
    )
    return per_partition.select(
        *PARTITION,
        "messages",
        "keyless",
        "payload_bytes",
        load_ratio.alias("load_ratio"),
        "top_key",
        "top_key_messages",
    )


def compute_event_lateness(records: DataFrame) -> DataFrame:
    """Summarize lateness per topic and UTC day, relative to each partition's running maximum event time."""
    event_times = (
        records.filter(F.col("msg_ts").isNotNull())
        .groupBy(*POSITION_COLUMNS)
        .agg(F.max("msg_ts").alias("msg_ts"))
    )
    with_max_ts = with_running_aggregates(
        event_times,
        PARTITION,
        F.col("msg_offset"),
        front=RunningAggregate(F.max, F.col("msg_ts")),
    )
    lateness_ms = floor_div(F.unix_micros("front") - F.unix_micros("msg_ts"), 1000)
    return with_max_ts.groupBy("topic", utc_day("msg_ts").alias("msg_day")).agg(
        F.count("*").alias("messages"),
        F.count_if(lateness_ms > 60_000).alias("over_minute"),
        F.count_if(lateness_ms > 3_600_000).alias("over_hour"),
        F.count_if(utc_day("front") > utc_day("msg_ts")).alias("after_day_end"),
        F.max(lateness_ms).alias("max_lateness_ms"),
    )


def compute_ingest_counters(records: DataFrame, batch_size: int) -> DataFrame:
    """Compute the counters for ingesting each topic as JSON in per-partition batches of ``batch_size`` rows.

    Offsets are committed for every batch, but only batches with a valid payload are written.
    """
    validated = with_json_validity(records)
    per_message = validated.groupBy(*POSITION_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.bool_or("is_json").alias("is_json"),
        F.count_if(~is_tombstone()).alias("payloads"),
        F.sum(byte_count()).alias("bytes"),
    )
    copies = F.col("copies")
    is_valid = F.col("is_json")
    cumulative = with_running_aggregates(
        per_message,
        PARTITION,
        F.col("msg_offset"),
        through=RunningAggregate(F.sum, copies),
    )
    first_batch = floor_div(F.col("through") - copies, batch_size)
    last_batch = floor_div(F.col("through") - 1, batch_size)
    # Duplicates of a message can span batches. Batches strictly between its first and last contain only that message.
    boundary_batches = cumulative.select(
        "*",
        F.posexplode(F.array_distinct(F.array(first_batch, last_batch))).alias(
            "end", "batch"
        ),
    )
    first_batch_flag = (F.col("end") == 0).cast("int")
    per_batch = boundary_batches.groupBy(*PARTITION, "batch").agg(
        F.sum(first_batch_flag * copies).alias("rows"),
        F.sum(first_batch_flag * F.col("payloads")).alias("payloads"),
        F.sum(first_batch_flag * F.col("bytes")).alias("bytes"),
        F.sum(first_batch_flag * is_valid.cast("int") * copies).alias("valid"),
        F.sum(
            first_batch_flag
            * is_valid.cast("int")
            * clamp_non_negative(last_batch - first_batch - 1)
        ).alias("inner_writes"),
        F.max(is_valid.cast("int")).alias("writes"),
    )
    per_partition = per_batch.groupBy(*PARTITION).agg(
        *(F.sum(name).alias(name) for name in ("rows", "payloads", "bytes", "valid")),
        F.sum(F.col("writes") + F.col("inner_writes")).alias("writes"),
        (F.max("batch") + 1).alias("batches"),
    )
    return per_partition.groupBy("topic").agg(
        F.sum("rows").alias("total_messages"),
        F.sum("valid").alias("successful_messages"),
        (F.sum("payloads") - F.sum("valid")).alias("failed_messages"),
        F.sum("bytes").alias("bytes_processed"),
        (F.sum("rows") / F.sum("batches")).alias("avg_batch_size"),
        F.sum("writes").alias("delta_writes"),
        F.sum("batches").alias("kafka_commits"),
        F.sum("batches").alias("batches_processed"),
    )
