"""Single-pass estimates from mergeable sketches, with a shuffle size independent of the row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.records import byte_count, is_tombstone
from landfall.functions.strict_json import to_lossy_text
from landfall.functions.times import utc_day
from landfall.operators.joins import join_lookup
from landfall.operators.payloads import explode_json_fields
from landfall.workspace import materialize

# A theta sketch of 2**14 entries is exact up to that many values and has a standard error of 0.8
# percent above that. Unlike HyperLogLog, its estimate does not depend on row order.
THETA_LOG_ENTRIES = 14
# The relative rank error of approximate percentiles is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# With this many counters, the error in a key's count is less than 0.1 percent of all rows.
TRACKED_KEYS = 4096


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Count keyed rows and estimate daily and cumulative distinct keys per topic and UTC day."""
    daily_sketches = (
        records.dropna(subset=["msg_key", "msg_ts"])
        .groupBy("topic", utc_day("msg_ts").alias("msg_day"))
        .agg(
            F.count("*").alias("keyed_rows"),
            _distinct_sketch(F.col("msg_key")).alias("keys"),
        )
    )
    cumulative_window = Window.partitionBy("topic").orderBy("msg_day")
    cumulative_sketch = F.theta_union_agg("keys", THETA_LOG_ENTRIES).over(
        cumulative_window
    )
    return daily_sketches.select(
        "topic",
        "msg_day",
        "keyed_rows",
        F.theta_sketch_estimate("keys").alias("day_keys"),
        F.theta_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def estimate_payload_sizes(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the payload count, approximate size percentiles and exact maximum size per topic."""
    sizes = F.percentile_approx(
        byte_count(), [p / 100 for p in percentiles], RANK_ACCURACY
    )
    return (
        records.filter(~is_tombstone())
        .groupBy("topic")
        .agg(
            F.count("*").alias("payloads"),
            *(sizes[index].alias(f"p{p}_bytes") for index, p in enumerate(percentiles)),
            F.max(byte_count()).alias("max_bytes"),
        )
    )


def estimate_hot_keys(records: DataFrame, min_fraction: float) -> DataFrame:
    """Return the keys estimated to account for at least ``min_fraction`` of their topic's keyed rows."""
    k = F.lit(int(1 / min_fraction) + 1)
    top_keys = F.call_function("approx_top_k", F.hex("msg_key"), k, F.lit(TRACKED_KEYS))
    topic_stats = (
        records.dropna(subset="msg_key")
        .groupBy("topic")
        .agg(F.count("*").alias("keyed_rows"), top_keys.alias("frequent"))
    )
    key_counts = topic_stats.select(
        "topic", F.inline("frequent").alias("key", "estimated_rows"), "keyed_rows"
    )
    hot_keys = key_counts.filter(
        F.col("estimated_rows") >= F.col("keyed_rows") * min_fraction
    )
    return hot_keys.select(
        "topic", F.unhex("key").alias("msg_key"), "estimated_rows", "keyed_rows"
    )


def profile_partition_candidates(records: DataFrame) -> DataFrame:
    """Count each topic's objects with and without each top-level key, and estimate its partition count."""
    cardinality = F.theta_sketch_estimate(
        _distinct_sketch(to_lossy_text(F.col("value")))
    )
    field_stats = materialize(
        explode_json_fields(records)
        .groupBy("topic", "field_name")
        .agg(F.count("*").alias("present_rows"), cardinality.alias("estimated_folders"))
    )
    is_total = F.col("field_name").isNull()
    topic_totals = field_stats.filter(is_total).select(
        "topic", F.col("present_rows").alias("objects")
    )
    return join_lookup(field_stats.filter(~is_total), topic_totals, ["topic"]).select(
        "topic",
        "field_name",
        "present_rows",
        (F.col("objects") - F.col("present_rows")).alias("lacking_rows"),
        "estimated_folders",
    )


def _distinct_sketch(value: Column) -> Column:
    """Build a theta sketch. Values are hashed first because the sketch would ignore empty ones."""
    return F.theta_sketch_agg(F.xxhash64(value), THETA_LOG_ENTRIES)
