"""Streaming monitors that can be queried after every micro-batch.

Each is a single streaming aggregation whose result does not depend on arrival order, batch boundaries
or redeliveries. None uses a watermark, so late rows are never dropped. Messages are counted with
bitmaps (see ``BitmapAggregator``), which keeps the state far smaller than the stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import clamp_non_negative, floor_div, null_to_zero
from landfall.functions.records import (
    PARTITION,
    POSITION_COLUMNS,
    byte_count,
    header_value,
    is_tombstone,
    decode_utf8_lossy,
)
from landfall.functions.strict_json import with_json_validity
from landfall.functions.times import to_micros, period_start
from landfall.operators.joins import join_lookup, union_by_name
from landfall.operators.ranges import find_contiguous_ranges
from landfall.operators.table_logs import get_stream_progress
from landfall.operators.tally import (
    BitmapAggregator,
    max_aggregate,
    least,
    messages,
    total,
)
from landfall.streaming.state import REVISION_COLUMN, StateTable


@dataclass(frozen=True)
class Monitor:
    """A persisted streaming aggregate and the ``view`` that turns its state into a report."""

    state: StateTable
    view: Callable[[DataFrame], DataFrame]

    def report(self) -> DataFrame:
        """Return the metrics as of the last batch. Safe to call while the stream is running."""
        return self.view(self.state.read().drop(REVISION_COLUMN))

    def catch_up(self) -> DataFrame:
        """Process all available data, then return the report."""
        self.state.start().awaitTermination()
        return self.report()


def offset_progress(records: DataFrame, path: str) -> Monitor:
    """Track each partition's offset to commit, with its last message's timestamp and tombstone flag."""
    offset = F.col("msg_offset")
    progress_df = records.groupBy(*PARTITION).agg(
        F.min(offset).alias("first_offset"),
        (F.max(offset) + 1).alias("next_offset"),
        F.max_by("msg_ts", offset).alias("last_ts"),
        F.max_by(is_tombstone(), offset).alias("ends_in_tombstone"),
    )
    return Monitor(StateTable(progress_df, PARTITION, path), lambda state_df: state_df)


def received_ranges(records: DataFrame, path: str) -> Monitor:
    """Track the contiguous offset ranges received per partition and the gaps between them."""
    aggregator = BitmapAggregator(PARTITION, received=messages())
    return _build_bitmap_monitor(
        aggregator,
        records,
        path,
        lambda bitmaps_df: find_contiguous_ranges(bitmaps_df, "received"),
    )


def throughput(records: DataFrame, path: str, window: timedelta) -> Monitor:
    """Count deliveries, messages, tombstones and bytes per topic in tumbling event-time windows."""
    aggregator = BitmapAggregator(
        ["topic", "window_start"],
        deliveries=total(F.lit(1)),
        messages=messages(),
        tombstones=messages(is_tombstone()),
        delivered_bytes=total(byte_count()),
    )
    windowed_df = records.dropna(subset="msg_ts").withColumn(
        "window_start", period_start("msg_ts", window)
    )
    return _build_bitmap_monitor(aggregator, windowed_df, path, aggregator.fold)


def reject_alerts(
    records: DataFrame,
    path: str,
    window: timedelta,
    slide: timedelta,
    min_messages: int,
    max_share: float,
) -> Monitor:
    """Report sliding windows in which more than ``max_share`` of a topic's payloads are invalid JSON.

    State is kept per ``slide``, which must divide ``window``, so each message is stored only once.
    """
    validated_df = with_json_validity(records.dropna(subset=["payload", "msg_ts"]))
    aggregator = BitmapAggregator(
        ["topic", "pane"], seen=messages(), invalid=messages(~F.col("is_json"))
    )
    sliding_window = F.window(
        "pane", f"{to_micros(window)} microseconds", f"{to_micros(slide)} microseconds"
    )

    def find_alerts(bitmaps_df: DataFrame) -> DataFrame:
        windows_df = (
            aggregator.fold(bitmaps_df)
            .groupBy("topic", sliding_window.start.alias("window_start"))
            .agg(
                F.sum("seen").alias("messages"),
                F.sum("invalid").alias("invalid_messages"),
                (F.sum("invalid") / F.sum("seen")).alias("invalid_share"),
            )
        )
        return windows_df.filter(
            (F.col("messages") >= min_messages) & (F.col("invalid_share") > max_share)
        )

    return _build_bitmap_monitor(
        aggregator,
        validated_df.withColumn("pane", period_start("msg_ts", slide)),
        path,
        find_alerts,
    )


def producer_faults(records: DataFrame, path: str) -> Monitor:
    """Count messages, tombstones and invalid payloads per topic and ``producer`` header."""
    is_invalid = ~is_tombstone() & ~F.col("is_json")
    invalid_ts = F.when(is_invalid, F.col("msg_ts"))
    aggregator = BitmapAggregator(
        ["topic", "producer"],
        messages=messages(),
        tombstones=messages(is_tombstone()),
        invalid_messages=messages(is_invalid),
        first_invalid=least(invalid_ts),
        last_invalid=max_aggregate(invalid_ts),
    )
    validated_df = with_json_validity(records)
    with_producer_df = validated_df.withColumn(
        "producer", decode_utf8_lossy(header_value("producer"))
    )
    return _build_bitmap_monitor(aggregator, with_producer_df, path, aggregator.fold)


def incidents(errors: DataFrame, path: str, gap: timedelta) -> Monitor:
    """Sessionize each stream's errors into incidents, with at most ``gap`` between consecutive errors.

    Errors in the same period of length ``gap`` always share an incident, so only the periods are
    sorted. The window functions see only a few rows per outage, regardless of its error count.
    """
    aggregator = BitmapAggregator(
        ["stream_id", "period", "run_id", "error_kind"],
        ["error_id"],
        errors=messages(),
        first=least("occurred_at"),
        last=max_aggregate("occurred_at"),
    )
    incident_key = ["stream_id", "started_at"]

    def sessionize(bitmaps_df: DataFrame) -> DataFrame:
        periods_df = bitmaps_df.groupBy("stream_id", "period").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        period_window = Window.partitionBy("stream_id").orderBy("period")
        idle_micros = F.unix_micros("first") - F.unix_micros(
            F.lag("last").over(period_window)
        )
        is_new_incident = idle_micros.isNull() | (idle_micros > to_micros(gap))
        flagged_df = periods_df.withColumn(
            "opens", F.when(is_new_incident, F.col("first"))
        )
        starts_df = flagged_df.select(
            "stream_id",
            "period",
            F.max("opens").over(period_window).alias("started_at"),
        )
        error_counts_df = join_lookup(
            aggregator.fold(bitmaps_df), starts_df, ["stream_id", "period"]
        )
        kind_counts_df = error_counts_df.groupBy(*incident_key, "error_kind").agg(
            F.sum("errors").alias("errors"), F.max("last").alias("last")
        )
        kind_sort_key = F.when(
            F.col("error_kind").isNotNull(), F.struct(-F.col("errors"), "error_kind")
        )
        return (
            union_by_name(
                kind_counts_df,
                error_counts_df.select(*incident_key, "run_id").distinct(),
            )
            .groupBy(*incident_key)
            .agg(
                F.max("last").alias("ended_at"),
                F.sum("errors").alias("errors"),
                F.count("run_id").alias("runs"),
                F.min_by("error_kind", kind_sort_key).alias("main_kind"),
            )
        )

    return _build_bitmap_monitor(
        aggregator,
        errors.withColumn("period", period_start("occurred_at", gap)),
        path,
        sessionize,
    )


def monitor_table_freshness(
    records: DataFrame, txns_df: DataFrame, streams_df: DataFrame, path: str
) -> Monitor:
    """Track each table's lag behind its topic, from a record stream and a transaction log stream.

    The two streams are unioned rather than joined, so the state is one row per partition and one per
    application ID. They are joined only in the report, using the mapping in ``streams_df``.
    """
    state_key = [*PARTITION, "sink_table", "app_id"]
    join_key = ["stream_id", "partition_id"]
    latest_offsets_df = (
        union_by_name(records.select(*POSITION_COLUMNS, "msg_ts"), txns_df)
        .groupBy(*state_key)
        .agg(
            F.max("msg_offset").alias("head_offset"),
            F.max("msg_ts").alias("newest_ts"),
            F.max_by("txn_version", "table_version").alias("stored_offset"),
            F.max_by("committed_at", "table_version").alias("stored_at"),
        )
    )

    def compute_lag(state_df: DataFrame) -> DataFrame:
        head_offsets_df = state_df.join(
            streams_df.select("stream_id", "topic"), "topic"
        )
        committed_df = get_stream_progress(
            state_df.drop(*PARTITION), streams_df
        ).select(*join_key, "stored_offset", "stored_at")
        lag_micros = F.unix_micros("newest_ts") - F.unix_micros("stored_at")
        return (
            head_offsets_df.select(*join_key, "head_offset", "newest_ts")
            .join(committed_df, join_key, "left")
            .select(
                "*",
                clamp_non_negative(F.col("head_offset") - F.col("stored_offset")).alias(
                    "behind_offsets"
                ),
                clamp_non_negative(floor_div(lag_micros, 10**6)).alias(
                    "behind_seconds"
                ),
            )
        )

    return Monitor(StateTable(latest_offsets_df, state_key, path), compute_lag)


def track_running_totals(records: DataFrame, path: str) -> StateTable:
    """Persist running totals of rows and payload bytes after every batch. See ``batch_progress``."""
    totals_df = records.agg(
        F.count("*").alias("running_messages"),
        null_to_zero(F.sum(byte_count())).alias("running_bytes"),
    )
    return StateTable(totals_df, [REVISION_COLUMN], path)


def batch_progress(totals: StateTable) -> DataFrame:
    """Return the counters of each non-empty batch. The unpartitioned windows see only one row per batch."""
    revision_window = Window.orderBy(REVISION_COLUMN)
    unbounded_window = revision_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def diff_from_previous(column_name: str) -> Column:
        return F.col(column_name) - F.lag(column_name, default=0).over(revision_window)

    batches_df = totals.read().withColumns(
        {
            "messages": diff_from_previous("running_messages"),
            "bytes_processed": diff_from_previous("running_bytes"),
        }
    )
    return batches_df.filter("messages > 0").select(
        F.row_number().over(revision_window).cast("long").alias("batch_no"),
        "messages",
        "bytes_processed",
        "running_messages",
        "running_bytes",
        F.max("running_messages").over(unbounded_window).alias("final_messages"),
        F.max("running_bytes").over(unbounded_window).alias("final_bytes"),
    )


def _build_bitmap_monitor(
    aggregator: BitmapAggregator,
    df: DataFrame,
    path: str,
    view: Callable[[DataFrame], DataFrame],
) -> Monitor:
    return Monitor(StateTable(aggregator.words(df), aggregator.word_key, path), view)
