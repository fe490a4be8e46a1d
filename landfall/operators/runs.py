"""Reports on stream runs and their logged errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.config.settings import ProcessingSettings
from landfall.functions import error_policy
from landfall.functions.columns import clamp_non_negative, null_to_zero
from landfall.functions.times import utc_day
from landfall.operators.joins import join_lookup, union_by_name
from landfall.operators.ordered import top_n_per_group

_BATCH_KEY = ["stream_id", "run_id", "batch_no"]


def classify_errors(errors: DataFrame) -> DataFrame:
    """Add ``retryable``, ``skip_message``, ``retry_delay_ms`` and ``handling`` based on ``error_kind``."""
    error_kind = F.col("error_kind")
    return errors.withColumns(
        {
            "retryable": error_policy.is_retryable(error_kind),
            "skip_message": error_policy.should_skip_message(error_kind),
            "retry_delay_ms": error_policy.retry_delay_ms(error_kind),
            "handling": error_policy.handling(error_kind),
        }
    )


def summarize_retry_outcomes(errors: DataFrame, streams: DataFrame) -> DataFrame:
    """Summarize each batch with errors: counts by handling, delay within the retry budget, and outcome."""
    unique_errors = errors.select(
        *_BATCH_KEY, "error_id", "occurred_at", "error_kind"
    ).distinct()
    retry_budget = clamp_non_negative(
        F.coalesce("max_retries", F.lit(ProcessingSettings.max_retries))
    )
    joined = join_lookup(
        unique_errors, streams.select("stream_id", "max_retries"), ["stream_id"], "left"
    )
    classified = classify_errors(joined).withColumn("budget", retry_budget)
    handling = F.col("handling")
    retries = classified.filter(handling == "retry")
    allowed_retries = top_n_per_group(
        retries, _BATCH_KEY, ["occurred_at", "error_id"], F.col("budget"), "attempt"
    )
    retry_delays = allowed_retries.select(
        *_BATCH_KEY, "budget", F.col("retry_delay_ms").alias("wait_ms")
    )
    batch_stats = (
        union_by_name(classified, retry_delays)
        .groupBy(*_BATCH_KEY)
        .agg(
            F.count_if(handling == "skip").alias("skipped_errors"),
            F.count_if(handling == "fail").alias("fatal_errors"),
            F.count_if(handling == "retry").alias("retry_errors"),
            F.max("budget").alias("budget"),
            null_to_zero(F.sum("wait_ms")).alias("wait_ms"),
        )
    )
    outcome = (
        F.when(F.col("fatal_errors") > 0, "fatal")
        .when(F.col("retry_errors") > F.col("budget"), "exhausted")
        .otherwise("within_budget")
    )
    return batch_stats.withColumn("verdict", outcome)


def aggregate_daily_metrics(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Aggregate reported run metrics, failures and logged errors per stream, backend and UTC day."""
    error_counts = errors.groupBy("run_id").agg(
        F.count_distinct("error_id").alias("logged_errors")
    )
    unique_runs = runs.dropDuplicates(["run_id"]).join(error_counts, "run_id", "left")
    sum_cols = ("total_messages", "failed_messages", "bytes_processed")
    return unique_runs.groupBy(
        "stream_id", "backend", utc_day("started_at").alias("run_day")
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("outcome") != "ok").alias("failed_runs"),
        F.count_if(F.col("total_messages").isNull()).alias("silent_runs"),
        *(null_to_zero(F.sum(name)).alias(name) for name in sum_cols),
        _messages_per("batches_processed").alias("avg_batch_size"),
        (_messages_per("duration_ms") * 1000).alias("messages_per_second"),
        null_to_zero(F.sum("logged_errors")).alias("logged_errors"),
    )


def _messages_per(denominator_col: str) -> Column:
    """Divide total messages by the sum of ``denominator_col``, over runs that reported both metrics."""
    message_count = F.col("total_messages")
    denominator = F.col(denominator_col)
    has_metrics = message_count.isNotNull() & (denominator > 0)
    return F.sum(F.when(has_metrics, message_count)) / F.sum(
        F.when(has_metrics, denominator)
    )
