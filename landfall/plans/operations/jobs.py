"""Jobs for operating and sizing the runners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config.settings import ProcessingSettings
from landfall.operators import capacity, runs, traffic
from landfall.plans.common import start_of_utc_day
from landfall.sources.archive import Archive
from landfall.workspace import materialize

# Messages per second at or above which a topic needs a cluster rather than a scheduled runner.
CLUSTER_RATE_THRESHOLD = 100
# Models are trained on runs started before this UTC date and evaluated on the remaining runs.
HOLDOUT_START_DATE = "2025-03-13"


def ingest_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = ProcessingSettings.batch_size,
) -> DataFrame:
    """Compute each topic's ingestion counters for batches of the given size."""
    records_df = Archive(spark, data_dir).records()
    return traffic.compute_ingest_counters(records_df, batch_size)


def backend_choice(
    spark: SparkSession, data_dir: str, *, cluster_rate: int = CLUSTER_RATE_THRESHOLD
) -> DataFrame:
    """Measure each topic's daily peak rate, to choose between a scheduled runner and a cluster."""
    return traffic.compute_daily_peak_rates(
        Archive(spark, data_dir).records(), cluster_rate
    )


def error_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action (retry, skip or fail) and the backoff delay for each logged error."""
    errors_df = Archive(spark, data_dir).table("ingest_errors")
    return runs.classify_errors(errors_df.select("error_id", "error_kind").distinct())


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch with errors against its stream's retry budget, and sum the backoff delays."""
    archive = Archive(spark, data_dir)
    return runs.summarize_retry_outcomes(
        archive.table("ingest_errors"), archive.table("stream_specs")
    )


def runner_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the runners' counters, failures and logged errors per stream, backend and day."""
    archive = Archive(spark, data_dir)
    return runs.aggregate_daily_metrics(
        archive.table("runner_runs"), archive.table("ingest_errors")
    )


def memory_sizing_model(
    spark: SparkSession, data_dir: str, *, holdout_start_date: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a peak memory model on volume and throughput, and return predictions for the holdout runs."""
    measured_runs_df = capacity.filter_measured_runs(
        Archive(spark, data_dir).table("runner_runs")
    )
    predictions_df = capacity.predict_memory(
        *_split_history_and_holdout(measured_runs_df, holdout_start_date)
    )
    return predictions_df.select("run_id", "peak_memory_mb", "predicted_mb")


def run_overload_model(
    spark: SparkSession, data_dir: str, *, holdout_start_date: str = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a classifier for runs that hit their time or memory limit, and score the holdout runs."""
    labeled_df = capacity.with_overload_label(
        Archive(spark, data_dir).table("runner_runs")
    )
    predictions_df = capacity.predict_overload(
        *_split_history_and_holdout(labeled_df, holdout_start_date)
    )
    return predictions_df.select("run_id", "overloaded", "risk")


def _split_history_and_holdout(
    runs_df: DataFrame, holdout_start_date: str
) -> tuple[DataFrame, DataFrame]:
    deduplicated_df = materialize(runs_df.dropDuplicates(["run_id"]))
    is_history = F.col("started_at") < start_of_utc_day(holdout_start_date)
    return deduplicated_df.filter(is_history), deduplicated_df.filter(~is_history)
