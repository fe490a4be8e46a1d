"""Spark ML models that predict a runner's memory usage and overload risk."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERLOAD_OUTCOMES = ("timeout", "memory_limit")

_MIN_MEMORY_MB = 1.0
# Size of the hashed feature vector. Hashing avoids special handling for unseen streams and backends.
_NUM_FEATURES = 4096


def filter_measured_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs that reported memory, volume and duration metrics."""
    metrics = ["peak_memory_mb", "total_messages", "bytes_processed", "duration_ms"]
    return runs.filter(
        " AND ".join(["outcome = 'ok'", *(f"{name} IS NOT NULL" for name in metrics)])
    )


def predict_memory(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``predicted_mb`` to ``runs``, using a model trained on the measured runs in ``history``.

    Memory is modelled as an intercept plus linear terms for volume, rate and batch size, so the
    model can extrapolate to runs larger than any it was trained on. Without history the prediction
    is null.
    """
    history = history.filter(F.abs("peak_memory_mb") < float("inf"))
    if history.isEmpty():
        return runs.withColumn("predicted_mb", F.lit(None).cast("double"))
    messages = _non_negative_metric("total_messages")
    megabytes = _non_negative_metric("bytes_processed") / 1e6
    seconds = _non_negative_metric("duration_ms") / 1000 + 1
    features = {
        "messages": messages,
        "megabytes": megabytes,
        "root_megabytes": F.sqrt(megabytes),
        "message_rate": messages / seconds,
        "byte_rate": megabytes / seconds,
        "batch_messages": _non_negative_metric("batch_size"),
        "is_cold": _non_negative_metric("cold_start"),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    estimator = LinearRegression(
        labelCol="peak_memory_mb", solver="normal", regParam=1e-3
    )
    model = estimator.fit(_with_features(history, features, assembler))
    predicted_mb = F.greatest("prediction", F.lit(_MIN_MEMORY_MB)).alias("predicted_mb")
    return model.transform(_with_features(runs, features, assembler)).select(
        *runs.columns, predicted_mb
    )


def with_overload_label(runs: DataFrame) -> DataFrame:
    """Keep runs with a known outcome and label whether they hit their time or memory limit."""
    outcome = F.col("outcome")
    return runs.filter(outcome.isNotNull()).withColumn(
        "overloaded", outcome.isin(*OVERLOAD_OUTCOMES)
    )


def predict_overload(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``risk`` to ``runs``: the probability of overload, given features known when a run starts.

    Overload depends on ratios such as backlog to memory, so the features are log-transformed to make
    those ratios linear for logistic regression. If ``history`` lacks either class, the risk is its
    overload rate.
    """
    history = history.withColumn("label", F.col("overloaded").cast("double"))
    overload_rate = history.agg(F.avg("label")).first()[0] or 0.0
    if overload_rate in (0.0, 1.0):
        return runs.withColumn("risk", F.lit(overload_rate))
    size_columns = ("backlog", "memory_limit_mb", "batch_size")
    features = {
        f"log_{name}": F.log1p(_non_negative_metric(name)) for name in size_columns
    } | {
        "lacks_backlog": F.col("backlog").isNull().cast("double"),
        "is_cold": _non_negative_metric("cold_start"),
        "stream": F.col("stream_id").cast("string"),
        "runs_on": F.col("backend"),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        _with_features(history, features, hasher)
    )
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(_with_features(runs, features, hasher)).select(
        *runs.columns, risk
    )


def _with_features(
    runs: DataFrame,
    features: Mapping[str, Column],
    encoder: VectorAssembler | FeatureHasher,
) -> DataFrame:
    return encoder.transform(runs.withColumns(features))


def _non_negative_metric(name: str) -> Column:
    """Return a self-reported metric as a non-negative double, treating null as 0."""
    return F.greatest(F.col(name).cast("double"), F.lit(0.0))
