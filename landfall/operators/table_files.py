"""Analyze table storage using the file actions in transaction logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import null_to_zero
from landfall.functions.times import to_micros
from landfall.operators.chains import resolve_chains
from landfall.operators.joins import join_lookup
from landfall.operators.ordered import (
    RunningAggregate,
    with_row_number,
    with_running_aggregates,
)

_FILE_KEY = ["sink_table", "file_path"]


def get_latest_file_states(log_files: DataFrame) -> DataFrame:
    """Return the latest ``add`` or ``remove`` action for each file."""
    value_cols = [name for name in log_files.columns if name not in _FILE_KEY]
    latest_values = (F.max_by(name, "table_version").alias(name) for name in value_cols)
    return _filter_add_remove_actions(log_files).groupBy(*_FILE_KEY).agg(*latest_values)


def find_unreferenced_and_missing_files(
    storage_objects: DataFrame, log_files: DataFrame, retention: timedelta
) -> DataFrame:
    """List files that are safe to delete (``removed``, ``orphan``) and live files that are ``missing``.

    Retention is measured from each table's latest commit. Hidden paths are never orphans, and tables
    without a log are skipped. Nothing is deleted.
    """
    cutoff = F.timestamp_micros(
        F.unix_micros(F.max("committed_at")) - to_micros(retention)
    )
    cutoffs = log_files.groupBy("sink_table").agg(cutoff.alias("cutoff"))
    file_states = get_latest_file_states(log_files).select(
        *_FILE_KEY, "file_action", "committed_at"
    )
    files = join_lookup(
        storage_objects.join(file_states, _FILE_KEY, "full"), cutoffs, ["sink_table"]
    )
    action = F.col("file_action")
    is_stored = F.col("modified_at").isNotNull()
    is_hidden = F.col("file_path").rlike(r"(\A|/)[_.]")
    finding = (
        F.when((action == "add") & ~is_stored, "missing")
        .when(
            (action == "remove")
            & is_stored
            & (F.col("committed_at") < F.col("cutoff")),
            "removed",
        )
        .when(
            action.isNull() & ~is_hidden & (F.col("modified_at") < F.col("cutoff")),
            "orphan",
        )
    )
    return files.select(*_FILE_KEY, finding.alias("finding"), "size_bytes").dropna(
        subset="finding"
    )


def small_files(log_files: DataFrame, threshold_bytes: int) -> DataFrame:
    """Summarize live files per partition directory, ranking each table's partitions by small file count."""
    live_files = get_latest_file_states(log_files).filter(F.col("file_action") == "add")
    partition_stats = live_files.groupBy("sink_table", "partition_dir").agg(
        F.count("*").alias("live_files"),
        F.count_if(F.col("size_bytes") < threshold_bytes).alias("small_files"),
        F.count_if(F.col("num_records").isNull()).alias("uncounted_files"),
        null_to_zero(F.sum("size_bytes")).alias("live_bytes"),
        null_to_zero(F.sum("num_records")).alias("known_records"),
    )
    ranked = with_row_number(
        partition_stats,
        ["sink_table"],
        [F.desc("small_files"), "partition_dir"],
        "urgency",
    )
    return ranked.withColumn("urgency", F.col("urgency").cast("int"))


def trace_file_lineage(log_files: DataFrame) -> DataFrame:
    """Trace each ingested file through compactions to the last file that contained its rows.

    ``fate`` is ``live``, ``deleted``, or ``lost`` if a compaction added no file to the same partition.
    """
    is_add = F.col("file_action") == "add"
    version = F.col("table_version")
    partition_dir = F.col("partition_dir")
    next_remove = RunningAggregate(
        F.min, F.when(~is_add, F.struct("table_version", "data_change"))
    )
    actions = _filter_add_remove_actions(log_files)
    adds = with_running_aggregates(
        actions, _FILE_KEY, -version, removal=next_remove
    ).filter(is_add)
    compaction_outputs = (
        actions.filter(is_add & ~F.col("data_change"))
        .groupBy("sink_table", "table_version", "partition_dir")
        .agg(F.min("file_path").alias("heir"))
        .select(_partition_version_key(version, partition_dir).alias("swap"), "heir")
    )
    removal = F.col("removal")
    successor_path = F.col("heir")
    final_status = (
        F.when(removal.isNull(), "live")
        .when(removal.data_change, "deleted")
        .when(successor_path.isNull(), "lost")
    )
    successor = _log_entry_struct(removal.table_version, successor_path, F.lit(False))
    terminal_state = F.struct(
        F.col("file_path").alias("final_path"), final_status.alias("fate")
    )
    # Give each uncompacted file its own non-matching join key to avoid skew.
    unmatched_key = _partition_version_key(F.lit(None), F.col("file_path"))
    join_key = F.when(
        ~removal.data_change,
        _partition_version_key(removal.table_version, partition_dir),
    ).otherwise(unmatched_key)
    lineage_edges = (
        adds.withColumn("swap", join_key)
        .join(compaction_outputs, "swap", "left")
        .select(
            _log_entry_struct(version, F.col("file_path"), F.col("data_change")).alias(
                "node"
            ),
            F.when(final_status.isNull(), successor).alias("successor"),
            F.when(final_status.isNotNull(), terminal_state).alias("ending"),
        )
    )
    return (
        resolve_chains(lineage_edges)
        .filter("node.data_change")
        .select(
            "node.sink_table",
            "node.table_version",
            "node.file_path",
            "ending.final_path",
            F.col("hops").cast("int").alias("rewrites"),
            "ending.fate",
        )
    )


def _filter_add_remove_actions(log_files: DataFrame) -> DataFrame:
    return log_files.filter(F.col("file_action").isin("add", "remove"))


def _partition_version_key(version: Column, partition_dir: Column) -> Column:
    """Build a join key from table, version and partition directory. Using a struct makes it null-safe."""
    return F.struct(
        "sink_table",
        version.alias("table_version"),
        partition_dir.alias("partition_dir"),
    )


def _log_entry_struct(version: Column, path: Column, data_change: Column) -> Column:
    return F.struct(
        "sink_table",
        version.alias("table_version"),
        path.alias("file_path"),
        data_change.alias("data_change"),
    )
