"""Compact small files into fewer, larger files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from landfall.errors import ConfigError, VerificationFailed
from landfall.functions.columns import named
from landfall.sinks.folders import parse_partition_path
from landfall.sinks.snapshot import Snapshot
from landfall.sinks.table import Table


def get_partition_file_stats(
    table: Table, snapshot: Snapshot | None = None, **sums: Column
) -> DataFrame:
    """Return ``row_count``, ``file_count``, ``largest_file_rows`` and any additional ``sums`` per partition."""
    snapshot = snapshot or table.snapshot()
    partition_columns = [named(column) for column in snapshot.partition_by]
    sums = {"row_count": F.lit(1)} | sums
    grouped_by_file = table.read(snapshot, located=True).groupBy(
        *partition_columns, "stored_in.file_path"
    )
    file_stats_df = grouped_by_file.agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    return file_stats_df.groupBy(*partition_columns).agg(
        *(F.sum(name).alias(name) for name in sums),
        F.count("*").alias("file_count"),
        F.max("row_count").alias("largest_file_rows"),
    )


def compact(table: Table, where: Column | None = None) -> int:
    """Compact partitions to the table's ``target_file_rows`` and return how many needed compaction.

    A partition is rewritten if it has an oversized file or at least twice as many files as it needs. Other
    leaf directories from the same writes are also rewritten unless they hold at least a full file of rows.
    This retires whole writes and shrinks the table's directory list. ``where`` filters the affected partitions.

    The new files replace the old ones in a single commit, and only if they contain the same rows, so an
    interrupted run leaves the table unchanged.
    """
    target_rows = table.target_file_rows
    if not target_rows:
        raise ConfigError("compaction needs target_file_rows")
    snapshot = table.snapshot()
    is_fragmented = F.col("file_count") >= 2 * F.ceil(F.col("row_count") / target_rows)
    candidates_df = get_partition_file_stats(table, snapshot).filter(
        is_fragmented | (F.col("largest_file_rows") > target_rows)
    )
    partitions = snapshot.partitioning.folders_of(
        candidates_df if where is None else candidates_df.filter(where)
    )
    if partitions:
        leaf_dirs = {
            leaf
            for leaf in table.leaves(snapshot)
            if parse_partition_path(leaf)[1] in partitions
        }
        leaf_dirs |= _find_small_leaf_dirs(
            table,
            snapshot,
            {parse_partition_path(leaf)[0] for leaf in leaf_dirs},
            where,
        )
        source_df = table.read(
            replace(snapshot, directories=tuple(sorted(leaf_dirs))), located=True
        )
        old_df = source_df.drop("stored_in")
        table.replace_leaves(
            snapshot,
            leaf_dirs,
            source_df,
            check=lambda new_df: require_same_rows(old_df, new_df),
        )
    return len(partitions)


def compact_into(table: Table, df: DataFrame, partition_by: Sequence[str]) -> None:
    """Write a compacted copy of the external data in ``df`` to ``table``, verified as in ``compact``."""
    empty_snapshot = table.append(
        None, schema=df.schema.toNullable(), partition_by=partition_by
    )
    # Add a unique ID so that any number of identical rows can be distributed across tasks.
    source_df = df.withColumn("stored_in", F.monotonically_increasing_id())
    table.replace_leaves(
        empty_snapshot,
        (),
        source_df,
        check=lambda new_df: require_same_rows(df, new_df),
    )


def require_same_rows(old_df: DataFrame, new_df: DataFrame) -> None:
    """Raise unless both DataFrames have the same rows, including duplicates, based on row counts and hash sums."""
    columns = [_to_hashable_column(field) for field in old_df.schema]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
        "decimal(20,0)"
    )
    signed_df = old_df.select(row_hash.alias("hash"), F.lit(-1).alias("sign"))
    signed_df = signed_df.union(new_df.select(row_hash, F.lit(1)))
    count_diff, hash_diff = signed_df.agg(
        F.sum("sign"), F.sum(F.col("hash") * F.col("sign"))
    ).first()
    if count_diff or hash_diff:
        raise VerificationFailed(
            f"the rewritten rows differ from the old ones ({count_diff:+d} rows)"
        )


def _find_small_leaf_dirs(
    table: Table, snapshot: Snapshot, write_dirs: set[str], where: Column | None
) -> set[str]:
    """Return the leaf directories under ``write_dirs`` with fewer than ``target_file_rows`` rows."""
    directories = tuple(
        d for d in snapshot.directories if parse_partition_path(d)[0] in write_dirs
    )
    df = table.read(replace(snapshot, directories=directories), located=True)
    parent_dir = F.regexp_replace("file_path", "/[^/]*$", "")
    leaf_dir = F.substring_index(parent_dir, "/", -len(snapshot.partition_by) - 1)
    file_stats_df = (
        (df if where is None else df.filter(where))
        .groupBy("stored_in.file_path")
        .count()
    )
    leaf_stats_df = file_stats_df.groupBy(leaf_dir).agg(F.sum("count").alias("count"))
    return {
        unquote(path)
        for path, _ in leaf_stats_df.filter(
            F.col("count") < table.target_file_rows
        ).collect()
    }


def _to_hashable_column(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType):
        return named(field.name)
    return F.to_json(
        named(field.name), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
