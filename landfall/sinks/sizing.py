"""Repartition data before a write to avoid small files and straggler tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import named
from landfall.operators.joins import join_lookup

# Minimum worthwhile size of a task (and so a file), and estimated per-row overhead beyond the payload.
_MIN_TASK_BYTES = 8 << 20
_ROW_BYTES = 64


def coalesce_small_batch(
    df: DataFrame, row_count: int, payload_bytes: int
) -> DataFrame:
    """Coalesce a small batch so it writes few files regardless of input partition count. Avoids a shuffle."""
    return df.coalesce(
        math.ceil((payload_bytes + row_count * _ROW_BYTES) / _MIN_TASK_BYTES)
    )


def repartition_for_write(
    df: DataFrame, partition_by: Sequence[str], target_file_rows: int | None
) -> DataFrame:
    """Repartition by the partition columns, splitting large table partitions across multiple tasks.

    Without ``target_file_rows``, adaptive query execution splits and coalesces by size. With it, a table
    partition that needs n files is salted into n buckets. Each bucket leaves at most one partial file,
    so a writer that caps files at ``target_file_rows`` produces between n and 2n - 1 files.
    """
    partition_cols = [named(name) for name in partition_by]
    if target_file_rows is None:
        return df.hint("rebalance", *partition_cols) if partition_cols else df
    # Derive the salt from the row's content so that it maps to the same bucket when a task is retried.
    hashable_cols = [
        named(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    salted_df = df.withColumns(
        {
            "_folder": F.struct(F.lit(0), *partition_cols),
            "_card": F.xxhash64(*hashable_cols),
        }
    )
    bucket_counts_df = salted_df.groupBy("_folder").agg(
        F.ceil(F.count("*") / target_file_rows).alias("_shares")
    )
    joined_df = join_lookup(salted_df, bucket_counts_df, ["_folder"], spread="_card")
    return joined_df.repartition("_folder", F.pmod("_card", "_shares")).drop(
        "_folder", "_card", "_shares"
    )
