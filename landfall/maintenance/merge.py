"""Upsert rows by rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.sinks.snapshot import Snapshot
from landfall.sinks.table import Table


def upsert(
    table: Table, snapshot: Snapshot, updates_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Replace all existing rows that match ``updates_df`` on ``key_columns`` and insert the unmatched updates.

    ``snapshot`` is the snapshot the updates were computed from. ``updates_df`` is read several times, so
    materialize it first. Nothing is committed if it is empty.
    """
    if updates_df.isEmpty():
        return
    keys_df = updates_df.select(*key_columns)
    matched_df = table.read(snapshot).join(keys_df, list(key_columns), "left_semi")
    partitions = snapshot.partitioning.folders_of(matched_df)
    unchanged_df = table.read(snapshot, partitions).join(
        keys_df, list(key_columns), "left_anti"
    )
    table.replace_folders(snapshot, partitions, unchanged_df.unionByName(updates_df))
