"""Find data directories that a table no longer references."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from landfall.sinks.snapshot import RECEIPTS_FOLDER, Snapshot
from landfall.sinks.table import Table
from landfall.storage import HadoopStore


def find_unused_directories(table: Table, retention: timedelta) -> list[str]:
    """Return directories orphaned by rewrites or failed writes and unused for at least ``retention``.

    The retention period protects uncommitted writes and queries that started before a rewrite.
    Nothing is deleted; use the storage system's own tools for that.
    """
    store = HadoopStore(table.spark, table.path)
    cutoff = datetime.now(UTC) - retention
    cutoff_snapshot = table.snapshot_at(cutoff)
    if cutoff_snapshot is None:
        return []
    unused_dirs = [
        f"{table.data_path}/{leaf}"
        for leaf in _find_replaced_leaf_dirs(table, cutoff_snapshot)
    ]
    for parent_dir, get_referenced in (
        (table.data_path, _get_active_write_dirs),
        (f"{table.path}/{RECEIPTS_FOLDER}", _receipts),
    ):
        if store.exists(parent_dir):
            unreferenced = (
                set(store.children(parent_dir))
                - get_referenced(cutoff_snapshot)
                - get_referenced(table.snapshot())
            )
            paths = (f"{parent_dir}/{name}" for name in unreferenced)
            unused_dirs += [
                path for path in paths if _get_write_time(store, path) < cutoff
            ]
    return sorted(unused_dirs)


def _receipts(snapshot: Snapshot) -> set[str]:
    return {
        name
        for progress in snapshot.writers.values()
        for name in progress.receipts.files
    }


def _get_active_write_dirs(snapshot: Snapshot) -> set[str]:
    """Return the top-level directory of each write that ``snapshot`` fully or partially references."""
    return {directory.partition("/")[0] for directory in snapshot.directories}


def _find_replaced_leaf_dirs(table: Table, snapshot: Snapshot) -> set[str]:
    """Return leaf directories replaced by rewrites, within writes that are still partially referenced."""
    referenced_dirs = set(snapshot.directories)
    partially_referenced = replace(
        snapshot, directories=tuple(_get_active_write_dirs(snapshot) - referenced_dirs)
    )
    return set(table.leaves(partially_referenced)) - referenced_dirs


def _get_write_time(store: HadoopStore, directory: str) -> datetime:
    """Return the modification time of the ``_SUCCESS`` marker, falling back to that of the directory.

    The marker is preferred because object stores only keep timestamps for files.
    """
    marker = f"{directory}/_SUCCESS"
    return store.modified_at(marker if store.exists(marker) else directory)
