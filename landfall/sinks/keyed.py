"""Merge-on-read table of the latest row per key. Upsert cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.sinks.snapshot import OffsetUpdate, WriterProgress, Snapshot
from landfall.sinks.table import Table

# Minimum and maximum number of pending batches before compaction runs.
FOLD_AFTER = range(8, 1000)

_LAST_BATCH_KEY = ("batches", 0)


class KeyedTable:
    """Table that keeps the row with the highest value in the ``order`` column for each ``key``.

    Pass ``F.min_by`` as ``pick`` to keep the lowest. Columns in ``sums`` are summed over all rows of a key.

    Each batch of changes is appended and deduplicated on read. The table is compacted once the
    changes are as large as the base data. It is therefore rewritten only when it doubles in size, and
    readers scan at most about twice the data they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: str,
        *,
        pick: Callable[[Column, str], Column] = F.max_by,
        sums: Sequence[str] = (),
    ) -> None:
        self._table = Table(spark, path)
        self._key = list(key)
        self._order = order
        self._pick = pick
        self._sums = list(sums)
        self._stored_bytes = cache(self._table.stored_bytes)
        self.checkpoint = f"{self._table.path}/_checkpoint"

    def create_if_absent(self, schema: StructType) -> None:
        if not self._table.exists():
            self._table.append(None, schema=schema.toNullable())

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._table.snapshot().version

    def winners(self, rows: DataFrame) -> DataFrame:
        """Reduce ``rows`` to one row per key. Partial aggregation prevents skew from hot keys."""
        value_cols = [
            name for name in rows.columns if name not in self._key + self._sums
        ]
        selected_row = self._pick(F.struct(*value_cols), self._order).alias("winner")
        sums = (F.sum(name).alias(name) for name in self._sums)
        return (
            rows.groupBy(*self._key)
            .agg(selected_row, *sums)
            .select(*self._key, "winner.*", *self._sums)
        )

    def last_batch(self, source: str) -> int | None:
        """Return the ID of the last batch merged from ``source``."""
        return (self._table.progress(source) or WriterProgress()).offsets.get(
            _LAST_BATCH_KEY
        )

    def merge(self, changes_df: DataFrame, source: str, batch_id: int) -> bool:
        """Upsert a batch with at most one row per key. Return ``False`` if ``source`` already merged it."""
        offsets = (self._table.progress(source) or WriterProgress()).offsets
        if offsets.get(_LAST_BATCH_KEY, -1) >= batch_id:
            return False
        snapshot = self._table.append(
            changes_df,
            advance=OffsetUpdate(source, offsets, {_LAST_BATCH_KEY: batch_id}),
        )
        if self._needs_folding(snapshot):
            self.fold()
        return True

    def fold(self) -> None:
        """Compact the table to one row per key in a single commit."""
        snapshot = self._table.snapshot()
        if len(snapshot.directories) > 1:
            self._table.replace_folders(snapshot, {()}, self.read(snapshot))

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        snapshot = snapshot or self._table.snapshot()
        rows = self._table.read(snapshot)
        return self.winners(rows) if len(snapshot.directories) > 1 else rows

    def _needs_folding(self, snapshot: Snapshot) -> bool:
        pending_batches = len(snapshot.directories) - 1
        if pending_batches not in FOLD_AFTER:
            return pending_batches >= FOLD_AFTER.stop
        *change_sizes, base_size = sorted(map(self._stored_bytes, snapshot.directories))
        return sum(change_sizes) >= base_size
