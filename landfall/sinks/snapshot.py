"""Table metadata and writer progress recorded by each commit."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from landfall.errors import StaleWrite
from landfall.operators.offsets import Offsets
from landfall.sinks.folders import Partitioning

RECEIPTS_FOLDER = "_receipts"


@dataclass(frozen=True)
class Receipts:
    """Tracks the messages a writer has processed from source partitions that deliver out of order.

    For each partition in ``counts``, this covers all messages up to its ``floor`` (low watermark), if any,
    plus the counted messages above it. ``files`` maps the files holding their offsets to row counts.
    """

    floor: Offsets = field(default_factory=dict)
    counts: Mapping[tuple, int] = field(default_factory=dict)
    files: Mapping[str, int] = field(default_factory=dict)

    def plus(self, new_counts: Mapping[tuple, int]) -> Receipts:
        return replace(self, counts=dict(Counter(self.counts) + Counter(new_counts)))

    def without(self, partitions: Collection[tuple]) -> Receipts:
        def exclude_partitions(values: Mapping) -> dict:
            return {
                key: value for key, value in values.items() if key not in partitions
            }

        return Receipts(
            exclude_partitions(self.floor), exclude_partitions(self.counts), self.files
        )

    def changed(
        self, partitions: Collection[tuple], before: Receipts, after: Receipts
    ) -> Receipts:
        """Apply an update to the given ``partitions``, preserving concurrent updates."""
        counts = {key: after.counts[key] for key in partitions if key in after.counts}
        floor = {key: after.floor[key] for key in counts if key in after.floor}
        compacted = before.files.keys() - (after.files.keys() & self.files.keys())
        files = {
            name: count
            for name, count in {**self.files, **after.files}.items()
            if name not in compacted
        }
        return Receipts({**self.floor, **floor}, {**self.counts, **counts}, files)


@dataclass(frozen=True)
class OffsetUpdate:
    """The change in a writer's offsets in one commit, from ``before`` to ``after``.

    All lower offsets count as processed too, unless ``receipts`` gives a (before, after) pair.
    """

    writer: str
    before: Offsets = field(default_factory=dict)
    after: Offsets = field(default_factory=dict)
    counters: Mapping[str, int] = field(default_factory=dict)
    receipts: tuple[Receipts, Receipts] | None = None


@dataclass(frozen=True)
class WriterProgress:
    """A writer's committed offsets and cumulative counters."""

    offsets: Offsets = field(default_factory=dict)
    counters: Counter[str] = field(default_factory=Counter)
    receipts: Receipts = field(default_factory=Receipts)

    @property
    def floor(self) -> Offsets:
        """The low watermark: the offsets up to which every message counts as processed."""
        in_order = {
            key: offset
            for key, offset in self.offsets.items()
            if key not in self.receipts.counts
        }
        return {**in_order, **self.receipts.floor}

    def advanced(self, update: OffsetUpdate) -> WriterProgress:
        """Apply ``update``, or raise ``StaleWrite`` if a writer with the same name advanced its partitions.

        Offsets never decrease, even when a replayed batch ends earlier than the original did.
        """
        counts = self.receipts.counts
        expected_counts = update.receipts[0].counts if update.receipts else counts
        conflicts = [
            key
            for key in update.after
            if self.offsets.get(key) != update.before.get(key)
            or counts.get(key) != expected_counts.get(key)
        ]
        if conflicts:
            raise StaleWrite(
                f"another writer named {update.writer} has advanced {conflicts}"
            )
        offsets = dict(self.offsets)
        for key, offset in update.after.items():
            offsets[key] = max(offset, offsets.get(key, offset), key=_offset_sort_key)
        receipts = self.receipts.without(update.after)
        if update.receipts:
            receipts = receipts.changed(update.after, *update.receipts)
        return WriterProgress(
            offsets, self.counters + Counter(update.counters), receipts
        )

    def to_plain(self) -> dict:
        receipts = self.receipts
        by_partition = {
            "offsets": self.offsets,
            "floor": receipts.floor,
            "counts": receipts.counts,
        }
        serialized = {
            name: [[*key, value] for key, value in sorted(values.items())]
            for name, values in by_partition.items()
        }
        return serialized | {"counters": self.counters, "receipts": receipts.files}

    @classmethod
    def from_plain(cls, data: dict) -> WriterProgress:
        offsets, floor, counts = (
            {
                (topic, partition): value
                for topic, partition, value in data.get(name, ())
            }
            for name in ("offsets", "floor", "counts")
        )
        return cls(
            offsets,
            Counter(data["counters"]),
            Receipts(floor, counts, data.get("receipts", {})),
        )


def _offset_sort_key(offset: int | str) -> tuple:
    return (len(offset), offset) if isinstance(offset, str) else (0, offset)


@dataclass(frozen=True)
class Snapshot:
    """A version of a table: its schema, its data directories and its writers' progress.

    ``rewrites`` is the number of non-append commits so far.
    """

    schema: StructType
    partition_by: tuple[str, ...]
    directories: tuple[str, ...] = ()
    writers: Mapping[str, WriterProgress] = field(default_factory=dict)
    rewrites: int = 0
    version: int = 0
    committed_at: str = ""

    @property
    def partitioning(self) -> Partitioning:
        return Partitioning(self.schema, self.partition_by)

    def to_json(self) -> str:
        writers = {name: progress.to_plain() for name, progress in self.writers.items()}
        return json.dumps(
            vars(self) | {"schema": self.schema.jsonValue(), "writers": writers}
        )

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        data = json.loads(text)
        parsed_fields = {
            "schema": StructType.fromJson(data["schema"]),
            "partition_by": tuple(data["partition_by"]),
            "directories": tuple(data["directories"]),
            "writers": {
                name: WriterProgress.from_plain(p)
                for name, p in data["writers"].items()
            },
        }
        return cls(**data | parsed_fields)
