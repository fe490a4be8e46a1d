"""A partitioned Parquet table that commits rows and offsets atomically.

Spark stages each batch in its own directory, invisible to readers. A small versioned commit file
then publishes it by listing the table's directories and each writer's offsets::

    <path>/data/lf_write=<id>/<column>=<value>/part-....parquet
    <path>/_commits/00000000000000000007.json

Only one writer can create a given version, so commits are atomic and ordered. Files are never
overwritten or deleted, so a failed write cannot corrupt the table and running queries keep their files.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import CommitConflict, SchemaMismatch, StaleWrite, TableMissing
from landfall.functions.columns import named
from landfall.operators.joins import union_by_name
from landfall.session import TASK_PER_CORE_SETTINGS, defaults
from landfall.sinks.folders import (
    WRITE_ID_COLUMN,
    PartitionValues,
    parse_partition_path,
)
from landfall.sinks.retry import ExponentialBackoff
from landfall.sinks.schemas import schema_after_append
from landfall.sinks.sizing import repartition_for_write
from landfall.sinks.snapshot import OffsetUpdate, WriterProgress, Snapshot
from landfall.storage import HadoopStore

_ROW_LOCATION_EXPR = (
    "struct(_metadata.file_path, _metadata.file_size, _metadata.row_index) AS stored_in"
)


class Table:
    """Handle used by a single reader or writer to access the table at ``path``.

    With ``target_file_rows``, each write caps files at that many rows and produces close to the
    minimum number of files per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        compression: str = "snappy",
        target_file_rows: int | None = None,
        backoff: ExponentialBackoff = ExponentialBackoff(),
    ) -> None:
        self.spark = spark
        self._store = HadoopStore(spark, path)
        self.path = self._store.qualified(path)
        self.data_path = f"{self.path}/data"
        self.compression = compression
        self.target_file_rows = target_file_rows
        self.backoff = backoff
        self._newest: Snapshot | None = None

    def exists(self) -> bool:
        return self.latest() is not None

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, if any, using O(log n) lookups and no directory listing."""
        cached_version = version = self._newest.version if self._newest else 0
        stride = 1
        while stride:
            if self._store.exists(self._commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > cached_version:
            self._newest = self.snapshot(version)
        return self._newest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version`` (default: latest). The table must exist."""
        if version is not None:
            return Snapshot.from_json(self._store.read_text(self._commit_path(version)))
        if latest := self.latest():
            return latest
        raise TableMissing(f"there is no table at {self.path}")

    def snapshot_at(self, timestamp: datetime) -> Snapshot | None:
        """Return the snapshot as of ``timestamp``, or ``None`` if the table did not exist yet."""

        def get_commit_time(version: int) -> datetime:
            return datetime.fromisoformat(self.snapshot(version).committed_at)

        version = bisect_right(
            range(1, self.snapshot().version + 1), timestamp, key=get_commit_time
        )
        return self.snapshot(version) if version else None

    def progress(self, writer: str) -> WriterProgress | None:
        """Return the committed progress of ``writer``, or ``None`` if it has never written to this table."""
        latest = self.latest()
        return latest.writers.get(writer) if latest else None

    def read(
        self,
        snapshot: Snapshot | None = None,
        folders: Collection[PartitionValues] | None = None,
        *,
        located: bool = False,
    ) -> DataFrame:
        """Read a snapshot (default: latest), optionally limited to the partitions in ``folders``.

        ``located`` adds a ``stored_in`` struct with ``file_path``, ``file_size`` and ``row_index``,
        which is dropped if the rows are written back.
        """
        snapshot = snapshot or self.snapshot()
        if folders is not None:
            snapshot = replace(snapshot, directories=self._leaves_in(snapshot, folders))
        stored_df = self._scan(snapshot)
        metadata_exprs = [_ROW_LOCATION_EXPR] if located else []
        selects = snapshot.partitioning.restoring_selects()
        dfs = (
            stored_df.filter(predicate).selectExpr(*exprs, *metadata_exprs)
            for exprs, predicate in selects
        )
        return union_by_name(*dfs)

    def read_since(self, start: Snapshot, end: Snapshot | None = None) -> DataFrame:
        """Read the rows appended after snapshot ``start``, up to and including ``end`` (default: latest)."""
        end = end or self.snapshot()
        if end.rewrites != start.rewrites:
            raise StaleWrite(f"{self.path} was rewritten after version {start.version}")
        return self.read(
            replace(end, directories=end.directories[len(start.directories) :])
        )

    def commit_stream(self) -> DataFrame:
        """Return a stream with one row per commit, for jobs that consume the table incrementally."""
        return self.spark.readStream.text(f"{self.path}/_commits/*.json")

    def leaves(self, snapshot: Snapshot) -> list[str]:
        """Return the snapshot's leaf directories, relative to the data path, without listing data files."""
        depth, paths = len(snapshot.partition_by) + 1, []
        for directory in snapshot.directories:
            glob_suffix = "/*=*" * (depth - 1 - directory.count("/"))
            paths += (
                self._store.find(f"{self.data_path}/{directory}{glob_suffix}")
                if glob_suffix
                else [directory]
            )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def stored_bytes(self, directory: str) -> int:
        """Return the size in bytes of one of a snapshot's data directories."""
        return self._store.size(f"{self.data_path}/{directory}")

    def append(
        self,
        rows: DataFrame | None,
        *,
        schema: StructType | None = None,
        partition_by: Sequence[str] | None = None,
        advance: OffsetUpdate | None = None,
        merge_schema: bool = False,
    ) -> Snapshot:
        """Append ``rows``, if any, and update the offsets in one commit. Creates the table if needed.

        ``schema`` is the declared schema of ``rows``; a new table enforces its non-nullable fields.
        ``partition_by`` defaults to the table's current partitioning.
        """
        schema = schema or rows.schema.toNullable()

        def build_base(latest: Snapshot | None) -> Snapshot:
            if latest is None:
                return Snapshot(schema, tuple(partition_by or ()))
            if partition_by is not None and tuple(partition_by) != latest.partition_by:
                raise SchemaMismatch(
                    f"the table is partitioned by {list(latest.partition_by)}"
                )
            return replace(
                latest, schema=schema_after_append(latest.schema, schema, merge_schema)
            )

        target = build_base(self.latest())
        partition_by = target.partition_by
        return self._commit(build_base, self._write(rows, target), advance)

    def overwrite(
        self,
        rows: DataFrame | None,
        *,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        advance: OffsetUpdate | None = None,
        overwrite_schema: bool = False,
    ) -> Snapshot:
        """Replace all rows in one commit. Schema or partitioning changes require ``overwrite_schema``."""
        target = Snapshot(schema or rows.schema.toNullable(), tuple(partition_by))

        def build_base(latest: Snapshot | None) -> Snapshot:
            if latest is None:
                return target
            if (
                advance
                and latest.writers.get(advance.writer, WriterProgress()).offsets
                != advance.before
            ):
                raise StaleWrite(
                    f"another writer named {advance.writer} has stored rows meanwhile"
                )
            truncated = replace(
                target, writers=latest.writers, rewrites=latest.rewrites + 1
            )
            if overwrite_schema:
                return truncated
            if target.partition_by != latest.partition_by:
                raise SchemaMismatch("other partition columns need overwrite_schema")
            return replace(
                truncated,
                schema=schema_after_append(latest.schema, target.schema, False),
            )

        return self._commit(
            build_base, self._write(rows, build_base(self.latest())), advance
        )

    def replace_folders(
        self, snapshot: Snapshot, folders: Collection[PartitionValues], rows: DataFrame
    ) -> Snapshot:
        """Call ``replace_leaves`` on all leaf directories of the given partitions in ``snapshot``."""
        return self.replace_leaves(snapshot, self._leaves_in(snapshot, folders), rows)

    def replace_leaves(
        self,
        snapshot: Snapshot,
        leaf_dirs: Collection[str],
        rows: DataFrame,
        *,
        check: Callable[[DataFrame], None] | None = None,
    ) -> Snapshot:
        """Replace ``leaf_dirs`` in ``snapshot`` with ``rows``, which may belong to any partition.

        ``check`` receives the rows read back from the new files and may raise to abort the commit.
        Rows appended since ``snapshot`` are preserved; a concurrent rewrite raises ``StaleWrite``.
        """
        staged_dirs = self._write(rows, snapshot)
        if check:
            check(self.read(replace(snapshot, directories=staged_dirs)))
        affected_write_ids = {parse_partition_path(leaf)[0] for leaf in leaf_dirs}
        affected_dirs = tuple(
            d
            for d in snapshot.directories
            if parse_partition_path(d)[0] in affected_write_ids
        )
        retained_leaves = sorted(
            set(self.leaves(replace(snapshot, directories=affected_dirs)))
            - set(leaf_dirs)
        )

        def build_base(latest: Snapshot | None) -> Snapshot:
            if latest.rewrites != snapshot.rewrites:
                raise StaleWrite(
                    f"{self.path} was rewritten after version {snapshot.version}"
                )
            unaffected_dirs = [
                d
                for d in latest.directories
                if parse_partition_path(d)[0] not in affected_write_ids
            ]
            return replace(
                latest,
                directories=(*unaffected_dirs, *retained_leaves),
                rewrites=latest.rewrites + 1,
            )

        return self._commit(build_base, staged_dirs, None)

    def _leaves_in(
        self, snapshot: Snapshot, folders: Collection[PartitionValues]
    ) -> tuple[str, ...]:
        leaf_dirs = self.leaves(snapshot) if folders else ()
        return tuple(
            leaf for leaf in leaf_dirs if parse_partition_path(leaf)[1] in folders
        )

    def _scan(self, snapshot: Snapshot) -> DataFrame:
        reader = self.spark.read.schema(snapshot.partitioning.stored_schema())
        if snapshot.directories:
            reader = reader.option("basePath", self.data_path)
        return reader.parquet(
            *(f"{self.data_path}/{path}" for path in snapshot.directories)
        )

    def _write(self, rows: DataFrame | None, target: Snapshot) -> tuple[str, ...]:
        """Stage ``rows`` in a new, uncommitted directory and return it for publishing."""
        if rows is None:
            return ()
        not_null_cols = {
            f.name: _enforce_not_null(f.name) for f in target.schema if not f.nullable
        }
        stored_df = target.partitioning.to_stored(rows.withColumns(not_null_cols))
        directory = f"{WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        output_df = repartition_for_write(
            stored_df, target.partition_by, self.target_file_rows
        ).drop("stored_in")
        options = {
            "compression": self.compression,
            "maxRecordsPerFile": self.target_file_rows or 0,
        }
        writer = output_df.write.partitionBy(*target.partition_by).options(**options)
        with defaults(
            rows.sparkSession, TASK_PER_CORE_SETTINGS if target.partition_by else {}
        ):
            writer.parquet(f"{self.data_path}/{directory}")
        return (directory,)

    def _commit(
        self,
        build_base: Callable[[Snapshot | None], Snapshot],
        staged_dirs: tuple[str, ...],
        advance: OffsetUpdate | None,
    ) -> Snapshot:
        """Apply ``build_base`` to the latest snapshot and commit ``staged_dirs`` on top, retrying conflicts."""

        def try_commit() -> Snapshot:
            latest = self.latest()
            base = build_base(latest)
            writers = dict(base.writers)
            if advance:
                writers[advance.writer] = writers.get(
                    advance.writer, WriterProgress()
                ).advanced(advance)
            new_snapshot = replace(
                base,
                directories=base.directories + staged_dirs,
                writers=writers,
                version=latest.version + 1 if latest else 1,
                committed_at=datetime.now(UTC).isoformat(),
            )
            self._publish(new_snapshot)
            return new_snapshot

        self._newest = self.backoff.run(try_commit)
        return self._newest

    def _publish(self, snapshot: Snapshot) -> None:
        if not self._store.create_once(
            self._commit_path(snapshot.version), snapshot.to_json()
        ):
            raise CommitConflict(
                f"version {snapshot.version} of {self.path} already exists"
            )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:020d}.json"


def _enforce_not_null(name: str) -> Column:
    """Fail the write on a null value, since Parquet does not enforce NOT NULL constraints."""
    return F.coalesce(named(name), F.raise_error(f"the required column {name} is null"))
