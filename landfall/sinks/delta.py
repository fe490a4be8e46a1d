"""Delta Lake sink that writes through the ``delta-spark`` connector.

Each commit stores the writer's offsets as user metadata, so rows and offsets are committed atomically.
It also sets a transaction version, so Delta fences off a second writer with the same name. Offsets are
recovered from the table history: keep ``delta.logRetentionDuration`` longer than any writer downtime.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import CommitConflict, ConfigError, OffsetsExpired, StaleWrite
from landfall.functions.columns import quote_identifier
from landfall.sinks.retry import ExponentialBackoff
from landfall.sinks.sizing import repartition_for_write
from landfall.sinks.snapshot import OffsetUpdate, WriterProgress
from landfall.sources.local import local_rows
from landfall.storage import HadoopStore

# A writer's last commit is nearly always among this many recent commits, which avoids a full history scan.
_RECENT_COMMITS = 50
_CONFLICT_PATTERN = re.compile(r"Concurrent\w+Exception|DELTA_CONCURRENT_")


@dataclass(frozen=True)
class _CommitMetadata:
    """User metadata stored with a commit. ``serial`` is the writer's transaction version."""

    writer: str
    serial: int = 0
    progress: WriterProgress = field(default_factory=WriterProgress)
    token: str = field(default_factory=lambda: uuid.uuid4().hex)

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"progress": self.progress.to_plain()})

    @classmethod
    def from_json(cls, text: str) -> _CommitMetadata:
        data = json.loads(text)
        return cls(**data | {"progress": WriterProgress.from_plain(data["progress"])})


class DeltaTable:
    """Delta Lake sink for an ingestion job. Compaction and vacuum use Delta's own commands."""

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
        self.compression = compression
        self.target_file_rows = target_file_rows
        self.backoff = backoff
        self._notes: dict[str, _CommitMetadata | None] = {}

    def exists(self) -> bool:
        return self._store.exists(f"{self.path}/_delta_log")

    def read(self) -> DataFrame:
        return self.spark.read.format("delta").load(self.path)

    def progress(self, writer: str) -> WriterProgress | None:
        """Return the committed progress of ``writer``, or ``None`` if it has never written to this table."""
        metadata = self._note(writer)
        return metadata.progress if metadata else None

    def append(
        self,
        rows: DataFrame | None,
        *,
        schema: StructType,
        partition_by: Sequence[str],
        advance: OffsetUpdate,
        merge_schema: bool = False,
    ) -> None:
        """Append ``rows``, if any, and update the offsets in one commit. Creates the table if needed."""
        self._commit(
            rows, schema, partition_by, advance, "append", {"mergeSchema": merge_schema}
        )

    def overwrite(
        self,
        rows: DataFrame | None,
        *,
        schema: StructType,
        partition_by: Sequence[str],
        advance: OffsetUpdate,
        overwrite_schema: bool = False,
    ) -> None:
        """Replace all rows in one commit. Schema or partitioning changes require ``overwrite_schema``."""
        options = {
            "overwriteSchema": overwrite_schema,
            "partitionOverwriteMode": "static",
        }
        self._commit(rows, schema, partition_by, advance, "overwrite", options)

    def optimize(self) -> None:
        self.spark.sql(f"OPTIMIZE delta.{quote_identifier(self.path)}")

    def _commit(
        self,
        rows: DataFrame | None,
        schema: StructType,
        partition_by: Sequence[str],
        advance: OffsetUpdate,
        mode: str,
        options: Mapping[str, object],
    ) -> None:
        previous = self._note(advance.writer) or _CommitMetadata(advance.writer)
        metadata = _CommitMetadata(
            advance.writer, previous.serial + 1, previous.progress.advanced(advance)
        )
        if rows is None:
            rows = local_rows(self.spark, [], schema)
        else:
            rows = repartition_for_write(rows, partition_by, self.target_file_rows)
        options = {
            **options,
            "compression": self.compression,
            "maxRecordsPerFile": self.target_file_rows or 0,
            "userMetadata": metadata.to_json(),
            "txnAppId": metadata.writer,
            "txnVersion": metadata.serial,
        }
        try:
            self.backoff.run(partial(self._attempt, rows, partition_by, mode, options))
        finally:
            del self._notes[metadata.writer]
        # Delta silently skips a write whose txnVersion is already used, so verify it against the history.
        latest_metadata = self._note(metadata.writer)
        if latest_metadata is None:
            raise OffsetsExpired(
                f"the history of {self.path} no longer holds the offsets of {metadata.writer}; "
                "start a new consumer group where the stored rows end"
            )
        if latest_metadata != metadata:
            raise StaleWrite(
                f"another writer named {metadata.writer} has committed to {self.path}"
            )

    def _attempt(
        self, rows: DataFrame, partition_by: Sequence[str], mode: str, options: Mapping
    ) -> None:
        try:
            self._save(rows, partition_by, mode, options)
        except (Py4JJavaError, PySparkException) as error:
            if "DATA_SOURCE_NOT_FOUND" in str(error):
                raise ConfigError(
                    "a delta sink needs the delta-spark package; parquet does not"
                ) from error
            if _CONFLICT_PATTERN.search(f"{type(error).__name__} {error}"):
                raise CommitConflict(
                    f"another commit to {self.path} came first"
                ) from error
            raise

    def _note(self, writer: str) -> _CommitMetadata | None:
        if writer not in self._notes and self.exists():
            self._notes[writer] = self._find_note(
                writer, _RECENT_COMMITS
            ) or self._find_note(writer, None)
        return self._notes.setdefault(writer, None)

    def _find_note(self, writer: str, limit: int | None) -> _CommitMetadata | None:
        commits_df = self._history(limit).filter(
            F.get_json_object("userMetadata", "$.writer") == writer
        )
        metadata_json = commits_df.agg(F.max_by("userMetadata", "version")).first()[0]
        return _CommitMetadata.from_json(metadata_json) if metadata_json else None

    def _save(
        self, rows: DataFrame, partition_by: Sequence[str], mode: str, options: Mapping
    ) -> None:
        rows.write.save(self.path, "delta", mode, list(partition_by) or None, **options)

    def _history(self, limit: int | None) -> DataFrame:
        limit_clause = f" LIMIT {limit}" if limit else ""
        return self.spark.sql(
            f"DESCRIBE HISTORY delta.{quote_identifier(self.path)}{limit_clause}"
        )
