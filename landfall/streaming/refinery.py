"""Incrementally parse a raw table into a typed table, deduplicated by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.config.types import Field
from landfall.operators.layouts import DeclaredLayout
from landfall.sinks.keyed import KeyedTable
from landfall.sinks.snapshot import OffsetUpdate, WriterProgress, Snapshot
from landfall.sinks.table import Table
from landfall.streaming.state import start_query

_READER_NAME = "refinery"
_RAW_VERSION_KEY = ("raw versions", 0)


class RawTableRefiner:
    """Parses the payloads appended to ``raw_table`` into the ``fields`` of a table at ``path``.

    For each ``key``, the values come from the raw row with the lowest partition, offset and payload, and
    ``raw_rows`` counts all rows with that key. Invalid rows go to ``quarantine`` with a rejection reason.
    Both outputs commit the last processed raw version with their rows, so replays are idempotent.
    """

    def __init__(
        self, raw_table: Table, path: str, fields: Sequence[Field], key: Sequence[str]
    ) -> None:
        self._raw = raw_table
        self._layout = DeclaredLayout(fields)
        self.typed = KeyedTable(
            raw_table.spark, path, key, "origin", pick=F.min_by, sums=["raw_rows"]
        )
        self.quarantine = Table(raw_table.spark, f"{path}/_quarantine")

    def start(self, interval_ms: int | None = None) -> StreamingQuery:
        """Process the available raw rows, or trigger every ``interval_ms`` until stopped."""
        commits_df = self._raw.commit_stream()
        writer = commits_df.writeStream.foreachBatch(
            lambda _batch_df, _batch_id: self.catch_up()
        )
        return start_query(commits_df, writer, self.typed.checkpoint, interval_ms)

    def read(self) -> DataFrame:
        """Return the typed rows with their source partition, offset and ``raw_rows`` count."""
        field_names = self._layout.schema().names
        return self.typed.read().select(
            *field_names, "origin.kafka_partition", "origin.kafka_offset", "raw_rows"
        )

    def catch_up(self) -> None:
        """Process the raw rows appended since the last processed version."""
        latest_snapshot = self._raw.snapshot()
        typed_version = self.typed.last_batch(_READER_NAME)
        if typed_version == latest_snapshot.version:
            return
        validated_df = self._judged(typed_version, latest_snapshot).persist()
        try:
            dlq_offsets = (
                self.quarantine.progress(_READER_NAME) or WriterProgress()
            ).offsets
            dlq_version = dlq_offsets.get(_RAW_VERSION_KEY)
            rejected_df = (
                validated_df
                if dlq_version == typed_version
                else self._judged(dlq_version, latest_snapshot)
            ).dropna(subset="reason")
            offset_update = OffsetUpdate(
                _READER_NAME, dlq_offsets, {_RAW_VERSION_KEY: latest_snapshot.version}
            )
            self.quarantine.append(
                rejected_df.drop("row").hint("rebalance"), advance=offset_update
            )
            origin = F.struct("kafka_partition", "kafka_offset", "payload").alias(
                "origin"
            )
            valid_df = validated_df.dropna(subset="row").select(
                "row.*", origin, F.lit(1).alias("raw_rows")
            )
            self.typed.merge(
                self.typed.winners(valid_df), _READER_NAME, latest_snapshot.version
            )
        finally:
            validated_df.unpersist()

    def _judged(self, after_version: int | None, snapshot: Snapshot) -> DataFrame:
        raw = self._raw
        return self._layout.judge(
            raw.read_since(raw.snapshot(after_version), snapshot)
            if after_version
            else raw.read(snapshot)
        )
