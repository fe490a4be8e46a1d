"""Maintain a current-state table from a keyed changelog topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.records import PARTITION, is_tombstone
from landfall.sinks.keyed import KeyedTable
from landfall.streaming.state import query_id, start_query

_UPSERT_KEY = [*PARTITION, "msg_key"]


class LatestByKey:
    """Keeps the message with the highest offset for each key in each partition.

    Deletes are retained as tombstones (rows with a null payload), so a late or redelivered older
    message cannot restore a deleted key. Out-of-order and duplicate messages are therefore safe.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _UPSERT_KEY, "msg_offset")

    def start(
        self, changes_df: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        """Upsert the stream's available records, or trigger every ``interval_ms`` until stopped."""
        keyed_df = changes_df.dropna(subset="msg_key").select(
            *_UPSERT_KEY, "msg_offset", "msg_ts", "payload"
        )
        self.table.create_if_absent(keyed_df.schema)
        writer = keyed_df.writeStream.foreachBatch(self._merge)
        return start_query(keyed_df, writer, self.table.checkpoint, interval_ms)

    def read(self) -> DataFrame:
        """Return the latest record for each key, excluding deleted keys."""
        return self.table.read().filter(~is_tombstone())

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self.table.winners(batch_df), query_id(batch_df), batch_id)
