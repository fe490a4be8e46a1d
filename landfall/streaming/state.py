"""Run stateful streaming queries and persist their output to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.session import defaults, is_local
from landfall.sinks.keyed import KeyedTable

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

REVISION_COLUMN = "revision"


def start_query(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval_ms: int | None = None,
) -> StreamingQuery:
    """Start ``stream_df``'s writer on the available data, or trigger every ``interval_ms`` until stopped."""
    if interval_ms is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
    spark = stream_df.sparkSession
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # The checkpoint permanently fixes one state store per shuffle partition; 200 is too many locally.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with defaults(spark, settings):
        return writer.start(checkpointLocation=checkpoint_path)


def query_id(batch_df: DataFrame) -> str:
    """Return the query ID from inside ``foreachBatch``. It changes exactly when batch IDs reset."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


class StateTable:
    """A streaming aggregate materialized to a table that can be read after every batch.

    A batch writes only the rows it changed, so its cost does not grow with the state. Each row records
    the ``revision`` that wrote it; include that column in ``key`` to retain history.
    """

    def __init__(self, aggregate_df: DataFrame, key: Sequence[str], path: str) -> None:
        self._aggregate = aggregate_df
        self._table = KeyedTable(aggregate_df.sparkSession, path, key, REVISION_COLUMN)

    def start(self, interval_ms: int | None = None) -> StreamingQuery:
        self._table.create_if_absent(_with_revision(self._aggregate, 0).schema)
        writer = self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._publish
        )
        return start_query(self._aggregate, writer, self._table.checkpoint, interval_ms)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read()

    def _publish(self, changes_df: DataFrame, batch_id: int) -> None:
        versioned_df = _with_revision(changes_df, self._table.version())
        if not self._table.merge(versioned_df, query_id(changes_df), batch_id):
            # A replayed batch must still be evaluated so that Spark can commit its state.
            changes_df.write.format("noop").mode("append").save()


def _with_revision(df: DataFrame, revision: int) -> DataFrame:
    return df.withColumn(REVISION_COLUMN, F.lit(revision).cast("long"))
