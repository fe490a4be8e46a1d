"""Deduplicate a stream's messages, including duplicates that arrive late or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.records import POSITION_COLUMNS
from landfall.operators.layouts import ProjectionLayout
from landfall.sinks.table import Table
from landfall.streaming.landing import LandingSink
from landfall.streaming.state import start_query

_WRITER_NAME = "first-deliveries"


def drop_recent_duplicates(records: DataFrame, watermark_delay: str) -> DataFrame:
    """Deduplicate a stream by topic, partition and offset within ``watermark_delay``, such as ``1 hour``.

    This works in any streaming query, at the cost of one state entry per tracked message. The
    watermark uses processing time, so messages with old or missing timestamps are not dropped.
    """
    watermarked_df = records.withColumn(
        "_read_at", F.current_timestamp()
    ).withWatermark("_read_at", watermark_delay)
    return watermarked_df.dropDuplicatesWithinWatermark(POSITION_COLUMNS).drop(
        "_read_at"
    )


class DeduplicatingSink:
    """Appends each message to ``table`` once, in the first micro-batch that contains it.

    Tombstones are written too. Deduplication state is kept in the table's receipts (offset bitmaps,
    see ``intake``), so duplicates can be arbitrarily late and stored rows are never re-read.
    """

    def __init__(self, table: Table) -> None:
        self.table = table

    def start(
        self, records: DataFrame, interval_ms: int | None = None
    ) -> StreamingQuery:
        """Start a query that processes the available data, or triggers every ``interval_ms`` until stopped."""
        landing = LandingSink(
            self.table,
            ProjectionLayout(*records.columns, tombstones=True),
            _WRITER_NAME,
        )
        landing.open(records)
        writer = records.writeStream.foreachBatch(
            lambda batch_df, _batch_id: landing.store(batch_df)
        )
        return start_query(
            records, writer, f"{self.table.path}/_checkpoint", interval_ms
        )
