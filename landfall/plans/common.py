"""Helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import SchemaMismatch, VerificationFailed
from landfall.functions.columns import null_to_zero
from landfall.functions.records import POSITION_COLUMNS, byte_count, decode_utf8_lossy
from landfall.operators.layouts import RAW_TEXT_FIELDS, DeclaredLayout
from landfall.sinks.table import Table
from landfall.sources.archive import Archive
from landfall.streaming.job import IngestJob
from landfall.streaming.landing import LandingSink
from landfall.workspace import new_workspace_path

PAYMENT_PARTITION_COLUMNS = ("transaction_date", "currency")
MESSAGE_COLUMNS = [*POSITION_COLUMNS, "msg_ts", "payload"]


def start_of_utc_day(day: str) -> datetime:
    """Return midnight UTC for a date given as ``yyyy-MM-dd``."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def payload_text() -> Column:
    return decode_utf8_lossy("payload").alias("payload")


def control_totals() -> list[Column]:
    """Return row count and payload size aggregates for checking a table's completeness."""
    return [
        F.count("*").alias("row_count"),
        null_to_zero(F.sum(byte_count())).alias("payload_bytes"),
    ]


def target_rows_per_file(df: DataFrame) -> int:
    """Return the target rows per file: 1/200 of the row count, rounded up, with a minimum of 500."""
    return max(500, -(-df.count() // 200))


def create_temp_table(spark: SparkSession, label: str, **options) -> Table:
    return Table(spark, new_workspace_path(spark, label), **options)


def raw_payments_layout() -> DeclaredLayout:
    return DeclaredLayout(RAW_TEXT_FIELDS, PAYMENT_PARTITION_COLUMNS)


def create_landed_payments_table(spark: SparkSession, data_dir: str) -> Table:
    """Copy previously ingested rows into a partitioned table that a job can modify."""
    table = create_temp_table(spark, "payments-raw")
    landed = Archive(spark, data_dir).table("landed_rows").drop("file_path")
    table.append(landed, partition_by=PAYMENT_PARTITION_COLUMNS)
    return table


def without_checkpoint(records: DataFrame, landing: LandingSink) -> IngestJob:
    """Build a job with a fresh checkpoint, so it replays ``records`` and relies only on the table's stored offsets."""
    return IngestJob(
        records,
        landing,
        checkpoint=new_workspace_path(records.sparkSession, "checkpoint"),
    )


def assert_idempotent(table: Table, rerun: Callable[[], object]) -> None:
    """Call ``rerun`` and raise if it commits a new table version."""
    version = table.snapshot().version
    rerun()
    if table.snapshot().version != version:
        raise VerificationFailed(f"a second run changed {table.path}")


@contextmanager
def expect_refusal(table: Table) -> Iterator[None]:
    """Verify that the block raises ``SchemaMismatch`` and leaves the table version unchanged."""
    version = table.snapshot().version
    try:
        yield
    except SchemaMismatch:
        if table.snapshot().version == version:
            return
    raise VerificationFailed(f"{table.path} took a write that it should have refused")
