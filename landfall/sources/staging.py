"""Stage a batch DataFrame on shared storage so that it can be streamed in several micro-batches.

Staging is a single write with no shuffle. The staged files are deleted when the context exits.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.records import PARTITION
from landfall.operators.joins import join_lookup
from landfall.storage import HadoopStore
from landfall.workspace import scratch_folder

POLL_COLUMN = "poll"

# Accuracy for percentile_approx: polls are equal in size up to a relative error of 1 / accuracy.
_PERCENTILE_ACCURACY = 200


class StagedPolls:
    """Feeds staged rows to a file ``stream``, one poll directory at a time."""

    def __init__(self, rows: DataFrame, base_dir: str) -> None:
        self._store = HadoopStore(rows.sparkSession, base_dir)
        self._staged = f"{base_dir}/staged"
        self._inbox = f"{base_dir}/inbox"
        rows.write.partitionBy(POLL_COLUMN).parquet(self._staged)
        name_parts = (
            name.partition("=") for name in self._store.children(self._staged)
        )
        self.waiting = sorted(
            int(poll_id) for column, _, poll_id in name_parts if column == POLL_COLUMN
        )
        self._store.make_folder(self._inbox)
        reader = rows.sparkSession.readStream.schema(rows.drop(POLL_COLUMN).schema)
        self.stream = reader.parquet(self._inbox, recursiveFileLookup=True)

    def deliver(self, count: int = 1) -> None:
        """Move up to ``count`` pending polls into the stream's input directory."""
        for poll_id in self.waiting[:count]:
            self._store.rename(
                f"{self._staged}/{POLL_COLUMN}={poll_id}", f"{self._inbox}/{poll_id}"
            )
        del self.waiting[:count]

    def arrivals(self, count: int = 1) -> Iterator[DataFrame]:
        """Deliver ``count`` polls at a time, yielding the stream after each delivery and at least once."""
        while True:
            self.deliver(count)
            yield self.stream
            if not self.waiting:
                return


@contextmanager
def staged_polls(rows: DataFrame) -> Iterator[StagedPolls]:
    """Stage ``rows`` in a temporary directory, partitioned by the integer ``poll`` column."""
    with scratch_folder(rows.sparkSession) as tmp_dir:
        yield StagedPolls(rows, tmp_dir)


@contextmanager
def rate_limited(rows: DataFrame, max_batch_rows: int) -> Iterator[DataFrame]:
    """Stream ``rows`` in arbitrary order, capping each batch at ``max_batch_rows`` rows and one file per core."""
    spark = rows.sparkSession
    max_files = max(min(spark.sparkContext.defaultParallelism, max_batch_rows), 1)
    with scratch_folder(spark) as tmp_dir:
        rows.write.option("maxRecordsPerFile", max_batch_rows // max_files).parquet(
            f"{tmp_dir}/inbox"
        )
        yield spark.readStream.schema(rows.schema).option(
            "maxFilesPerTrigger", max_files
        ).parquet(f"{tmp_dir}/inbox")


def assign_polls_by_offset(records: DataFrame, polls: int) -> DataFrame:
    """Add a ``poll`` column that mimics a broker by splitting each partition evenly in offset order."""
    quantiles = F.percentile_approx(
        "msg_offset",
        [(poll + 1) / polls for poll in range(polls)],
        _PERCENTILE_ACCURACY,
    )
    bounds_df = records.groupBy(*PARTITION).agg(quantiles.alias("_cuts"))
    above_bound_flags = (
        (F.col("msg_offset") > F.col("_cuts")[i]).cast("int") for i in range(polls - 1)
    )
    joined_df = join_lookup(records, bounds_df, PARTITION, spread="msg_offset")
    return joined_df.select(
        *records.columns, sum(above_bound_flags, F.lit(0)).alias(POLL_COLUMN)
    )


def assign_polls_round_robin(rows: DataFrame, polls: int) -> DataFrame:
    """Add a round-robin ``poll`` column, which also spreads a message's duplicates across polls."""
    return rows.withColumn(POLL_COLUMN, F.monotonically_increasing_id() % polls)
