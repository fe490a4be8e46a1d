"""Streaming sources that tests populate manually."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landfall.sources.archive import stream_files
from tests.support.tables import to_arrow


class FileStreamSource:
    """A directory of Parquet files, read as a stream with one micro-batch per call to ``add``."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "kafka_records"
    ) -> None:
        folder.mkdir()
        self.folder = folder
        self._spark = spark
        self._table = table
        self._clock = int(time.time())

    def add(self, rows: Iterable[Mapping]) -> None:
        self._clock += 1
        staging_path = self.folder / "_draft"
        pq.write_table(to_arrow(self._table, rows), staging_path)
        os.utime(staging_path, (self._clock, self._clock))
        staging_path.rename(self.folder / f"{self._clock}.parquet")

    def stream(self) -> DataFrame:
        return stream_files(self._spark, str(self.folder), self._table, max_files=1)
