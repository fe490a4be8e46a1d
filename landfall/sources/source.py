"""The source interface that ingest jobs depend on."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from landfall.config.settings import ProcessingSettings, SourceSettings
from landfall.operators.offsets import Offsets
from landfall.sources.archive import ArchiveSource
from landfall.sources.kafka import KafkaSource


class Source(Protocol):
    """A topic on a broker or in an archive. ``in_order`` is true if offsets increase monotonically."""

    in_order: bool

    def check(self) -> dict:
        """Return topic metadata, or raise ``SourceUnavailable``."""

    def stream(
        self, processing: ProcessingSettings, stored_offsets: Offsets
    ) -> DataFrame:
        """Stream the topic's records. Records up to the table's ``stored_offsets`` may be skipped."""

    def last_offsets(self) -> Offsets:
        """Return the latest offset of each non-empty partition."""

    def skipped_at_start(self) -> Offsets:
        """Return the offsets up to which a new consumer must skip ``stream`` to honor its reset policy."""

    def commit(self, stored_offsets: Offsets) -> None:
        """Commit the table's stored offsets to the source."""


def open_source(spark: SparkSession, source: SourceSettings) -> Source:
    return (
        KafkaSource(spark, source)
        if source.type == "kafka"
        else ArchiveSource(spark, source)
    )
