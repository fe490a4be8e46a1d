"""Source, processing and sink settings for streams."""

from __future__ import annotations

from dataclasses import dataclass, field
from enum import StrEnum

from landfall.config.types import Field

CODECS = ("gzip", "snappy", "lz4", "zstd")
# Compute backends that trigger runs on a schedule. All others run continuously until stopped.
SCHEDULED_BACKENDS = ("scheduled", "lambda")
MAX_BATCH_BYTES = 8 << 30


class WriteMode(StrEnum):
    """Behavior when the target table already exists on a stream's first run."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    ERROR_IF_EXISTS = "error_if_exists"
    IGNORE = "ignore"


@dataclass(frozen=True, kw_only=True)
class SourceSettings:
    """Settings to read a topic from a broker (``kafka``) or an archive at ``path`` (``files``, ``shard_files``).

    Each archive batch reads pending files up to ``max_batch_bytes`` in total, or up to
    ``max_batch_files`` if set. Records in the files may be in any order.
    """

    type: str = "kafka"
    topic: str
    consumer_group: str
    bootstrap_servers: str = ""
    path: str = ""
    security_protocol: str | None = None
    sasl_mechanisms: str | None = None
    sasl_username: str | None = None
    sasl_password: str | None = field(default=None, repr=False)
    ssl_ca_location: str | None = None
    auto_offset_reset: str = "earliest"
    session_timeout_ms: int = 6000
    heartbeat_interval_ms: int | None = None
    max_poll_records: int | None = None
    max_batch_files: int | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES


@dataclass(frozen=True, kw_only=True)
class ProcessingSettings:
    """Batching, retry and compression settings.

    A Kafka batch waits up to ``batch_timeout_ms`` for ``batch_size`` messages
    and reads at most ``max_batch_size`` messages.
    """

    batch_size: int = 1000
    batch_timeout_ms: int = 30_000
    max_batch_size: int = 100_000_000
    max_retries: int = 3
    retry_delay_ms: int = 1000
    dead_letter_topic: str | None = None
    enable_compression: bool = True
    compression_type: str | None = None
    enable_metrics: bool = True
    checkpoint_interval_ms: int = 60_000

    @property
    def codec(self) -> str:
        """The Parquet codec derived from ``enable_compression`` and ``compression_type``."""
        return (
            (self.compression_type or "snappy")
            if self.enable_compression
            else "uncompressed"
        )


@dataclass(frozen=True, kw_only=True)
class SinkSettings:
    """Settings for a stream's target table: ``parquet`` (requires only Spark) or ``delta``.

    The table is registered in the catalog if ``database_name`` is set.
    """

    type: str = "parquet"
    path: str
    table_name: str
    table_schema: tuple[Field, ...]
    partition_columns: tuple[str, ...] = ()
    database_name: str | None = None
    catalog_name: str | None = None
    region: str | None = None
    write_mode: WriteMode = WriteMode.APPEND
    merge_schema: bool = False
    overwrite_schema: bool = False
    target_file_rows: int | None = None


@dataclass(frozen=True, kw_only=True)
class OffsetMigrationSettings:
    """Settings for migrating offsets from the table's previous writer on a stream's first run.

    ``log_path`` holds the transaction entries of the old log, in which ``writer`` stored each partition's
    last offset as ``<writer>-<partition>``. ``table`` and ``writer`` default to the stream's table and
    consumer group.
    """

    log_path: str
    table: str | None = None
    writer: str | None = None


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    name: str
    source: SourceSettings
    sink: SinkSettings
    processing: ProcessingSettings = ProcessingSettings()
    take_over: OffsetMigrationSettings | None = None

    def blank_essentials(self) -> list[str]:
        """Return the names of required settings that are empty."""
        location_key = "bootstrap_servers" if self.source.type == "kafka" else "path"
        required_settings = {
            location_key: getattr(self.source, location_key),
            "topic": self.source.topic,
            "table_name": self.sink.table_name,
            "table_schema": self.sink.table_schema,
        }
        return [name for name, value in required_settings.items() if not value]


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Top-level configuration from a settings file."""

    streams: tuple[StreamSettings, ...]
    backend: str = "container"

    @property
    def is_scheduled(self) -> bool:
        """Whether a run should ingest the available data and exit."""
        return self.backend in SCHEDULED_BACKENDS
