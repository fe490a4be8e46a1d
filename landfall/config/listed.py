"""Streams configured in a ``stream_specs`` table instead of a settings file."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from landfall.config.settings import (
    CODECS,
    ProcessingSettings,
    SinkSettings,
    SourceSettings,
    StreamSettings,
    WriteMode,
)
from landfall.config.types import Field, StructOf, declare_field
from landfall.operators.layouts import RAW_TEXT_FIELDS, DeclaredLayout

_REQUIRED_SETTINGS = ("bootstrap_servers", "topic", "sink_table", "table_schema")


@dataclass(frozen=True)
class ListedStream:
    """A ``stream_specs`` row. ``refused`` is true if any stream in its config lacks a required setting."""

    spec: Row
    refused: bool

    @property
    def partition_columns(self) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(
                key for key in self.spec.partition_columns or () if key is not None
            )
        )

    def raw_fields(self) -> tuple[Field, ...]:
        """Return the standard raw fields as nullable, prefixing names that collide with a partition column."""

        def resolve_column_name(name: str) -> str:
            return f"record_{name}" if name in self.partition_columns else name

        return tuple(
            Field(resolve_column_name(f.name), f.type, metadata={"record_part": f.name})
            for f in RAW_TEXT_FIELDS
        )

    def declared_fields(self) -> tuple[Field, ...]:
        """Return the stream's declared fields. Raise ``ConfigError`` if they are not a valid table schema."""
        fields = tuple(
            declare_field(
                entry.field_name or "", entry.data_type, entry.is_nullable is not False
            )
            for entry in self.spec.table_schema
            if entry is not None
        )
        DeclaredLayout(StructOf(fields).fields, self.partition_columns)
        return fields

    def over_archive(
        self, records_path: str, table_path: str, fields: Sequence[Field]
    ) -> StreamSettings:
        """Build settings to ingest the stream's topic from archived records into a table with ``fields``."""
        spec = self.spec
        return StreamSettings(
            name=spec.stream_name,
            source=SourceSettings(
                type="files",
                path=records_path,
                topic=spec.topic,
                consumer_group=spec.consumer_group,
            ),
            processing=ProcessingSettings(
                max_retries=max(spec.max_retries, 0),
                enable_compression=spec.enable_compression,
                compression_type=(
                    spec.compression_type if spec.compression_type in CODECS else None
                ),
            ),
            sink=SinkSettings(
                path=table_path,
                table_name=spec.sink_table,
                table_schema=tuple(fields),
                partition_columns=self.partition_columns,
                write_mode=WriteMode(
                    spec.write_mode if spec.write_mode in WriteMode else "append"
                ),
            ),
        )


def list_streams(specs_df: DataFrame) -> list[ListedStream]:
    """Return all streams sorted by id. Collecting is safe: the config table has one row per query."""
    rows = sorted(specs_df.collect(), key=lambda row: row.stream_id)
    invalid_configs = {
        row.config_name
        for row in rows
        if not all(row[name] for name in _REQUIRED_SETTINGS)
    }
    return [ListedStream(row, row.config_name in invalid_configs) for row in rows]
