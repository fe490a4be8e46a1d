"""Read and validate YAML settings."""

from __future__ import annotations

import dataclasses
import os
import re
import typing
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import yaml

from landfall.config.settings import (
    CODECS,
    ProcessingSettings,
    Settings,
    SinkSettings,
    SourceSettings,
    StreamSettings,
    OffsetMigrationSettings,
    WriteMode,
)
from landfall.config.types import parse_field
from landfall.errors import ConfigError
from landfall.operators.layouts import DeclaredLayout

SETTINGS_VARIABLE = "INGEST_CONFIG"
SOURCE_TYPES = ("kafka", "files", "shard_files")
SINK_TYPES = ("parquet", "delta")


class _TaggedYamlLoader(yaml.SafeLoader):
    """YAML loader that parses a tagged value such as ``!list int64`` as the mapping ``{list: int64}``."""

    def construct_tagged(self, tag: str, node: yaml.Node) -> dict:
        if isinstance(node, yaml.MappingNode):
            return {tag: self.construct_mapping(node, deep=True)}
        if isinstance(node, yaml.SequenceNode):
            return {tag: self.construct_sequence(node, deep=True)}
        return {tag: self.construct_scalar(node)}


_TaggedYamlLoader.add_multi_constructor("!", _TaggedYamlLoader.construct_tagged)


def load_settings(
    path: str | Path | None = None, variables: Mapping[str, str] = os.environ
) -> Settings:
    """Load settings from ``path``, or from the ``INGEST_CONFIG`` variable if no path is given."""
    if path is None:
        if SETTINGS_VARIABLE not in variables:
            raise ConfigError(
                f"name a settings file or put its text in {SETTINGS_VARIABLE}"
            )
        return parse_settings(variables[SETTINGS_VARIABLE], variables)
    try:
        return parse_settings(Path(path).read_text(encoding="utf-8"), variables)
    except OSError as error:
        raise ConfigError(f"cannot read settings: {error}") from error


def parse_settings(text: str, variables: Mapping[str, str] = os.environ) -> Settings:
    """Parse settings from a YAML document, rejecting the whole document if any stream is invalid.

    ``${NAME}`` in a value is substituted from ``variables`` after parsing, so secrets can contain
    any character. Only ``backend`` is read from ``compute``, because ``spark-submit`` determines
    where a job runs.
    """
    try:
        document = _parse_mapping(yaml.load(text, _TaggedYamlLoader), "the settings")
    except yaml.YAMLError as error:
        raise ConfigError(f"the settings are not valid YAML: {error}") from error
    entries = document.get("streams")
    if not isinstance(entries, list) or not entries:
        raise ConfigError("the settings list no streams")
    streams = tuple(
        _parse_stream(_expand_variables(entry, variables)) for entry in entries
    )
    validate(streams)
    backend = _parse_mapping(document.get("compute", {}), "compute").get(
        "backend", Settings.backend
    )
    return _build_settings(Settings, {"streams": streams, "backend": backend})


def validate(streams: Sequence[StreamSettings]) -> None:
    """Validate the streams, raising a single ``ConfigError`` that lists all errors found."""
    errors = [
        f"{stream.name}: {error}"
        for stream in streams
        for error in _find_validation_errors(stream)
    ]
    if len({stream.name for stream in streams}) < len(streams):
        errors.append("stream names must differ")
    if len(
        {(s.sink.path, s.source.consumer_group, s.source.topic) for s in streams}
    ) < len(streams):
        errors.append("streams of one topic and consumer group need different tables")
    if errors:
        raise ConfigError("; ".join(errors))


def _find_validation_errors(stream: StreamSettings) -> Iterator[str]:
    source = stream.source
    processing = stream.processing
    sink = stream.sink
    for name in stream.blank_essentials():
        yield f"{name} is empty"
    if not sink.path:
        yield "the sink's path is empty"
    for name, value, allowed in (
        ("source type", source.type, SOURCE_TYPES),
        ("auto_offset_reset", source.auto_offset_reset, ("earliest", "latest")),
        ("compression_type", processing.compression_type or "snappy", CODECS),
        ("sink type", sink.type, SINK_TYPES),
    ):
        if value not in allowed:
            yield f"{name} must be one of {', '.join(allowed)}"
    for name, columns in (
        ("table_schema", [field.name for field in sink.table_schema]),
        ("partition_columns", sink.partition_columns),
    ):
        if len({column.lower() for column in columns if column}) < len(columns):
            yield f"{name} holds an empty or repeated name"
    if sink.table_schema:
        try:
            DeclaredLayout(sink.table_schema, sink.partition_columns)
        except ConfigError as error:
            yield str(error)
    if sink.overwrite_schema and sink.write_mode is not WriteMode.OVERWRITE:
        yield "overwrite_schema needs write_mode overwrite"
    if processing.batch_size > processing.max_batch_size:
        yield "batch_size exceeds max_batch_size"
    if not source.max_batch_bytes:
        yield "max_batch_bytes must be positive"
    if processing.dead_letter_topic and source.type != "kafka":
        yield "dead_letter_topic needs a kafka source"
    if (source.sasl_username is None) != (source.sasl_password is None):
        yield "sasl_username and sasl_password go together"


def _parse_stream(entry: object) -> StreamSettings:
    entry = _parse_mapping(entry, "a stream")
    processing = _parse_mapping(entry.get("processing", {}), "processing")
    sections = {
        "source": _build_settings(
            SourceSettings, _flatten_typed_options(entry.get("source"), "source")
        ),
        "processing": _build_settings(ProcessingSettings, processing),
        "sink": _parse_sink(_flatten_typed_options(entry.get("sink"), "sink")),
    }
    if "take_over" in entry:
        sections["take_over"] = _build_settings(
            OffsetMigrationSettings, _parse_mapping(entry["take_over"], "take_over")
        )
    return _build_settings(StreamSettings, entry | sections)


def _parse_sink(options: dict) -> SinkSettings:
    if "format" in options:
        options["type"] = options.pop("format")
    try:
        options["write_mode"] = WriteMode(options.get("write_mode", WriteMode.APPEND))
    except ValueError as error:
        raise ConfigError(
            f"write_mode must be one of {', '.join(WriteMode)}"
        ) from error
    for name, parse in (("table_schema", parse_field), ("partition_columns", str)):
        items = options.get(name, [])
        if not isinstance(items, list):
            raise ConfigError(f"{name} must be a list")
        options[name] = tuple(parse(item) for item in items)
    return _build_settings(SinkSettings, options)


def _flatten_typed_options(section: object, section_name: str) -> dict:
    """Flatten a section's ``type`` and nested ``options`` into a single dict."""
    section = _parse_mapping(section, section_name)
    return (
        _parse_mapping(section.pop("options", None), f"{section_name} options")
        | section
    )


def _parse_mapping(value: object, section_name: str) -> dict:
    """Validate that ``value`` is a mapping and drop its null entries so that defaults apply."""
    if not isinstance(value, Mapping):
        raise ConfigError(f"{section_name} must be a mapping")
    return {key: item for key, item in value.items() if item is not None}


def _build_settings(settings_class: type, values: dict):
    """Instantiate a settings class. Error messages include only keys, because values can be secrets."""
    type_hints = typing.get_type_hints(settings_class)
    for name, value in values.items():
        if name not in type_hints:
            raise ConfigError(f"unknown setting {name}")
        if not isinstance(value, tuple) and not isinstance(value, type_hints[name]):
            raise ConfigError(f"{name} has the wrong type")
        if isinstance(value, int) and value < 0:
            raise ConfigError(f"{name} must not be negative")
    for field in dataclasses.fields(settings_class):
        if field.default is dataclasses.MISSING and field.name not in values:
            raise ConfigError(f"{field.name} is missing")
    return settings_class(**values)


def _expand_variables(value: object, variables: Mapping[str, str]) -> object:
    if isinstance(value, Mapping):
        return {key: _expand_variables(item, variables) for key, item in value.items()}
    if isinstance(value, list):
        return [_expand_variables(item, variables) for item in value]
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: variables[match[1]], value)
    except KeyError as error:
        raise ConfigError(f"the variable {error.args[0]} is not set") from None
