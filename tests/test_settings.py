"""Reading and validating settings. All logins here are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
import yaml

from landfall.config.loader import load_settings, parse_settings
from landfall.config.settings import ProcessingSettings, WriteMode
from landfall.config.types import ALIASES, SCALAR_STORAGE, build_schema, parse_type
from landfall.errors import ConfigError

EXAMPLE = Path(__file__).parents[1] / "examples" / "broker_to_s3.yaml"
LOGIN = {"KAFKA_USERNAME": "nobody", "KAFKA_PASSWORD": "made: up #{'\"}"}


def stream(
    name: str = "s", source: dict | None = None, sink: dict | None = None, **processing
) -> dict:
    usual_source = {
        "bootstrap_servers": "broker.example:9092",
        "topic": "t",
        "consumer_group": "g",
    }
    usual_sink = {
        "path": "/lake/t",
        "table_name": "t",
        "table_schema": [field("payload", "utf8")],
    }
    return {
        "name": name,
        "source": {"type": "kafka", "options": usual_source | (source or {})},
        "processing": processing,
        "sink": {"type": "parquet", "options": usual_sink | (sink or {})},
    }


def field(name: str, data_type: object, **more: object) -> dict:
    return {"name": name, "data_type": data_type, **more}


def document(*streams: dict, **more: object) -> str:
    return yaml.safe_dump({"streams": list(streams), **more})


def test_example_file_loads_and_keeps_its_password_out_of_sight():
    (loaded,) = load_settings(EXAMPLE, LOGIN).streams
    assert loaded.source.sasl_password == LOGIN["KAFKA_PASSWORD"]
    assert "made" not in repr(loaded)
    assert loaded.sink.partition_columns == ("order_date", "country")
    assert loaded.processing.codec == "zstd"


def test_settings_come_from_the_environment_without_a_file():
    assert (
        load_settings(None, {"INGEST_CONFIG": document(stream("from-env"))})
        .streams[0]
        .name
        == "from-env"
    )
    with pytest.raises(ConfigError, match="INGEST_CONFIG"):
        load_settings(None, {})


def test_missing_file_and_unset_variable_are_named(tmp_path):
    with pytest.raises(ConfigError, match="absent.yaml"):
        load_settings(tmp_path / "absent.yaml")
    with pytest.raises(ConfigError, match="KAFKA_USERNAME"):
        load_settings(EXAMPLE, {})


def test_defaults():
    (loaded,) = parse_settings(document(stream(compression_type=None))).streams
    processing = loaded.processing
    assert (processing.batch_size, processing.batch_timeout_ms) == (1000, 30_000)
    assert (processing.max_retries, processing.retry_delay_ms) == (3, 1000)
    assert (processing.codec, processing.checkpoint_interval_ms) == ("snappy", 60_000)
    assert (loaded.source.auto_offset_reset, loaded.sink.write_mode) == (
        "earliest",
        WriteMode.APPEND,
    )


def test_compression_off_beats_a_named_codec():
    assert (
        ProcessingSettings(enable_compression=False, compression_type="zstd").codec
        == "uncompressed"
    )


@pytest.mark.parametrize(
    ("backend", "is_scheduled"), [("lambda", True), ("container", False)]
)
def test_compute_backend_decides_whether_a_run_exits(backend, is_scheduled):
    compute = {"backend": backend, "options": {"tags": {"team": "lake"}}}
    assert (
        parse_settings(document(stream(), compute=compute)).is_scheduled is is_scheduled
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("streams: [", "not valid YAML"),
        ("- 1", "must be a mapping"),
        (document(), "no streams"),
        (
            document(stream(source={"bootstrap_servers": ""})),
            "bootstrap_servers is empty",
        ),
        (document(stream(source={"topic": ""})), "topic is empty"),
        (document(stream(source={"topic": None})), "topic is missing"),
        (document(stream(source={"topik": "t"})), "unknown setting topik"),
        (
            document(stream(source={"auto_offset_reset": "LATEST"})),
            "auto_offset_reset must be",
        ),
        (document(stream(source={"sasl_username": "nobody"})), "go together"),
        (document(stream(sink={"table_name": ""})), "table_name is empty"),
        (document(stream(sink={"table_schema": []})), "table_schema is empty"),
        (document(stream(sink={"write_mode": "upsert"})), "write_mode must be"),
        (document(stream(sink={"format": "orc"})), "sink type must be"),
        (
            document(stream(sink={"overwrite_schema": True})),
            "needs write_mode overwrite",
        ),
        (document(stream(sink={"partition_columns": ["a", "A"]})), "repeated name"),
        (
            document(stream(sink={"partition_columns": ["payload"]})),
            "besides its partition columns",
        ),
        (document(stream(batch_size="many")), "batch_size has the wrong type"),
        (document(stream(max_retries=-1)), "must not be negative"),
        (document(stream(compression_type="zip")), "compression_type must be"),
        (
            document(stream("a"), stream("a", sink={"path": "/other"})),
            "names must differ",
        ),
        (document(stream("a"), stream("b")), "need different tables"),
    ],
    ids=lambda value: value if len(value) < 40 else "",
)
def test_bad_settings_are_refused(text, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_settings(text)


def test_one_error_lists_the_problems_of_all_streams():
    text = document(
        stream("a", source={"topic": ""}), stream("b", sink={"table_name": ""})
    )
    with pytest.raises(ConfigError, match="a: topic is empty; b: table_name is empty"):
        parse_settings(text)


@pytest.mark.parametrize("name", [*SCALAR_STORAGE, *ALIASES])
def test_every_scalar_type_has_storage(name):
    assert parse_type(name).storage() == SCALAR_STORAGE[ALIASES.get(name, name)]


def test_text_mapping_and_tag_spell_the_same_type():
    text = "map<utf8,list<struct<price:decimal128(18,2),n:u_int8>>>"
    members = [
        field("price", {"decimal128": {"precision": 18, "scale": 2}}),
        field("n", "uint8"),
    ]
    mapping = {"map": {"key": "utf8", "value": {"list": {"struct": members}}}}
    tagged = document(stream(sink={"table_schema": [field("x", "TYPE")]})).replace(
        "TYPE", "!list long"
    )
    assert parse_type(mapping) == parse_type(text)
    assert str(parse_type(text)) == text
    assert parse_settings(tagged).streams[0].sink.table_schema[0].type == parse_type(
        "list<int64>"
    )


@pytest.mark.parametrize(
    "declared",
    [
        7,
        "text",
        "list<>",
        "decimal128(39,0)",
        "decimal128(5,-1)",
        "map<list<int>,int>",
        "struct<a:int,A:int>",
    ],
)
def test_impossible_types_are_refused(declared):
    with pytest.raises(ConfigError):
        parse_type(declared)


def test_schema_keeps_nullability_and_metadata():
    declared = [field("id", "u_int64", nullable=False, metadata={"unit": "count"})]
    sink = (
        parse_settings(document(stream(sink={"table_schema": declared})))
        .streams[0]
        .sink
    )
    (column,) = build_schema(sink.table_schema)
    assert column.simpleString() == "id:decimal(20,0)"
    assert (column.nullable, column.metadata) == (False, {"unit": "count"})
