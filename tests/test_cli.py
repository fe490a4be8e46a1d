"""End-to-end CLI tests, from settings file to output table."""

from __future__ import annotations

import json
import os
import signal

import pytest
import yaml

from landfall import cli
from landfall.plans import discover_jobs
from landfall.streaming import configured
from tests.support.streams import FileStreamSource
from tests.support.tables import assert_same_rows, record, write_tables


@pytest.fixture
def landfall(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and parses its JSON Lines output."""
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_cli(*args):
        assert cli.main([str(arg) for arg in args]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


@pytest.fixture
def settings(tmp_path, inbox, table):
    """Return a function that writes a settings file for ``inbox``, with optional source option overrides."""

    def write_settings(source_type="files", **overrides):
        source_options = {
            "path": str(inbox.folder),
            "topic": "events",
            "consumer_group": "lake",
        } | overrides
        sink_options = {
            "path": table.path,
            "database_name": "cli",
            "table_name": "events-raw",
            "table_schema": [{"name": "kafka_offset", "data_type": "utf8"}],
        }
        stream = {
            "name": "events",
            "source": {"type": source_type, "options": source_options},
            "processing": {"checkpoint_interval_ms": 10},
            "sink": {"type": "parquet", "options": sink_options},
        }
        path = tmp_path / "settings.yaml"
        path.write_text(
            yaml.safe_dump({"compute": {"backend": "scheduled"}, "streams": [stream]})
        )
        return path

    return write_settings


def test_validate_check_run_compact_and_status(spark, landfall, settings, inbox):
    for offset in range(3):
        inbox.add([record(offset), record(offset, topic="other")])
    path = settings(max_batch_files=1)
    assert landfall("validate", path)[0]["topic"] == "events"
    assert landfall("check", path) == [{"stream": "events", "path": str(inbox.folder)}]
    (report,) = landfall("run", path)
    assert (report["outcome"], report["batches_processed"]) == ("created", 3)
    assert landfall("compact", path) == [{"stream": "events", "rewritten_folders": 1}]
    assert landfall("unused", path) == [{"stream": "events", "unused": []}]
    assert landfall("status", path)[0]["offsets"] == {"0": 2}
    assert_same_rows(spark.table("cli.events_raw"), [("0",), ("1",), ("2",)])


def test_lag_counts_uncommitted_offsets(landfall, settings, inbox):
    inbox.add([record(0)])
    landfall("run", settings())
    inbox.add([record(5), record(0, partition_id=1)])
    assert landfall("lag", settings()) == [
        {"stream": "events", "lag": {"0": 5, "1": None}}
    ]


def test_offset_reset_latest_skips_existing_records_on_first_run(
    landfall, settings, inbox, table
):
    for offset in range(3):
        inbox.add([record(offset)])
        landfall("run", settings(auto_offset_reset="latest"))
    assert_same_rows(table.read(), [("1",), ("2",)])


def test_sharded_source_preserves_sequence_number_precision(
    spark, landfall, settings, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "shards", "shard_records")
    sequence_number = "9" * 56
    source.add(
        [
            {
                "shard_stream": "events",
                "shard_id": "shard-1",
                "sequence_number": sequence_number,
                "payload": b"",
            }
        ]
    )
    (report,) = landfall("run", settings("shard_files", path=str(source.folder)))
    assert report["offsets"] == {"shard-1": sequence_number}


def test_sigterm_stops_continuous_run_gracefully(
    landfall, settings, inbox, monkeypatch
):
    def send_sigterm_after_commit(_name, progress):
        if progress.offsets:
            os.kill(os.getpid(), signal.SIGTERM)

    monkeypatch.setattr(configured, "_log_counters", send_sigterm_after_commit)
    inbox.add([record(0)])
    assert landfall("run", settings(), "--no-once")[0]["offsets"] == {"0": 0}


def test_errors_print_one_line_and_exit_with_code_one(
    landfall, settings, tmp_path, capsys
):
    assert cli.main(["run", str(settings(path=str(tmp_path / "nowhere")))]) == 1
    assert cli.main(["validate", str(settings(topic=""))]) == 1
    assert capsys.readouterr().err.splitlines()[-2:] == [
        f"landfall: there is nothing at {tmp_path}/nowhere",
        "landfall: events: topic is empty",
    ]


def test_builtin_job_accepts_options_and_writes_output(spark, landfall, tmp_path):
    write_tables(tmp_path, {"kafka_records": map(record, range(5))})
    landfall(
        "job",
        "ingest_metrics",
        tmp_path,
        "batch_size=2",
        "--output",
        tmp_path / "result",
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(
        result_df.select("topic", "total_messages", "batches_processed"),
        [("events", 5, 3)],
    )


@pytest.mark.parametrize("option", ["batch_size=many", "size=2"])
def test_rejects_invalid_job_option(capsys, option):
    assert cli.main(["job", "ingest_metrics", "anywhere", option]) == 1
    assert f"does not take {option}" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    assert cli.main(["jobs"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
