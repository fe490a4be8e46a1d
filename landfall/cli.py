"""Land message streams in lake tables exactly once, and look after those tables."""

from __future__ import annotations

import argparse
import json
import logging
import os
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from landfall.config.loader import SETTINGS_VARIABLE, load_settings
from landfall.config.settings import StreamSettings
from landfall.errors import ConfigError, IngestError
from landfall.plans import Job, discover_jobs, get_job_options
from landfall.session import build_session
from landfall.streaming import runner

LOG_LEVEL_VARIABLE = "INGEST_LOG_LEVEL"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Results are written to stdout as JSON lines."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(
        os.environ.get(LOG_LEVEL_VARIABLE, "INFO").upper()
    )
    exit_code = 0
    try:
        arguments.command(arguments)
    except* IngestError as error_group:
        for error in error_group.exceptions:
            print(f"landfall: {error}", file=sys.stderr)
        exit_code = 1
    return exit_code


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, summary: str, takes_settings: bool = True
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        if takes_settings:
            subparser.add_argument(
                "settings", nargs="?", help=f"YAML file (default: ${SETTINGS_VARIABLE})"
            )
        return subparser

    add_command("validate", _validate, "check the settings, without starting Spark")
    add_command(
        "check",
        partial(_for_each_stream, runner.check_source),
        "check that every source is there",
    )
    add_command("run", _run, "land all streams until SIGTERM or SIGINT").add_argument(
        "--once",
        action=argparse.BooleanOptionalAction,
        help="land what is waiting and exit (default: only on a scheduled compute backend)",
    )
    add_command(
        "status",
        partial(_for_each_stream, runner.status),
        "show stored offsets and counters",
    )
    add_command(
        "lag",
        partial(_for_each_stream, runner.lag),
        "show how far each table trails its source",
    )
    add_command(
        "compact",
        partial(_for_each_stream, runner.compact_table),
        "merge the tables' small files",
    )
    add_command(
        "unused",
        partial(_for_each_stream, runner.list_unused),
        "list directories that are safe to delete",
    )
    add_command("jobs", _list_jobs, "list the ready-made jobs", takes_settings=False)
    job_parser = add_command(
        "job", _run_job, "run a ready-made job on archived tables", takes_settings=False
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument("data_dir", help="folder that holds the tables")
    job_parser.add_argument(
        "options",
        nargs="*",
        metavar="option=value",
        help="as listed by the jobs command",
    )
    job_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show 20 rows)",
    )
    return parser


def _validate(arguments: argparse.Namespace) -> None:
    for stream in load_settings(arguments.settings).streams:
        _print_report(stream, {"topic": stream.source.topic, "table": stream.sink.path})


def _run(arguments: argparse.Namespace) -> None:
    settings = load_settings(arguments.settings)
    once = settings.is_scheduled if arguments.once is None else arguments.once
    spark = build_session("landfall")
    with _stop_on_signal() as stop_event:
        reports = runner.run_streams(spark, settings.streams, stop_event, once=once)
    for stream, report in zip(settings.streams, reports):
        _print_report(stream, report)


def _for_each_stream(
    action: Callable[[SparkSession, StreamSettings], dict],
    arguments: argparse.Namespace,
) -> None:
    streams = load_settings(arguments.settings).streams
    spark = build_session("landfall")
    for stream in streams:
        _print_report(stream, action(spark, stream))


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        options = "".join(
            f" [{option}={default}]" for option, default in get_job_options(job).items()
        )
        print(f"{name}: {job.__doc__.splitlines()[0]}{options}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    options = dict(_parse_option(job, text) for text in arguments.options)
    result_df = job(build_session(arguments.name), arguments.data_dir, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _parse_option(job: Job, text: str) -> tuple[str, object]:
    """Parse ``option=value``, casting the value to the type of the option's default."""
    name, _, value = text.partition("=")
    try:
        return name, type(get_job_options(job)[name])(value)
    except (KeyError, ValueError):
        raise ConfigError(f"{job.__name__} does not take {text}") from None


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGTERM or SIGINT, and restore the previous handlers on exit."""
    stop_event = threading.Event()
    signals = (signal.SIGTERM, signal.SIGINT)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    ]
    try:
        yield stop_event
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)


def _print_report(stream: StreamSettings, report: dict) -> None:
    print(json.dumps({"stream": stream.name} | report))
