"""Run a streaming ingest job, either once (for a scheduler) or continuously until stopped."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import KW_ONLY, dataclass, field
from typing import TypeVar
from urllib.parse import quote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from landfall.functions.error_policy import get_retry_delay_ms
from landfall.functions.records import POSITION_COLUMNS
from landfall.storage import HadoopStore
from landfall.streaming.landing import LandingSink, WriteModeOutcome
from landfall.workspace import scratch_folder

Result = TypeVar("Result")

log = logging.getLogger(__name__)

_STOP_CHECK_SECONDS = 0.1


class _StopRequested(Exception):
    """Aborts a batch that started after the stop request, so that Spark replays it on the next run."""


@dataclass
class IngestJob:
    """A streaming query that ingests ``records``: a streaming DataFrame, or a factory called on each attempt.

    Spark's ``checkpoint`` defaults to a directory under the table path. It only avoids re-reading
    records; the table is the source of truth for what has been ingested.

    The error policy uses an error's ``kind`` to decide whether the job fails or how long it waits before
    resuming from the stored progress. Errors without a kind are retried after ``retry_delay_ms``. The last
    error is raised after ``max_retries`` consecutive retries without a commit. ``retries`` and
    ``waited_ms`` are cumulative over all retries, and ``sleep`` overrides the wait function.
    """

    records: DataFrame | Callable[[], DataFrame]
    landing: LandingSink
    _: KW_ONLY
    name: str | None = None
    checkpoint: str | None = None
    interval_ms: int = 0
    max_retries: int = 0
    retry_delay_ms: int = 1000
    sleep: Callable[[float], object] | None = None
    retries: int = field(default=0, init=False)
    waited_ms: int = field(default=0, init=False)

    def run_once(self, stop_event: threading.Event | None = None) -> WriteModeOutcome:
        """Ingest and commit the available data. Setting ``stop_event`` ends the run early, between batches."""
        return self._run(self._land_waiting, stop_event or threading.Event())

    def run_until(self, stop_event: threading.Event) -> WriteModeOutcome:
        """Run continuously until ``stop_event`` is set. An in-flight batch is written and committed first."""
        return self._run(self._keep_landing, stop_event)

    def _run(
        self,
        ingest: Callable[[DataFrame, threading.Event], None],
        stop_event: threading.Event,
    ) -> WriteModeOutcome:
        outcome, failures = None, 0
        while True:
            commits_before = self.landing.commits
            try:
                records = (
                    self.records
                    if isinstance(self.records, DataFrame)
                    else self.records()
                )
                attempt_outcome = self.landing.open(records)
                outcome = outcome or attempt_outcome
                if outcome is not WriteModeOutcome.IGNORED and not stop_event.is_set():
                    ingest(records, stop_event)
                return outcome
            except Exception as error:
                failures = failures + 1 if self.landing.commits == commits_before else 1
                kind = getattr(error, "kind", None)
                delay_ms = get_retry_delay_ms(kind) if kind else self.retry_delay_ms
                if delay_ms is None or failures > self.max_retries:
                    raise
                log.warning(
                    "retry %d of %s in %d ms, after: %s",
                    failures,
                    self._label,
                    delay_ms,
                    error,
                )
                self.retries, self.waited_ms = (
                    self.retries + 1,
                    self.waited_ms + delay_ms,
                )
                (self.sleep or stop_event.wait)(delay_ms / 1000)

    def _land_waiting(self, records: DataFrame, stop_event: threading.Event) -> None:
        if self._may_find_news(records, stop_event):
            self._run_query(
                records,
                self.landing.store,
                self._checkpoint_path(),
                stop_event,
                availableNow=True,
            )
        if not stop_event.is_set():
            self.landing.finish()

    def _keep_landing(self, records: DataFrame, stop_event: threading.Event) -> None:
        interval = f"{self.interval_ms} milliseconds"
        self._run_query(
            records,
            self.landing.store,
            self._checkpoint_path(),
            stop_event,
            processingTime=interval,
        )

    def _may_find_news(self, records: DataFrame, stop_event: threading.Event) -> bool:
        """Return whether the source may contain new messages.

        Without a checkpoint, an archive is replayed from the start. In that case the position columns are
        scanned first, up to the first new message, so that a run with no new data reads no payloads.
        """
        landing = self.landing
        spark = records.sparkSession
        checkpoint = self._checkpoint_path()
        if (
            landing.in_order
            or not landing.counters().total_messages
            or HadoopStore(spark, checkpoint).exists(checkpoint)
        ):
            return True
        found_event = threading.Event()

        def check_for_new_messages(positions_df: DataFrame) -> None:
            if stop_event.is_set() or landing.lacks_any(positions_df):
                found_event.set()

        with scratch_folder(spark) as tmp_dir:
            self._run_query(
                records.select(POSITION_COLUMNS),
                check_for_new_messages,
                tmp_dir,
                found_event,
                availableNow=True,
            )
        return found_event.is_set()

    def _run_query(
        self,
        records: DataFrame,
        batch_handler: Callable[[DataFrame], None],
        checkpoint: str,
        stop_event: threading.Event,
        **trigger: object,
    ) -> None:
        batch_lock = threading.Lock()
        batch_errors: list[Exception] = []

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with batch_lock:
                try:
                    if stop_event.is_set():
                        raise _StopRequested(
                            "the job is stopping; its next run will take this batch"
                        )
                    batch_handler(batch_df)
                except Exception as error:
                    batch_errors.append(error)
                    raise

        writer = records.writeStream.foreachBatch(process_batch).trigger(**trigger)
        query = writer.start(queryName=self.name, checkpointLocation=checkpoint)
        try:
            while not query.awaitTermination(_STOP_CHECK_SECONDS):
                if stop_event.is_set() and not batch_lock.locked():
                    break
        except StreamingQueryException:
            if not batch_errors:
                raise
        finally:
            query.stop()
        # Spark propagates only the text of a Python exception, so re-raise the original to preserve its type.
        if batch_errors and not isinstance(batch_errors[0], _StopRequested):
            raise batch_errors[0]

    @property
    def _label(self) -> str:
        return self.name or self.landing.writer

    def _checkpoint_path(self) -> str:
        return (
            self.checkpoint
            or f"{self.landing.table.path}/_checkpoints/of-{quote(self._label, safe='')}"
        )


def run_concurrently(
    jobs: Sequence[Callable[[], Result]], max_workers: int | None = None
) -> list[Result]:
    """Run jobs concurrently. Failures are logged immediately and raised together once all jobs finish."""
    errors = []
    with ThreadPoolExecutor(max_workers or len(jobs) or 1) as pool:
        futures = [pool.submit(job) for job in jobs]
        for future in as_completed(futures):
            if error := future.exception():
                log.error("one of %d jobs has failed: %s", len(jobs), error)
                errors.append(error)
    if errors:
        raise ExceptionGroup(f"{len(errors)} of {len(jobs)} jobs failed", errors)
    return [future.result() for future in futures]
