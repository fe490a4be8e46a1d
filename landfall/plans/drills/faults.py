"""Fault injection for tables and sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.errors import CommitConflict, VerificationFailed
from landfall.sinks.snapshot import OffsetUpdate, Snapshot
from landfall.sinks.table import Table
from landfall.streaming.landing import LandingSink, WriteModeOutcome

Fault = Callable[[Table], object]


class SimulatedCrash(RuntimeError):
    """Raised to simulate a process crash."""


class FaultInjectingTable(Table):
    """A table that injects the next of ``faults`` on each commit attempt, after the data is written."""

    def __init__(
        self, spark: SparkSession, path: str, faults: Iterable[Fault], **options
    ) -> None:
        super().__init__(spark, path, **options)
        self._faults = iter(faults)
        self.attempts = 0
        self.conflicts = 0

    def _publish(self, snapshot: Snapshot) -> None:
        self.attempts += 1
        next(self._faults, no_fault)(self)
        try:
            super()._publish(snapshot)
        except CommitConflict:
            self.conflicts += 1
            raise


@dataclass(kw_only=True)
class FaultInjectingSink(LandingSink):
    """A sink that raises the next ``on_open`` error before opening and the next ``on_finish`` error after finishing."""

    on_open: Iterator[Exception]
    on_finish: Iterator[Exception]

    def open(self, records: DataFrame) -> WriteModeOutcome:
        raise_next_error(self.on_open)
        return super().open(records)

    def finish(self) -> None:
        super().finish()
        raise_next_error(self.on_finish)


def raise_next_error(errors: Iterator[Exception]) -> None:
    if error := next(errors, None):
        raise error


def require_fault_triggered(fault_name: str, triggered: object) -> None:
    """Raise if the fault was never triggered, since the drill would then have verified nothing."""
    if not triggered:
        raise VerificationFailed(f"the planned {fault_name} did not happen")


def no_fault(_table: Table) -> None:
    """Allow the commit to proceed normally."""


def crash(table: Table) -> None:
    raise SimulatedCrash(f"planned crash before a commit to {table.path}")


def rival_commit(table: Table) -> None:
    """Cause a real commit conflict by having a concurrent writer commit the next version first."""
    concurrent_writer = Table(table.spark, table.path)
    concurrent_writer.append(
        None, schema=concurrent_writer.snapshot().schema, advance=OffsetUpdate("rival")
    )
