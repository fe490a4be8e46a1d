"""Unit tests for the Delta sink, using a fake that follows the connector's documented behaviour."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from landfall.config.settings import WriteMode
from landfall.errors import OffsetsExpired, StaleWrite
from landfall.operators.layouts import ProjectionLayout
from landfall.plans.common import without_checkpoint
from landfall.sinks.delta import DeltaTable
from landfall.sinks.retry import ExponentialBackoff
from landfall.sinks.snapshot import OffsetUpdate
from landfall.sources.local import local_rows
from landfall.streaming.landing import LandingSink
from landfall.workspace import get_shared_root
from tests.support.tables import to_dataframe, record, to_tuples

PARTITION = ("events", 0)


class FakeDeltaTable(DeltaTable):
    """Stores commits in memory and, like Delta, silently skips writes whose ``txnVersion`` is not newer."""

    def __init__(self, spark, log: list, errors=(), **options) -> None:
        super().__init__(spark, f"{get_shared_root(spark)}/stand-in", **options)
        self.log = log
        self._errors = list(errors)

    def exists(self) -> bool:
        return bool(self.log)

    def _save(self, df, partition_by, mode, options) -> None:
        if self._errors:
            raise PySparkException(self._errors.pop())
        committed_versions = [
            commit.txnVersion
            for commit in self.log
            if commit.txnAppId == options["txnAppId"]
        ]
        if options["txnVersion"] > max(committed_versions, default=0):
            self.log.append(SimpleNamespace(rows=to_tuples(df), mode=mode, **options))

    def _history(self, limit):
        history = [
            (version, commit.userMetadata) for version, commit in enumerate(self.log)
        ]
        return local_rows(
            self.spark, history[::-1][:limit], "version long, userMetadata string"
        )


def make_external_commit() -> SimpleNamespace:
    return SimpleNamespace(rows=[], mode="append", txnAppId=None, userMetadata=None)


def append(table: DeltaTable, offset: int) -> None:
    df = to_dataframe(table.spark, [record(offset)])
    table.append(
        df,
        schema=df.schema,
        partition_by=(),
        advance=OffsetUpdate("w", {}, {PARTITION: offset}),
    )


def test_sink_resumes_from_history_after_many_external_commits(spark, inbox):
    log = [make_external_commit()]
    for offset in range(2):
        inbox.add([record(offset)])
        sink = LandingSink(
            FakeDeltaTable(spark, log),
            ProjectionLayout("msg_offset"),
            "w",
            mode=WriteMode.OVERWRITE,
        )
        without_checkpoint(inbox.stream(), sink).run_once()
        log += [make_external_commit()] * 60
    assert [(c.mode, c.rows) for c in log if c.txnAppId] == [
        ("overwrite", [(0,)]),
        ("append", [(1,)]),
    ]


def test_skipped_transaction_raises_stale_write(spark):
    log = []
    stale_table = FakeDeltaTable(spark, log)
    assert stale_table.progress("w") is None
    append(FakeDeltaTable(spark, log), 5)
    with pytest.raises(StaleWrite):
        append(stale_table, 3)
    assert stale_table.progress("w").offsets == {PARTITION: 5}


def test_only_conflicts_are_retried(spark):
    delays = []
    append(
        FakeDeltaTable(
            spark,
            [],
            ["ConcurrentAppendException"] * 2,
            backoff=ExponentialBackoff(sleep=delays.append),
        ),
        0,
    )
    with pytest.raises(PySparkException, match="disk full"):
        append(
            FakeDeltaTable(
                spark,
                [],
                ["disk full"],
                backoff=ExponentialBackoff(sleep=delays.append),
            ),
            0,
        )
    assert delays == [0.1, 0.2]


@pytest.mark.parametrize("mode", [WriteMode.APPEND, WriteMode.OVERWRITE])
def test_expired_history_raises_offsets_expired(spark, inbox, mode):
    log = []
    append(FakeDeltaTable(spark, log), 5)
    log[0].userMetadata = None
    inbox.add([record(6)])
    sink = LandingSink(
        FakeDeltaTable(spark, log), ProjectionLayout("msg_offset"), "w", mode=mode
    )
    with pytest.raises(OffsetsExpired, match="no longer holds the offsets of w"):
        without_checkpoint(inbox.stream(), sink).run_once()
    assert len(log) == 1
