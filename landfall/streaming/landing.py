"""Write micro-batches to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack, closing
from dataclasses import KW_ONLY, asdict, dataclass, field, replace
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.config.settings import WriteMode
from landfall.errors import StaleWrite, TableExists
from landfall.functions.records import POSITION_COLUMNS, byte_count
from landfall.operators.layouts import TableLayout
from landfall.operators.offsets import Offsets, filter_after_offsets
from landfall.sinks.delta import DeltaTable
from landfall.sinks.sizing import coalesce_small_batch
from landfall.sinks.snapshot import RECEIPTS_FOLDER, OffsetUpdate, WriterProgress
from landfall.sinks.table import Table
from landfall.streaming.intake import BatchTracker, UnorderedBatchTracker
from landfall.streaming.metrics import IngestCounters


class WriteModeOutcome(StrEnum):
    """The result of applying a stream's write mode to its target table."""

    CREATED = "created"
    RESUMED = "resumed"
    APPENDED = "appended"
    REPLACED = "replaced"
    IGNORED = "ignored"


@dataclass
class LandingSink:
    """Sink for one stream that writes valid rows to ``table`` and quarantines rejected records.

    Per-partition progress is stored in the table under the name ``writer``, in the same commit as
    the rows, and every batch is filtered against it first. The table is therefore the source of
    truth: a replayed batch, a lost checkpoint or a partition reassigned from another consumer
    produces no duplicates. Messages may arrive out of order and more than once. If the source
    delivers each partition ``in_order``, as a broker does, only one offset per partition is stored.

    A writer with no committed progress starts after the offsets that ``start_after`` returns.
    ``on_reject`` hooks receive each batch's dead letters before they are quarantined.
    ``on_commit`` hooks receive the writer's progress after each commit, and again on a restart,
    in case the job failed between the commit and the hooks.
    """

    table: Table | DeltaTable
    layout: TableLayout
    writer: str
    _: KW_ONLY
    mode: WriteMode = WriteMode.APPEND
    merge_schema: bool = False
    overwrite_schema: bool = False
    start_after: Callable[[], Offsets] = dict
    in_order: bool = False
    on_reject: Sequence[Callable[[DataFrame], None]] = ()
    on_commit: Sequence[Callable[[WriterProgress], None]] = ()
    commits: int = field(default=0, init=False)
    _schema: StructType = field(init=False, repr=False)

    @cached_property
    def quarantine(self) -> Table:
        """The dead-letter table, which holds each rejected record in full with its ``reason``."""
        table = self.table
        path = f"{table.path}/_quarantine"
        return Table(
            table.spark, path, compression=table.compression, backoff=table.backoff
        )

    def offsets(self) -> Offsets:
        """Return the highest processed or skipped offset for each partition."""
        return self._standing().offsets

    def counters(self) -> IngestCounters:
        return IngestCounters(**_progress(self.table, self.writer).counters)

    def open(self, records: DataFrame) -> WriteModeOutcome:
        """Resolve the write mode and prepare the tables for a stream of ``records``.

        The mode applies only to a writer with no committed progress, so never to a restart.
        """
        outcome = self._judge_mode()
        if outcome is WriteModeOutcome.IGNORED:
            return outcome
        self._schema = self.layout.schema(records)
        if outcome in (WriteModeOutcome.CREATED, WriteModeOutcome.APPENDED):
            self._commit(None, OffsetUpdate(self.writer))
        elif outcome is WriteModeOutcome.RESUMED:
            self._announce()
        if self.layout.can_reject and not self.quarantine.exists():
            dead_letters_df = records.withColumn("reason", F.lit(""))
            self.quarantine.append(None, schema=dead_letters_df.schema.toNullable())
        return outcome

    def store(self, batch_df: DataFrame) -> None:
        """Write the unprocessed records in ``batch_df``. Call ``open`` first."""
        self.table.backoff.run(lambda: self._store_once(batch_df), StaleWrite)

    def lacks_any(self, positions_df: DataFrame) -> bool:
        """Return whether any message identified by ``positions_df`` is still unprocessed."""
        progress = self._standing()
        placeholder_columns = dict.fromkeys(("accepted", "rejected", "bytes"), F.lit(0))
        candidates_df = filter_after_offsets(positions_df, progress.floor).withColumns(
            placeholder_columns
        )
        with closing(self._intake(candidates_df, progress)) as tracker:
            return tracker.take_stock().total_messages > 0

    def finish(self) -> None:
        """Finalize a run that consumed all available input. An overwrite with no input truncates the table."""
        if self.table.progress(self.writer) is None:
            self._commit(None, OffsetUpdate(self.writer))

    @cached_property
    def _first_offsets(self) -> Offsets:
        return self.start_after()

    def _judge_mode(self) -> WriteModeOutcome:
        if not self.table.exists():
            return WriteModeOutcome.CREATED
        if self.table.progress(self.writer) is not None:
            return WriteModeOutcome.RESUMED
        match self.mode:
            case WriteMode.APPEND:
                return WriteModeOutcome.APPENDED
            case WriteMode.OVERWRITE:
                return WriteModeOutcome.REPLACED
            case WriteMode.IGNORE:
                return WriteModeOutcome.IGNORED
        raise TableExists(f"there is already a table at {self.table.path}")

    def _standing(self) -> WriterProgress:
        return self.table.progress(self.writer) or WriterProgress(self._first_offsets)

    def _intake(
        self, validated_df: DataFrame, progress: WriterProgress
    ) -> BatchTracker:
        if self.in_order:
            return BatchTracker(validated_df, progress)
        return UnorderedBatchTracker(
            validated_df, progress, f"{self.table.path}/{RECEIPTS_FOLDER}"
        )

    def _store_once(self, batch_df: DataFrame) -> None:
        progress = self._standing()
        candidates_df = filter_after_offsets(
            batch_df, progress.offsets if self.in_order else progress.floor
        )
        validated_df = self.layout.judge(candidates_df).select(
            *POSITION_COLUMNS,
            F.isnotnull("row").cast("int").alias("accepted"),
            F.isnotnull("reason").cast("int").alias("rejected"),
            byte_count().alias("bytes"),
            "row",
            F.when(F.isnotnull("reason"), F.struct(*batch_df.columns, "reason")).alias(
                "letter"
            ),
        )
        with ExitStack() as stack:
            stack.callback(validated_df.persist().unpersist)
            tracker = stack.enter_context(closing(self._intake(validated_df, progress)))
            counters = tracker.take_stock()
            if not counters.total_messages:
                return
            if counters.failed_messages:
                self._park(tracker, counters.failed_messages, progress)
            valid_df = tracker.new("row")
            if not self.layout.partition_by:
                valid_df = coalesce_small_batch(
                    valid_df, counters.total_messages, counters.bytes_processed
                )
            offset_update = replace(
                tracker.step(self.writer), counters=asdict(counters)
            )
            self._commit(
                valid_df if counters.successful_messages else None, offset_update
            )

    def _park(
        self, tracker: BatchTracker, rejected_count: int, table_progress: WriterProgress
    ) -> None:
        """Quarantine rejected records before the table commits. If the two failure counts differ, as after
        a crash between the commits, deduplicate the new dead letters against the quarantine.
        """
        dlq_progress = _progress(self.quarantine, self.writer)
        dead_letters_df = tracker.new("letter")
        end_offsets = tracker.reached()
        if (
            dlq_progress.counters["failed_messages"]
            != table_progress.counters["failed_messages"]
        ):
            dead_letters_df = dead_letters_df.join(
                self.quarantine.read(), POSITION_COLUMNS, "left_anti"
            )
            if not (rejected_count := dead_letters_df.count()):
                return
        for hook in self.on_reject:
            hook(dead_letters_df)
        # Per-partition commit counts fence off a concurrent writer with the same name.
        receipts = (
            dlq_progress.receipts,
            dlq_progress.receipts.plus(dict.fromkeys(end_offsets, 1)),
        )
        offset_update = OffsetUpdate(
            self.writer,
            dlq_progress.offsets,
            end_offsets,
            {"failed_messages": rejected_count},
            receipts,
        )
        self.quarantine.append(dead_letters_df.hint("rebalance"), advance=offset_update)

    def _commit(self, df: DataFrame | None, offset_update: OffsetUpdate) -> None:
        """Commit rows and offsets. Only the first commit overwrites, so old rows remain until new ones are written."""
        is_first_commit = self.table.progress(self.writer) is None
        if is_first_commit:
            offset_update = replace(
                offset_update,
                before={},
                after={**self._first_offsets, **offset_update.after},
            )
        write_options = {
            "schema": self._schema,
            "partition_by": self.layout.partition_by,
            "advance": offset_update,
        }
        if is_first_commit and self.mode is WriteMode.OVERWRITE:
            self.table.overwrite(
                df, overwrite_schema=self.overwrite_schema, **write_options
            )
        else:
            self.table.append(df, merge_schema=self.merge_schema, **write_options)
        self.commits += 1
        self._announce()

    def _announce(self) -> None:
        for hook in self.on_commit:
            hook(self.table.progress(self.writer))


def _progress(table: Table | DeltaTable, writer: str) -> WriterProgress:
    return table.progress(writer) or WriterProgress()
