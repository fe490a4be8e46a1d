"""Identify the messages in a batch that a writer has not yet ingested, regardless of arrival order.

A broker delivers each partition in order, so the highest stored offset is sufficient. An archive may
deliver offsets out of order and more than once. Its writer therefore keeps *receipts*: offset bitmaps
with one word per 64 offsets, stored as Parquet files and referenced by the table's commits. They are
computed from the position columns alone, and only payloads duplicated within a batch are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from landfall.functions.columns import null_to_zero
from landfall.functions.records import PARTITION, POSITION_COLUMNS
from landfall.operators.joins import LookupTable
from landfall.operators.offsets import (
    Offsets,
    distinct_messages,
    last_offset,
    filter_up_to_offsets,
)
from landfall.operators.tally import bitmap_bit, bitmap_word_index
from landfall.session import ADAPTIVE_CACHE_SETTINGS, defaults
from landfall.sinks.sizing import coalesce_small_batch
from landfall.sinks.snapshot import OffsetUpdate, WriterProgress, Receipts
from landfall.streaming.metrics import IngestCounters

# Above this many receipt files, the smallest are compacted into one.
MAX_RECEIPT_FILES = 16
# Up to this many bitmap words are looked up with an IN filter, so predicate pushdown can skip other receipts.
MAX_LISTED_WORDS = 1000

_BITMAP_WORD_KEY = [*PARTITION, "word"]
_COUNTER_NAMES = ("messages", "accepted", "rejected", "bytes")


class BatchTracker:
    """Tracks counters and offsets for a validated batch whose messages are all new and unique.

    ``validated_df`` holds each message's position columns and ``bytes``, 0/1 flags for ``accepted`` and
    ``rejected``, and its table ``row`` or dead ``letter``.
    """

    def __init__(self, validated_df: DataFrame, progress: WriterProgress) -> None:
        self._judged = validated_df
        self._progress = progress
        self._partitions: list = []

    def take_stock(self) -> IngestCounters:
        """Count the new messages, including tombstones. Must be called before the other methods."""
        metrics_df = self._figures()
        sums = (
            F.sum(name).alias(name)
            for name in metrics_df.columns
            if name not in POSITION_COLUMNS
        )
        self._partitions = (
            metrics_df.groupBy(*PARTITION).agg(last_offset(metrics_df), *sums).collect()
        )
        messages, accepted, rejected, total_bytes = map(self._total, _COUNTER_NAMES)
        return IngestCounters(
            messages, accepted, rejected, total_bytes, 1, int(accepted > 0), 1
        )

    def new(self, column: str) -> DataFrame:
        """Flatten the ``row`` or ``letter`` struct for the new messages where it is not null."""
        return self._new(
            self._judged.dropna(subset=column).select(*POSITION_COLUMNS, column)
        ).select(f"{column}.*")

    def reached(self) -> Offsets:
        return {
            (p.topic, p.partition_id): p.last_offset
            for p in self._partitions
            if p.messages
        }

    def step(self, writer: str) -> OffsetUpdate:
        """Return the offset update to commit with the new rows."""
        return OffsetUpdate(writer, self._progress.offsets, self.reached())

    def close(self) -> None:
        """Unpersist any cached data."""

    def _figures(self) -> DataFrame:
        return self._judged.withColumn("messages", F.lit(1)).select(
            *POSITION_COLUMNS, *_COUNTER_NAMES
        )

    def _new(self, rows: DataFrame) -> DataFrame:
        return rows

    def _total(self, metric: str) -> int:
        return sum(partition[metric] for partition in self._partitions)


class UnorderedBatchTracker(BatchTracker):
    """Tracks a batch that may have duplicate or out-of-order messages, using the receipts in ``receipts_dir``."""

    def __init__(
        self, validated_df: DataFrame, progress: WriterProgress, receipts_dir: str
    ) -> None:
        super().__init__(validated_df, progress)
        self._folder = receipts_dir
        offset = F.col("msg_offset")
        is_string = validated_df.schema["msg_offset"].dataType == StringType()
        # Sequence numbers are sparse, so each gets its own bitmap word.
        word, bit = (
            (offset, F.lit(1).cast("long"))
            if is_string
            else (bitmap_word_index(offset), bitmap_bit(offset))
        )
        self._place: Mapping[str, Column] = {"word": word, "bits": bit}
        self._schema = (
            validated_df.withColumns(self._place)
            .select(*_BITMAP_WORD_KEY, "bits")
            .schema
        )
        with defaults(validated_df.sparkSession, ADAPTIVE_CACHE_SETTINGS):
            self._words = self._tally().persist()

    def step(self, writer: str) -> OffsetUpdate:
        """Write receipts for the new messages and return the offset update.

        The receipts take effect only once a commit references them.
        """
        previous = self._progress.receipts
        n_words = self._total("words")
        receipts = coalesce_small_batch(
            self._words.filter("bits != 0").select(*_BITMAP_WORD_KEY, "bits"),
            n_words,
            0,
        )
        message_counts = {
            (p.topic, p.partition_id): p.messages
            for p in self._partitions
            if p.messages
        }
        files = self._folded({**previous.files, self._write(receipts): n_words})
        updated = Receipts(
            self._progress.floor, previous.plus(message_counts).counts, files
        )
        return replace(super().step(writer), receipts=(previous, updated))

    def close(self) -> None:
        self._words.unpersist()

    def _tally(self) -> DataFrame:
        """Aggregate the batch by bitmap word.

        ``bits`` marks new messages, ``repeated`` marks new messages duplicated within the batch, and
        ``known`` marks messages that were already ingested.
        """
        counter_aggs = (F.max(name).alias(name) for name in _COUNTER_NAMES)
        messages = (
            super()
            ._figures()
            .groupBy(*POSITION_COLUMNS)
            .agg(F.count("*").alias("copies"), *counter_aggs)
        )
        messages = self._with_known(messages.withColumns(self._place))
        bit = F.col("bits")
        is_new = F.col("known").bitwiseAND(bit) == 0
        return messages.groupBy(*_BITMAP_WORD_KEY).agg(
            F.max(F.when(is_new, F.col("msg_offset"))).alias("msg_offset"),
            F.bit_or(F.when(is_new, bit).otherwise(0)).alias("bits"),
            F.bit_or(F.when(is_new & (F.col("copies") > 1), bit).otherwise(0)).alias(
                "repeated"
            ),
            F.bit_or(F.col("known").bitwiseAND(bit)).alias("known"),
            *(
                F.sum(F.when(is_new, F.col(name)).otherwise(0)).alias(name)
                for name in _COUNTER_NAMES
            ),
        )

    def _with_known(self, messages: DataFrame) -> DataFrame:
        """Add a ``known`` bitmask of the offsets ingested by earlier batches.

        Offsets above the highest stored offset are always new, so they need no lookup.
        """
        files, words = self._progress.receipts.files, []
        if files:
            candidates_df = filter_up_to_offsets(
                self._judged.select(POSITION_COLUMNS), self._progress.offsets
            ).select(self._place["word"])
            words = [
                word
                for (word,) in candidates_df.distinct()
                .coalesce(1)
                .take(MAX_LISTED_WORDS + 1)
            ]
        if not words:
            return messages.withColumn("known", F.lit(0))
        receipts = self._read(files)
        if len(words) <= MAX_LISTED_WORDS:
            receipts = receipts.filter(F.col("word").isin(words))
        known_df = receipts.groupBy(*_BITMAP_WORD_KEY).agg(
            F.bit_or("bits").alias("known")
        )
        return messages.join(known_df, _BITMAP_WORD_KEY, "left").withColumn(
            "known", null_to_zero("known")
        )

    def _figures(self) -> DataFrame:
        bitmask_exprs = {
            "words": "bits",
            "repeating": "repeated",
            "irregular": "(repeated | known)",
        }
        flags = (
            F.expr(f"int({bitmask} != 0)").alias(name)
            for name, bitmask in bitmask_exprs.items()
        )
        return self._words.select(*POSITION_COLUMNS, *_COUNTER_NAMES, *flags)

    def _new(self, rows: DataFrame) -> DataFrame:
        if not self._total("irregular"):
            return rows
        duplicate_masks_df = self._words.filter("(repeated | known) != 0").select(
            *_BITMAP_WORD_KEY, "repeated", "known"
        )
        lookup = LookupTable(duplicate_masks_df, self._total("irregular"))
        flagged_df = lookup.join(
            rows.withColumns(self._place), _BITMAP_WORD_KEY, "left", spread="msg_offset"
        )
        unique_df = flagged_df.filter(
            "zeroifnull((repeated | known) & bits) = 0"
        ).select(rows.columns)
        if not self._total("repeating"):
            return unique_df
        return unique_df.unionByName(
            distinct_messages(
                flagged_df.filter("(repeated & bits) != 0").select(rows.columns)
            )
        )

    def _folded(self, files: dict[str, int]) -> dict[str, int]:
        """Apply size-tiered compaction to the receipt files, so each word is rewritten only a few times."""
        if len(files) <= MAX_RECEIPT_FILES:
            return files
        names = sorted(files, key=files.get)
        cum_sizes = list(accumulate((files[name] for name in names), initial=0))
        count = (
            max(
                i
                for i, name in enumerate(names)
                if i < 2 or files[name] <= cum_sizes[i]
            )
            + 1
        )
        merged_df = (
            self._read(names[:count])
            .groupBy(*_BITMAP_WORD_KEY)
            .agg(F.bit_or("bits").alias("bits"))
        )
        return {self._write(merged_df.orderBy("word")): cum_sizes[count]} | {
            name: files[name] for name in names[count:]
        }

    def _read(self, names: Iterable[str]) -> DataFrame:
        reader = self._judged.sparkSession.read.schema(self._schema)
        return reader.parquet(*(f"{self._folder}/{name}" for name in names))

    def _write(self, receipts: DataFrame) -> str:
        name = uuid.uuid4().hex
        receipts.write.parquet(f"{self._folder}/{name}")
        return name
