"""Exact distinct message counts that ignore redeliveries, without shuffling one row per message.

Offsets are dense integers, so 64 of them fit into one bitmap word. A bitwise OR over those words is
an ordinary aggregation: it supports map-side partial aggregation, is unaffected by duplicate rows,
and its streaming state is up to 64 times smaller than storing every offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.records import POSITION_COLUMNS

WORD_BITS = 64


def bitmap_word_index(offset: Column | str) -> Column:
    """Return the index of the bitmap word that contains an offset's bit."""
    return F.shiftright(offset, 6)


def bitmap_bit(offset: Column) -> Column:
    """Return the bit mask for an offset within its bitmap word."""
    bit_position = offset.bitwiseAND(WORD_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)


@dataclass(frozen=True)
class TwoPhaseAggregate:
    """An aggregate computed per bitmap word and then merged per group."""

    per_word: Column
    fold: Callable[[str], Column]


def messages(where: Column | None = None) -> TwoPhaseAggregate:
    """Count distinct messages, optionally only those matching ``where``."""
    bit = F.col("_bit") if where is None else F.when(where, F.col("_bit")).otherwise(0)
    return TwoPhaseAggregate(F.bit_or(bit), lambda mask: F.sum(F.bit_count(mask)))


def total(value: Column | str) -> TwoPhaseAggregate:
    """Sum ``value`` over all rows, including redeliveries."""
    return TwoPhaseAggregate(F.sum(value), F.sum)


def least(value: Column | str) -> TwoPhaseAggregate:
    return TwoPhaseAggregate(F.min(value), F.min)


def max_aggregate(value: Column | str) -> TwoPhaseAggregate:
    return TwoPhaseAggregate(F.max(value), F.max)


class BitmapAggregator:
    """Computes named aggregates per group. ``identity`` is a message's unique key, ending in its integer offset."""

    def __init__(
        self,
        by: Sequence[str],
        identity: Sequence[str] = tuple(POSITION_COLUMNS),
        **measures: TwoPhaseAggregate,
    ) -> None:
        *partition_columns, self._serial = identity
        self.by = list(by)
        self.word_key = [*dict.fromkeys([*by, *partition_columns]), "word"]
        self._measures = measures

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.fold(self.words(rows))

    def words(self, rows: DataFrame) -> DataFrame:
        """Compute partial aggregates, one row per ``word_key``. In a streaming query, these are the state."""
        offset = F.col(self._serial)
        with_bits = rows.withColumns(
            {"word": bitmap_word_index(offset), "_bit": bitmap_bit(offset)}
        )
        return with_bits.groupBy(*self.word_key).agg(
            *(measure.per_word.alias(name) for name, measure in self._measures.items())
        )

    def fold(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge the partial aggregates into one row per group."""
        return partial_aggregates.groupBy(*self.by).agg(
            *(
                measure.fold(name).alias(name)
                for name, measure in self._measures.items()
            )
        )
