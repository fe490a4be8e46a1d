"""Convert offset bitmaps into contiguous offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.records import PARTITION
from landfall.operators.ordered import RunningAggregate, with_running_aggregates
from landfall.operators.tally import WORD_BITS


def find_contiguous_ranges(bitmap_words: DataFrame, bitmap_col: str) -> DataFrame:
    """Return each partition's maximal runs of set bits and the size of the gap after each.

    A run boundary is a bit that differs from the previous one. Boundaries are computed independently
    for each bitmap word, so a run that continues into the next word emits the same boundary twice,
    and both are dropped. The remaining boundaries alternate between starts and ends.
    """
    mask = F.col(bitmap_col)
    transitions = mask.bitwiseXOR(F.shiftleft(mask, 1))
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS)),
        lambda pos: F.when(pos < WORD_BITS, F.getbit(transitions, pos) == 1).otherwise(
            mask < 0
        ),
    )
    boundaries = (
        bitmap_words.select(*PARTITION, "word", F.explode(bit_positions).alias("place"))
        .groupBy(*PARTITION, (F.col("word") * WORD_BITS + F.col("place")).alias("edge"))
        .count()
        .filter("count = 1")
    )
    boundary, ordinal = F.col("edge"), F.col("number")
    numbered = with_running_aggregates(
        boundaries, PARTITION, boundary, number=RunningAggregate(F.sum, F.lit(1))
    )
    # Boundaries 2n + 1 and 2n + 2 delimit run n, and boundary 2n + 3 ends the gap after it.
    run_ids = F.array_distinct(
        F.array(F.shiftright(ordinal - 1, 1), F.shiftright(ordinal - 2, 1))
    )
    start, end, next_start = (
        F.max(F.when(ordinal == 2 * F.col("run") + k, boundary)) for k in (1, 2, 3)
    )
    return (
        numbered.withColumn("run", F.explode(run_ids))
        .filter("run >= 0")
        .groupBy(*PARTITION, "run")
        .agg(
            start.alias("first_offset"),
            (end - 1).alias("last_offset"),
            (next_start - end).alias("hole_after"),
        )
        .drop("run")
    )
