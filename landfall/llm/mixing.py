"""Mix sources to target weights by sampling exactly each source's budget in a deterministic pseudorandom order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import null_to_zero, with_non_inlined_column
from landfall.llm.frames import (
    restore_columns,
    stash_columns,
    split_words_with_whitespace,
    split_words,
)
from landfall.operators.joins import join_lookup
from landfall.workspace import materialize, saved_steps

# Hash keys are uniformly distributed, so their leading bits split each source into equal ranges without sampling.
RANGE_BITS = 12


def allocate_budget(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each document (``doc_id``, ``text``, ``source``) to include in the mix.

    ``budget`` defaults to the total size of all documents and is split by ``weights`` (``source``, ``weight``).
    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others.
    A source contributes as many full epochs as fit. For the remainder, its documents are ordered by hash and cut
    off where their running total reaches the rounded target. ``size`` is an expression over ``docs``, such as a
    precomputed token count, and defaults to the word count.

    Adds these columns, replacing any with the same name: ``size``, ``source_size``, ``target`` (per source) and
    ``taken`` (across all epochs). Null is treated as a regular source. A source without a positive weight
    contributes nothing, and multiple weights for one source are summed. A null text or size counts as 0. Duplicate
    rows count as separate documents. The result depends on ``seed``, but not on row order or partitioning.
    Input texts have no length limit, and empty input produces an empty result.
    """
    size = F.size(split_words("text")) if size is None else F.greatest(size, F.lit(0))
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    df = stash_columns(
        docs, group=F.struct("source"), key=sort_key, size=size.cast("long")
    )
    df = df.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    with saved_steps(docs.sparkSession) as save:
        ranges = save(df.groupBy("group", "range").agg(F.sum("size").alias("size")))
        sources = (
            ranges.groupBy("group")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "group", "left")
        )
        targets = _compute_source_targets(save(sources), budget, max_epochs)
        range_offsets = ranges.select(
            "group",
            "range",
            _exclusive_running_sum(["group"], "range").alias("range_start"),
        )
        range_offsets = materialize(range_offsets.join(targets, "group"))
    df = df.join(range_offsets, ["group", "range"])
    df = df.withColumn(
        "start",
        F.col("range_start")
        + _exclusive_running_sum(["group", "range"], "key", "size"),
    )
    target_size = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    partial_epoch_size = F.least(
        F.greatest(target_size % source_size - F.col("start"), F.lit(0)), "size"
    )
    df = df.withColumn(
        "taken",
        F.call_function("div", target_size, source_size) * F.col("size")
        + partial_epoch_size,
    )
    return restore_columns(df, docs, "size", "source_size", "target", "taken")


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, sized in words, with one row per document and ``epoch`` that ``allocate_budget`` selects.

    The document that exhausts a source's budget has its ``text`` truncated after the last allocated word.
    Documents without words are dropped. The output has the columns of ``docs`` plus ``epoch``.
    """
    df = allocate_budget(
        stash_columns(docs, "doc_id", "text", "source"),
        weights,
        budget=budget,
        max_epochs=max_epochs,
        seed=seed,
    )
    df = with_non_inlined_column(
        df, "epochs", F.ceil(F.try_divide("taken", "size")).cast("int")
    )
    df = df.filter("epochs > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    truncated_text = F.array_join(
        F.slice(split_words_with_whitespace("text"), 1, remaining_words.cast("int")), ""
    )
    df = df.withColumn(
        "text",
        F.when(remaining_words < F.col("size"), truncated_text).otherwise(
            F.col("text")
        ),
    )
    return restore_columns(df, docs, "text", "epoch")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    with saved_steps(docs.sparkSession) as save:
        sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
        sources = save(sources.withColumn("part", F.spark_partition_id()))
        partitions = sources.groupBy("part").agg(F.count("*").alias("size"))
        partitions = partitions.select(
            "part", _exclusive_running_sum([], "part").alias("before")
        )
        row_num = F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
        )
        weight = F.lit([float(value) for value in cycle])[
            ((F.col("before") + row_num - 1) % len(cycle)).cast("int")
        ]
        return materialize(
            join_lookup(sources, partitions, ["part"]).select(
                "source", weight.alias("weight")
            )
        )


def _exclusive_running_sum(partition_by: list[str], *order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_to_zero(F.sum("size").over(window))


def _compute_source_targets(
    sources: DataFrame, budget: int | None, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: raise the allocation per unit weight until capped sources fill the budget."""
    if budget is None:
        budget = sources.agg(null_to_zero(F.sum("source_size"))).first()[0]
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_size, active_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / active_weight if active_weight else level
        )
        if next_level <= level:
            return sources.select(
                "group", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = next_level
