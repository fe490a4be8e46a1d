"""Split a topic's messages into write batches bounded by size or age.

Each batch starts where the previous one ended, so a naive implementation runs in a single task.
However, a batch holds at most ``max_messages``, so the first batch in a block of consecutive messages
has only that many possible start indices (entry indices). Each block computes a transition table for
all entry indices in parallel, a tree-based prefix scan over these small tables finds each block's
actual entry index, and the blocks are then split into batches in parallel.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import floor_div
from landfall.functions.records import POSITION_COLUMNS, byte_count
from landfall.functions.times import to_micros
from landfall.operators.joins import broadcast_if_small
from landfall.operators.ordered import with_row_number
from landfall.workspace import materialize

BLOCK_ROWS = 65_536
FAN_IN = 256

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_into_batches(
    records: DataFrame, max_messages: int, max_age: timedelta
) -> DataFrame:
    """Batch messages in timestamp order and return one row per topic and ``batch_no``.

    A batch closes when it holds ``max_messages`` or when the next message is ``max_age`` or more
    after its first. ``closed_by`` is ``size``, ``age`` or, for a partial final batch, ``end``.
    Messages without a timestamp are ignored.
    """
    rule = _BatchingRule(
        max_messages, to_micros(max_age), max(BLOCK_ROWS, max_messages)
    )
    timestamped = records.where(F.col("msg_ts").isNotNull()).select(
        *POSITION_COLUMNS,
        F.unix_micros("msg_ts").alias("time"),
        byte_count().alias("bytes"),
    )
    ranked = with_row_number(
        timestamped.distinct(),
        ["topic"],
        ["time", "partition_id", "msg_offset"],
        "place",
    )
    blocks = _assign_overlapping_blocks(ranked, rule)
    last_block = ((ranked.agg(F.max("place")).first()[0] or 1) - 1) // rule.block_rows
    steps = blocks.groupBy("topic", "block").applyInPandas(
        lambda block: rule.steps(block), "topic string, block long, steps array<long>"
    )
    start_states = _compute_block_start_states(
        materialize(steps), last_block, max_messages
    )
    blocks_with_state = blocks.join(
        broadcast_if_small(start_states), ["topic", "block"]
    )
    batches = blocks_with_state.groupBy("topic", "block").applyInPandas(
        lambda block: rule.batches(block),
        "topic string, batch_no long, opened_at long, last_at long, messages long, "
        "payload_bytes long, closed_by string",
    )
    return batches.withColumns(
        {name: F.timestamp_micros(name) for name in ("opened_at", "last_at")}
    )


@dataclass(frozen=True)
class _BatchingRule:
    """Batching logic applied to a single block.

    A block's start state is encoded as one integer: the number of batches opened so far times
    ``max_messages``, plus the index within the block at which the next batch starts.
    """

    max_messages: int
    max_age: int
    block_rows: int

    def steps(self, block: pd.DataFrame) -> pd.DataFrame:
        """Map each entry index to this block's batch count and the next block's entry index."""
        times = np.sort(block["time"].to_numpy())
        batch_ends = self._batch_ends(times)
        next_index = np.arange(len(batch_ends) + self.max_messages)
        batch_counts = (next_index < len(batch_ends)).astype(np.int64)
        next_index[: len(batch_ends)] = batch_ends
        while next_index[: self.max_messages].min() < len(batch_ends):
            batch_counts = batch_counts + batch_counts[next_index]
            next_index = next_index[next_index]
        steps = (batch_counts * self.max_messages + next_index - len(batch_ends))[
            : self.max_messages
        ]
        return block[["topic", "block"]].head(1).assign(steps=[steps])

    def batches(self, block: pd.DataFrame) -> pd.DataFrame:
        """Return the batches that start in this block."""
        block = block.sort_values("place")
        times = block["time"].to_numpy()
        cumulative_bytes = np.append(0, block["bytes"].to_numpy().cumsum())
        batch_ends = self._batch_ends(times).tolist()
        prior_batch_count, entry_index = divmod(
            int(block["state"].iat[0]), self.max_messages
        )
        boundaries = [entry_index]
        while boundaries[-1] < len(batch_ends):
            boundaries.append(batch_ends[boundaries[-1]])
        starts = np.array(boundaries)[:-1]
        ends = np.array(boundaries)[1:]
        close_conditions = [ends - starts == self.max_messages, ends == len(times)]
        return pd.DataFrame(
            {
                "topic": block["topic"].iat[0],
                "batch_no": prior_batch_count + 1 + np.arange(len(starts)),
                "opened_at": times[starts],
                "last_at": times[ends - 1],
                "messages": ends - starts,
                "payload_bytes": cumulative_bytes[ends] - cumulative_bytes[starts],
                "closed_by": np.select(close_conditions, ["size", "end"], "age"),
            }
        )

    def _batch_ends(self, times: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of a batch starting at each message, excluding the overlap."""
        block_times = times[: self.block_rows]
        ends_by_age = np.searchsorted(times, block_times + self.max_age)
        indices = np.arange(len(block_times))
        return np.clip(ends_by_age, indices + 1, indices + self.max_messages)


def _assign_overlapping_blocks(ranked: DataFrame, rule: _BatchingRule) -> DataFrame:
    """Assign rows to blocks. Each block overlaps the start of the next, where its last batch may end."""
    index = F.col("place") - 1
    block_id = floor_div(index, rule.block_rows)
    in_overlap = (block_id > 0) & (index % rule.block_rows < rule.max_messages)
    block = F.explode(
        F.when(in_overlap, F.array(block_id, block_id - 1)).otherwise(F.array(block_id))
    )
    return ranked.select("topic", block.alias("block"), "place", "time", "bytes")


def _compute_block_start_states(
    steps: DataFrame, last_block: int, num_entries: int
) -> DataFrame:
    """Compute each block's start state by recursively merging groups of ``FAN_IN`` blocks."""
    if last_block == 0:
        return steps.select("topic", "block", F.lit(0).cast("long").alias("state"))

    def apply_transitions(children: Column, state: Column) -> Column:
        return F.aggregate(
            children,
            state,
            lambda acc, child: acc - acc % num_entries + child.steps[acc % num_entries],
        )

    children = F.col("children")
    parents = steps.groupBy(
        "topic", floor_div(F.col("block"), FAN_IN).alias("parent")
    ).agg(F.sort_array(F.collect_list(F.struct("block", "steps"))).alias("children"))
    parents = parents.withColumnRenamed("parent", "block")
    entry_indices = F.sequence(F.lit(0).cast("long"), F.lit(num_entries - 1))
    merged_steps = F.transform(
        entry_indices, lambda entry: apply_transitions(children, entry)
    ).alias("steps")
    parent_states = _compute_block_start_states(
        parents.select("topic", "block", merged_steps),
        last_block // FAN_IN,
        num_entries,
    )
    child_states = F.transform(
        children,
        lambda child, index: F.struct(
            child.block.alias("block"),
            apply_transitions(F.slice(children, 1, index), F.col("state")).alias(
                "state"
            ),
        ),
    )
    return parents.join(parent_states, ["topic", "block"]).select(
        "topic", F.inline(child_states)
    )
