"""Select the top-scoring root-to-leaf paths in reply trees using pointer-doubling self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import null_to_empty
from landfall.operators.joins import union_by_name
from landfall.workspace import SaveFn

_MESSAGE_KEY = ["conv_id", "message_id"]


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-branch reply trees.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    sort_keys = [F.asc_nulls_last("turn"), null_to_empty("role"), null_to_empty("text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    messages = turns.select("conv_id", row_number.alias("message_id"), "role", "text")
    return messages.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def select_best_paths(
    messages: DataFrame, max_branches: int | None, save: SaveFn
) -> DataFrame:
    """Select the messages on the top ``max_branches`` paths of each conversation, or on all paths if ``None``.

    Returns ``conv_id``, ``branch`` (the path's rank), ``leaf_id``, ``path_score``, ``turn`` (0-based), ``role`` and
    ``text``. Paths are scored before they are expanded, and each message takes part in ``log(depth)`` joins.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    content = F.struct(
        score.alias("score"),
        "parent_id",
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    messages = messages.select(*_MESSAGE_KEY, content.alias("content")).dropna(
        subset=_MESSAGE_KEY
    )
    messages = save(
        messages.groupBy(*_MESSAGE_KEY)
        .agg(F.max("content").alias("content"))
        .select(*_MESSAGE_KEY, "content.*")
    )
    ancestor_tables, path_stats = _build_ancestor_tables(messages, save)

    parents = messages.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = path_stats.join(parents, _MESSAGE_KEY, "left_anti")
    leaves = leaves.withColumn("path_score", F.col("total") / F.col("length"))
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("path_score"), F.desc("length"), "message_id"
    )
    leaves = leaves.select(
        *_MESSAGE_KEY,
        F.row_number().over(rank_window).alias("branch"),
        F.col("message_id").alias("leaf_id"),
        "path_score",
        (F.col("length") - 1).alias("turn"),
    )
    leaves = save(
        leaves
        if max_branches is None
        else leaves.filter(F.col("branch") <= max_branches)
    )

    # Add each path at the highest ancestor level it needs. Each level then doubles the path's resolved messages.
    paths = leaves.limit(0)
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        paths = union_by_name(paths, leaves.filter(F.shiftright("turn", level) == 1))
        message_and_ancestor = F.stack(
            F.lit(2), "message_id", "turn", "above", F.col("turn") - (1 << level)
        )
        paths = paths.join(
            ancestors.select(*_MESSAGE_KEY, "above"), _MESSAGE_KEY, "left"
        )
        paths = paths.select(
            "conv_id",
            "branch",
            "leaf_id",
            "path_score",
            message_and_ancestor.alias("message_id", "turn"),
        )
        paths = paths.filter("turn >= 0")
    paths = union_by_name(paths, leaves.filter("turn = 0"))
    return paths.join(
        messages.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY
    ).drop("message_id")


def _build_ancestor_tables(
    messages: DataFrame, save: SaveFn
) -> tuple[list[DataFrame], DataFrame]:
    """Return a list of ancestor tables and a table of path statistics, built by pointer doubling.

    Ancestor table ``n`` maps each sufficiently deep message to its ancestor ``2 ** n`` levels up (``above``).
    The statistics are the ``length`` and ``total`` score of the path to the root, for each message that has one.
    """
    ancestors = messages.select(
        *_MESSAGE_KEY,
        F.col("parent_id").cast(messages.schema["message_id"].dataType).alias("above"),
        F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total"),
    )
    ancestor_tables = []
    resolved_dfs = []
    prev_count = None
    while True:
        unresolved = ancestors.filter("above is not null")
        resolved_dfs.append(ancestors.filter("above is null"))
        # If no message reaches its root in an iteration, the rest are in a cycle or descend from one.
        if (count := unresolved.count()) in (0, prev_count):
            return ancestor_tables, union_by_name(*resolved_dfs)
        ancestor_tables = [*ancestor_tables, unresolved]
        prev_count = count
        next_ancestors = union_by_name(unresolved, *resolved_dfs).toDF(
            "conv_id", "above", "next_above", "next_length", "next_total"
        )
        ancestors = save(
            unresolved.join(next_ancestors, ["conv_id", "above"], "left").select(
                *_MESSAGE_KEY,
                F.col("next_above").alias("above"),
                (F.col("length") + F.zeroifnull("next_length")).alias("length"),
                (F.col("total") + F.zeroifnull("next_total")).alias("total"),
            )
        )
