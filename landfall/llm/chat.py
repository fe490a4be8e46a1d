"""Format the top-ranked branches of reply trees as training conversations, and parse them back into turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.reply_trees import select_best_paths
from landfall.workspace import materialize, saved_steps

# Chat template for one turn: OPEN role SEPARATE text CLOSE.
OPEN = "<|im_start|>"
SEPARATE = "<|im_sep|>"
CLOSE = "<|im_end|>"

# Special tokens of this and other common chat templates, escaped in message text to prevent injection.
CONTROL_STRINGS = (
    OPEN,
    SEPARATE,
    CLOSE,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)


def format_reply_trees(
    messages_df: DataFrame, *, branches: int | None = 1, loss_role: str = "assistant"
) -> DataFrame:
    """Format the top ``branches`` paths of each tree (all paths if ``None``), one conversation per path.

    ``messages_df`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. Paths are ranked by mean score, then by length, then by the smaller leaf id. Returns ``conv_id``,
    ``branch`` (1-based), ``leaf_id``, ``path_score``, ``formatted`` and ``loss_mask``: the ``start`` (0-based) and
    ``length``, in code points, of each ``loss_role`` message's text within ``formatted``.

    A null role or text is treated as empty, and a null score as 0. A message whose parent is null or missing is a root.
    Messages missing either id, and those in or descended from a cycle, are dropped. Rows are deduplicated on both
    ids, keeping the highest score. Trees can be of any size; only a selected path has to fit in one row.
    Empty input produces empty output.
    """
    path_cols = ["conv_id", "branch", "leaf_id", "path_score"]
    with saved_steps(messages_df.sparkSession) as save:
        turns_df = select_best_paths(messages_df, branches, save).withColumn(
            "text", escape_control_strings("text")
        )
        formatted_turn = F.concat(
            F.lit(OPEN),
            escape_control_strings("role"),
            F.lit(SEPARATE),
            "text",
            F.lit(CLOSE),
        )
        turns_df = turns_df.withColumns(
            {"marked": formatted_turn, "length": F.length("text")}
        )
        end_offset = F.sum(F.length("marked")).over(
            Window.partitionBy("conv_id", "branch").orderBy("turn")
        )
        turns_df = turns_df.withColumn(
            "start", (end_offset - len(CLOSE) - F.col("length")).cast("int")
        )
        ordered_turns = F.sort_array(F.collect_list(F.struct("turn", "marked")))
        loss_spans = F.collect_list(
            F.when(F.col("role") == loss_role, F.struct("start", "length"))
        )
        return materialize(
            turns_df.groupBy(*path_cols).agg(
                F.array_join(ordered_turns["marked"], "").alias("formatted"),
                F.sort_array(loss_spans).alias("loss_mask"),
            )
        )


def escape_control_strings(text: Column | str) -> Column:
    """Double each backslash, and insert a backslash after the first character of each control string."""
    return F.regexp_replace(
        text, rf"\\|(?={'|'.join(map(_quote_regex, CONTROL_STRINGS))}).", r"$0\\"
    )


def unescape_control_strings(text: Column | str) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, SEPARATE, 1)
        text = F.substring_index(turn, SEPARATE, -1)
        return F.struct(
            unescape_control_strings(role).alias("role"),
            unescape_control_strings(text).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(
            formatted, F.lit(f"(?s){_quote_regex(OPEN)}(.*?){_quote_regex(CLOSE)}"), 1
        ),
        parse_turn,
    )


def extract_masked_texts(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Extract and unescape the text of each span in a loss mask."""
    return F.transform(
        loss_mask,
        lambda span: unescape_control_strings(
            F.substring(formatted, span["start"] + 1, span["length"])
        ),
    )


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
