"""Tests for selecting and formatting reply tree branches. All conversation turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from landfall.llm import jobs
from landfall.llm.chat import (
    CONTROL_STRINGS,
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
)
from landfall.sources.local import local_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, digest
from tests.support.tables import assert_same_rows, group_by, named_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double, length string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def messages(spark, rows):
    return local_rows(spark, [(*row, "extra") for row in rows], MESSAGE_SCHEMA)


@pytest.mark.parametrize("branches", [2, None])
def test_top_branches_match_reference_traversal(spark, branches):
    rng, rows, expected = Random(6), [], []
    for conv_id, max_parent_distance in enumerate((1, 3, 40)):
        paths, scores = {}, [rng.randint(0, 3) for _ in range(20)]
        for node in range(20):
            parent = (
                rng.randrange(max(node - max_parent_distance, 0), node)
                if node
                else None
            )
            paths[node] = [*paths.get(parent, ()), node]
            rows.append((conv_id, node, parent, "user", f"text {node}", scores[node]))
        leaf_paths = [
            path
            for node, path in paths.items()
            if all(node not in other[:-1] for other in paths.values())
        ]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        for rank, path in enumerate(leaf_paths[:branches], 1):
            expected.append(
                (conv_id, rank, path[-1], [("user", f"text {node}") for node in path])
            )
    formatted_df = format_reply_trees(messages(spark, rows), branches=branches)
    assert_same_rows(
        formatted_df.select("conv_id", "branch", "leaf_id", parse_turns("formatted")),
        expected,
    )


def test_handles_malformed_trees(spark):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "a", "worse", 1.0),
        (1, 2, 1, "a", "better", 2.0),
    ]
    rows += [
        (2, 1, 2, "a", "cycle", 0.0),
        (2, 2, 1, "a", "cycle", 0.0),
        (2, 3, 1, "a", "below", 9.0),
    ]
    rows += [(2, 4, None, "a", "root", float("nan")), (3, 1, 1, "a", "loop", 0.0)]
    rows += [(None, 1, None, "a", "no tree", 0.0), (4, None, None, "a", "no id", 0.0)]
    actual_df = format_reply_trees(messages(spark, rows * 2)).select(
        "conv_id", "path_score", parse_turns("formatted")
    )
    assert_same_rows(
        actual_df, [(1, 1.0, [("", ""), ("a", "better")]), (2, 0.0, [("a", "root")])]
    )


def test_control_strings_are_escaped_and_round_trip(spark):
    rng = Random(7)
    fragments = [*CONTROL_STRINGS, "\\", "<", "<|im_", "|>", "\n", "😀", "$1", "["]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(100)]
    rows = [(conv_id, 0, None, text, text, 0.0) for conv_id, text in enumerate(texts)]
    rows += [
        (conv_id, 1, 0, "assistant", text, 0.0) for conv_id, text in enumerate(texts)
    ]
    parsed_columns = {
        "turns": parse_turns("formatted"),
        "loss": extract_masked_texts("formatted", "loss_mask"),
    }
    result = named_rows(
        format_reply_trees(messages(spark, rows)).withColumns(parsed_columns)
    )
    assert len(result) == len(texts)
    for row in result:
        text = texts[row.conv_id]
        assert [row.formatted.count(control) for control in CONTROL_STRINGS] == [
            2,
            2,
            2,
            0,
            0,
            0,
            0,
            0,
        ]
        assert (row.turns, row.loss) == (
            [{"role": text, "text": text}, {"role": "assistant", "text": text}],
            [text],
        )


def test_flat_conversations_round_trip(spark, sample):
    rows = [tuple(vars(turn).values()) for turn in sample.rows("conversations")]
    rows += [
        (-1, i // 2, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 50_000])
    ]
    rows += [(-2, None, "user", "last"), (-2, 5, None, "twice"), (-2, 5, None, "twice")]
    expected = []
    for conv_id, turns in group_by(rows, lambda row: row[0]).items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for _, turn, role, text in turns
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    assert_same_rows(
        jobs.chat_round_trip(local_rows(spark, rows, TURN_SCHEMA)).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_empty_table(spark):
    assert format_reply_trees(messages(spark, [])).count() == 0
