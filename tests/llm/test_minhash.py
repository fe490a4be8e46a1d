"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

from landfall.llm import jobs
from landfall.llm.components import find_connected_components
from landfall.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from landfall.sources.local import local_rows
from landfall.workspace import saved_steps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    words,
)
from tests.support.tables import assert_same_rows


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingle_sets[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if (
            overlap
            and 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap)
            and group_ids[a] != group_ids[b]
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def group_with_spark(spark, rows: list[tuple], **options):
    groups_df = find_near_duplicate_groups(documents(spark, rows), **options)
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def test_sample_matches_brute_force(spark, sample):
    rows = [(doc.doc_id, doc.text) for doc in sample.rows("documents")]
    assert_same_rows(
        jobs.near_duplicates(spark, str(sample.folder)), brute_force_groups(rows, 4)
    )


def test_handles_edge_case_long_borderline_and_duplicate_rows(spark):
    long_text = random_text("long", 30_000)
    at_threshold = words(random_text("at", 104))
    below_threshold = words(random_text("below", 104))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "one  two",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    texts += [long_text, replace_words(long_text, 5, 999)]
    texts += map(
        " ".join,
        (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]),
    )
    rows = list(enumerate(texts, -5))
    rows += rows[-4:]
    null_id_rows = [(None, "one"), (None, "unlike any other")]
    expected = [
        *brute_force_groups(rows, 5),
        (None, 1, -2, False),
        (None, 1, None, True),
    ]
    assert_same_rows(group_with_spark(spark, rows + null_id_rows), expected)
    deduplicated_rows = {
        row
        for row, assignment in zip(rows + null_id_rows, expected, strict=True)
        if assignment[-1]
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows + null_id_rows)).select(
            "doc_id", "text"
        ),
        deduplicated_rows,
    )


def test_many_borderline_duplicates_match_brute_force_with_small_blocks(spark):
    rng = Random(3)
    base_text = random_text("crowd", 150)
    rows = [
        (i, replace_words(base_text, *rng.sample(range(150), rng.randint(1, 4))))
        for i in range(150)
    ]
    expected = brute_force_groups(rows, 5)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 100
    assert_same_rows(group_with_spark(spark, rows, block_bytes=60_000), expected)


def test_long_chain_becomes_one_component(spark):
    nodes = Random(4).sample(range(-20, 20), 40)
    with saved_steps(spark) as checkpoint:
        parents_df = find_connected_components(
            local_rows(spark, [*pairwise(nodes), (50, 50)], "a long, b long"),
            checkpoint,
        )
        assert_same_rows(parents_df, [(node, -20) for node in nodes if node != -20])


def test_collision_threshold_depends_on_false_negative_rate():
    assert SimilarityConfig(similarity=1).min_collisions == 128
    assert (
        SimilarityConfig(miss_chance=1e-9).min_collisions
        < SimilarityConfig().min_collisions
        < 0.8 * 128
    )


def test_empty_table(spark):
    assert group_with_spark(spark, []).count() == 0
