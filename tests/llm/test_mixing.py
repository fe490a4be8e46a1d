"""Tests for source mixing against targets computed with exact fractions."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from landfall.llm import jobs
from landfall.llm.mixing import allocate_budget, cyclic_weights, mix_corpus
from landfall.sources.local import local_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, words
from tests.support.tables import assert_same_rows, group_by, named_rows, to_tuples

ROWS = [
    (i, random_text(i, 20 + i), "en", source)
    for i, source in zip(range(90), cycle(["big", "big", None]))
]
ROWS += [(i, text, "en", "tiny") for i, text in enumerate(EDGE_CASE_TEXTS, 100)]
ROWS += [(None, random_text("twin", 70), None, "Twins")] * 6
ROWS += [(200, None, "en", "é"), (201, random_text("long", 30_000), "en", "")]
WEIGHTS = {"": 5, "Twins": 2, "big": 1, "tiny": 5, "é": 2, None: 1}


def expected_targets(sizes: Counter, weights: dict, budget: int) -> dict:
    capped = {}
    while uncapped_sources := [
        source for source in sizes if source not in capped and weights.get(source)
    ]:
        budget_per_weight = Fraction(
            budget - sum(capped.values()),
            sum(weights[source] for source in uncapped_sources),
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_sources
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        capped |= newly_capped
    return capped


def assert_meets_targets(
    allocations: list, weights: dict, budget: int | None = None
) -> None:
    rows_by_source = group_by(allocations, lambda row: row.source)
    sizes = Counter(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    targets = expected_targets(
        sizes, weights, sizes.total() if budget is None else budget
    )
    for source, rows in rows_by_source.items():
        target = float(targets.get(source, 0))
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert max(epochs) <= min(min(epochs) + 1, 3)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def make_weights_df(spark, weights):
    return local_rows(spark, weights, "source string, weight int")


def test_sample_allocation_meets_targets(spark, sample):
    allocations = named_rows(jobs.source_mix(spark, str(sample.folder)))
    docs = sample.rows("documents")
    assert {row.doc_id: row.size for row in allocations} == {
        doc.doc_id: len(words(doc.text)) for doc in docs
    }
    assert_meets_targets(
        allocations,
        dict(zip(sorted({doc.source for doc in docs}), cycle(jobs.SOURCE_WEIGHTS))),
    )


def test_edge_case_rows_meet_capped_targets_in_any_order(spark):
    docs_df = documents(spark, ROWS)
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    assert_same_rows(weights_df, WEIGHTS.items())
    allocations = allocate_budget(docs_df, weights_df).toArrow()
    assert_meets_targets(named_rows(allocations), WEIGHTS)
    assert_same_rows(
        allocate_budget(documents(spark, ROWS[::-1]).repartition(5), weights_df),
        to_tuples(allocations),
    )


@pytest.mark.parametrize("budget", [1000, 10**9])
def test_custom_sizes_and_budget_with_missing_weights(spark, budget):
    weights_df = make_weights_df(
        spark,
        [("big", 1), ("big", 2), (None, 1), ("tiny", None), ("", -1), ("absent", 9)],
    )
    allocations_df = allocate_budget(
        documents(spark, ROWS), weights_df, budget=budget, size=F.col("doc_id")
    )
    assert_meets_targets(named_rows(allocations_df), {"big": 3, None: 1}, budget)


def test_mixed_word_counts_match_allocations(spark):
    docs_df = documents(spark, ROWS)
    weights_df = make_weights_df(spark, WEIGHTS.items())
    texts = {doc_id: text for doc_id, text, *_ in ROWS}
    actual_counts = Counter()
    allocated_counts = Counter()
    for row in named_rows(mix_corpus(docs_df, weights_df)):
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.size == "extra"
            and row.epoch < 3
        )
        actual_counts[row.doc_id] += len(words(row.text))
    for row in named_rows(allocate_budget(docs_df, weights_df)):
        allocated_counts[row.doc_id] += row.taken
    assert actual_counts == allocated_counts


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert mix_corpus(empty_df, cyclic_weights(empty_df, (1,))).count() == 0
