"""Tests for Hamming nearest-neighbor search, checked against a brute-force scan."""

from __future__ import annotations

from random import Random

import pytest

from landfall.llm import jobs
from landfall.llm.hamming import find_nearest_neighbors, sign_code
from landfall.sources.local import local_rows
from tests.llm.corpus import run_reference_sql
from tests.support.tables import assert_same_rows, to_tuples


def make_codes_df(spark, rows):
    return local_rows(
        spark,
        [(*row, "extra") for row in rows],
        "id long, code binary, distance string",
    )


def brute_force_knn(items, queries, k: int):
    for query_id, query_code in set(queries):
        distances = (
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), item_id)
            for item_id, code in set(items)
        )
        for rank, (distance, item_id) in enumerate(sorted(distances)[:k], 1):
            yield query_id, rank, item_id, distance


def test_sample_matches_brute_force_scan(spark, sample):
    expected = to_tuples(run_reference_sql("nearest_embeddings", sample.folder))
    assert_same_rows(jobs.nearest_embeddings(spark, str(sample.folder)), expected)


@pytest.mark.parametrize(("n_bytes", "segments"), [(2, 3), (12, None)])
def test_handles_ties_skewed_codes_and_invalid_rows(spark, n_bytes, segments):
    rng = Random(n_bytes)
    items = [
        (i - 9, rng.randbytes(n_bytes) if i % 3 else bytes(n_bytes)) for i in range(300)
    ]
    queries = [*items[:12], items[1], (999, b"\xff" * n_bytes)]
    invalid_rows = [
        (None, bytes(n_bytes)),
        (-50, None),
        (-51, b""),
        (-52, bytes(n_bytes + 1)),
    ]
    input_dfs = (
        make_codes_df(spark, rows + invalid_rows)
        for rows in (items + items[:20], queries)
    )
    assert_same_rows(
        find_nearest_neighbors(*input_dfs, 5, segments=segments),
        brute_force_knn(items, queries, 5),
    )


@pytest.mark.parametrize("items", [[], [(1, b"\xff"), (2, b"\x01")]])
def test_fewer_items_than_k(spark, items):
    queries = [(7, b"\x00")]
    assert_same_rows(
        find_nearest_neighbors(
            make_codes_df(spark, items), make_codes_df(spark, queries)
        ),
        brute_force_knn(items, queries, 10),
    )


def test_sign_codes(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, float("nan"), 2.0, -0.0, 1e-30, 3.0]]
    codes_df = local_rows(
        spark, [(vector,) for vector in vectors], "v array<float>"
    ).select(sign_code("v"))
    assert to_tuples(codes_df) == [(None,), (None,), (bytes([0b10000101, 0b10000000]),)]
