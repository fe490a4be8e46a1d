"""Tests for exact byte-level substring deduplication against a brute-force set of all windows."""

from __future__ import annotations

from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import jobs, passages
from landfall.llm.bwt import build_lcp_array, build_suffix_array
from landfall.llm.suffix_dedup import ExactBytesMatcher, remove_repeated_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, digest, documents, random_text
from tests.support.tables import assert_same_rows, named_rows


def brute_force_dedup(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple]:
    """Map each document ID to its byte count, removed byte count, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                removed_mask[i : i + window_size] = True
            seen.add(data[i : i + window_size])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            len(data),
            int(removed_mask.sum()),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window_size: int, **options
) -> None:
    expected = brute_force_dedup(dict(rows), window_size)
    result_df = remove_repeated_bytes(documents(spark, rows), window_size, **options)
    actual_df = result_df.select(
        "doc_id", "n_bytes", "n_removed", "spans", "kept_bytes"
    )
    assert_same_rows(actual_df, [(doc_id, *expected[doc_id]) for doc_id, _ in rows])


@settings(max_examples=200)
@given(
    symbols=st.lists(st.integers(1, 3), max_size=30),
    copies=st.integers(1, 6),
    limit=st.integers(1, 70),
)
def test_lcp_array_matches_naive_suffix_sort(symbols, copies, limit):
    text = np.array([*symbols * copies, 0], np.uint16)
    suffixes = sorted(text[i:].tolist() for i in range(len(text)))
    expected = [
        min(len(commonprefix(pair)), limit) for pair in pairwise([[], *suffixes])
    ]
    assert (
        build_lcp_array(text[build_suffix_array(text, limit) - 1], limit).tolist()
        == expected
    )


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_dedup(
        {doc.doc_id: doc.text for doc in sample.rows("documents")}, 100
    )
    assert_same_rows(
        jobs.repeated_bytes(spark, str(sample.folder)),
        [
            (doc_id, n_bytes, n_removed, len(spans), digest(kept_bytes))
            for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected.items()
        ],
    )


def test_handles_edge_case_long_periodic_and_duplicate_rows(spark):
    long_text = random_text("long", 30_000)
    passage = random_text("passage", 40)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text[9000:90_000]} {long_text[:300]}",
        "a" * 40_000,
        "ab" * 300,
        "😀" * 26,
    ]
    texts += [
        passage[:60],
        passage[60:120],
        passage[:120],
        passage[:99] + "!",
        "!" + passage[:100],
    ]
    rows = list(enumerate(texts, -3))
    assert_matches_brute_force(spark, [*rows, *rows[-3:]], 100)


def test_frequent_passages_split_across_blocks_match_brute_force(spark, monkeypatch):
    rng = Random(2)
    search_calls = []
    original_search = passages._search
    monkeypatch.setattr(ExactBytesMatcher, "tile", 64)
    monkeypatch.setattr(
        passages,
        "_search",
        lambda *args: search_calls.append(0) or original_search(*args),
    )
    noise = ["".join(rng.choices("ab", k=60)) for _ in range(240)]
    rows = [(i, noise[i] + random_text("hot", 20) + noise[-i]) for i in range(120)]
    assert_matches_brute_force(spark, rows, 16, block_bytes=1500)
    assert len(search_calls) > 1


def test_preserves_character_boundaries_and_rows_with_null_id_or_text(spark):
    rows = [(1, "éabcdefgh😀"), (2, "x©abcdefgh😁y"), (None, "éabcdefgh😀"), (3, None)]
    result_df = remove_repeated_bytes(documents(spark, rows), 8)
    assert {row.doc_id: row.kept_text for row in named_rows(result_df)} == dict(
        rows
    ) | {2: "xy"}
    assert result_df.columns.count("spans") == 1 and "variant" in result_df.columns


def test_empty_table_and_invalid_length(spark):
    assert_matches_brute_force(spark, [], 100)
    with pytest.raises(ValueError):
        remove_repeated_bytes(documents(spark, []), 1)
