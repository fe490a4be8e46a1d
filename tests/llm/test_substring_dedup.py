"""Tests for near-duplicate passage removal against a brute-force comparison of all windows."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import jobs
from landfall.llm.arrays import permutation_multipliers, mix_hashes
from landfall.llm.compact_windows import compact_windows
from landfall.llm.substring_dedup import remove_similar_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_text,
    words,
)
from tests.support.tables import named_rows

PASSAGE = random_text("passage", 120)


def shingles(text: str | None, shingle_size: int = 5) -> list[tuple]:
    tokens = (text or "").encode().lower().split()
    return [
        tuple(tokens[i : i + shingle_size])
        for i in range(len(tokens) - shingle_size + 1)
    ]


def brute_force_duplicate_words(rows: list[tuple]) -> dict[int, set[int]]:
    """Map each document ID to the word positions covered by near-duplicate windows.

    A 46-shingle window is a near duplicate if its multiset Jaccard similarity to a
    window in an earlier document is at least 0.8.
    """
    inverted_index = defaultdict(list)
    indexed_windows = []
    duplicate_positions = defaultdict(set)
    for doc_id, text in sorted(set(rows)):
        doc_shingles = shingles(text)
        windows = [
            Counter(doc_shingles[i : i + 46]) for i in range(len(doc_shingles) - 45)
        ]
        for i, window in enumerate(windows):
            # A match lacks at most five of the window's shingles, so probing any six finds it.
            candidates = {
                window_id
                for shingle in doc_shingles[i : i + 6]
                for window_id in inverted_index[shingle]
            }
            if any(
                (overlap := (window & indexed_windows[window_id]).total())
                >= 0.8 * (92 - overlap)
                for window_id in candidates
            ):
                duplicate_positions[doc_id].update(range(i, i + 50))
        for window in windows:
            for shingle in window:
                inverted_index[shingle].append(len(indexed_windows))
            indexed_windows.append(window)
    return duplicate_positions


def removed(row) -> set[int]:
    return {pos for span in row.spans for pos in range(span["start"], span["end"])}


def surround_with_random_text(seed: int, passage: str) -> str:
    return f"{random_text(seed, 30)} {passage}\n{random_text(-seed - 1, 30)}"


@settings(max_examples=100)
@given(
    tokens=st.lists(st.integers(1, 9), min_size=1, max_size=60),
    length=st.integers(1, 12),
)
@pytest.mark.parametrize("periods", [1, 30])
def test_compact_windows_emit_each_subsequence_minhash_once(periods, tokens, length):
    tokens = tokens * periods
    hashes = mix_hashes(np.array(tokens, np.uint64))
    windows = compact_windows(hashes, np.array([0]), np.array([len(tokens)]), length, 2)
    actual = [
        (hash_idx, pos, minhash)
        for hash_idx, minhash, _, start, end in zip(*windows)
        for pos in range(start, end)
    ]
    starts = range(len(tokens) - length + 1)
    multipliers = enumerate(permutation_multipliers(2))
    assert actual == [
        (hash_idx, pos, (hashes[pos : pos + length] * multiplier).min())
        for hash_idx, multiplier in multipliers
        for pos in starts
    ]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    tokens = words(PASSAGE)
    duplicates = [PASSAGE.upper(), replace_words(PASSAGE, 60), " ".join(tokens[:50])]
    duplicates += [
        " ".join([*tokens[:60], "inserted", *tokens[60:]]),
        " ".join(tokens[:58] + tokens[59:]),
    ]
    non_duplicates = [
        " ".join(tokens[9:58]),
        replace_words(PASSAGE, *range(0, 120, 9)),
        random_text("own", 60) + " " + random_text("own", 60),
    ]
    rows = [
        (i, surround_with_random_text(i, passage))
        for i, passage in enumerate([PASSAGE, *duplicates, *non_duplicates])
    ]
    result = {
        row.doc_id: row
        for row in named_rows(remove_similar_passages(documents(spark, rows)))
    }
    duplicate_positions = brute_force_duplicate_words(rows)
    for doc_id, text in rows:
        assert removed(result[doc_id]) <= duplicate_positions[doc_id]
        expected_text = (
            f"{random_text(doc_id, 30)} {random_text(-doc_id - 1, 30)}"
            if 1 <= doc_id <= len(duplicates)
            else text
        )
        assert result[doc_id].kept_text == expected_text


def test_frequent_passage_split_across_blocks_is_kept_once(spark):
    rows = [(i, surround_with_random_text(i, PASSAGE)) for i in range(150)]
    result = named_rows(
        remove_similar_passages(documents(spark, rows), block_bytes=6000)
    )
    assert {row.doc_id: removed(row) for row in result} == {
        i: set(range(30, 150) if i else ()) for i, _ in rows
    }


@pytest.mark.parametrize("block_bytes", [6000, 1 << 19])
def test_finds_match_after_many_below_threshold_candidates(spark, block_bytes):
    prefix_words = words(PASSAGE)[:44]
    rows = [
        (i, surround_with_random_text(i, " ".join(prefix_words))) for i in range(150)
    ]
    rows += [
        (i, surround_with_random_text(i, " ".join(words(PASSAGE)[:50])))
        for i in (150, 151)
    ]
    result = named_rows(
        remove_similar_passages(documents(spark, rows), block_bytes=block_bytes)
    )
    assert {row.doc_id: removed(row) for row in result if row.spans} == {
        151: set(range(30, 80))
    }


@pytest.mark.parametrize("block_bytes", [6000, 1 << 19])
def test_partial_match_does_not_mask_exact_match(spark, block_bytes):
    # The footer and its modified first copy are synthetic.
    footer = random_text("footer", 52)
    rows = [
        (i, f"{random_text(i, 30)} {footer if i else replace_words(footer, 49)}")
        for i in range(40)
    ]
    result = named_rows(
        remove_similar_passages(documents(spark, rows), block_bytes=block_bytes)
    )
    assert {row.doc_id: removed(row) for row in result if row.spans} == {
        i: set(range(30, 82)) for i in range(2, 40)
    }


def test_finds_match_without_aligned_shingles(spark):
    # A synthetic passage and a copy with its halves swapped.
    tokens = words(PASSAGE)[:50]
    rows = [
        (0, surround_with_random_text(0, " ".join(tokens))),
        (1, surround_with_random_text(1, " ".join(tokens[25:] + tokens[:25]))),
    ]
    result = named_rows(remove_similar_passages(documents(spark, rows)))
    assert {row.doc_id: removed(row) for row in result} == {
        0: set(),
        1: set(range(30, 80)),
    }


@pytest.mark.parametrize("block_bytes", [6000, 1 << 19])
def test_removes_near_duplicate_chain_after_frequent_passage(spark, block_bytes):
    # Each synthetic copy changes one more word, so the only earlier copy it matches is its predecessor.
    passage = random_text("chain", 60)
    chain = [
        replace_words(passage, *(25, 35, 15, 42)[:n_edits]) for n_edits in range(1, 5)
    ]
    rows = [
        (i, surround_with_random_text(i, text))
        for i, text in enumerate([passage] * 150 + chain)
    ]
    result = named_rows(
        remove_similar_passages(documents(spark, rows), block_bytes=block_bytes)
    )
    assert {row.doc_id: removed(row) for row in result} == {
        i: set(range(30, 90) if i else ()) for i, _ in rows
    }


def test_spans_do_not_depend_on_block_size(spark):
    # Synthetic copies derived from each other by random edits, with surrounding text that often shares a few words.
    rng, copies = Random(0), [PASSAGE] * 20
    for _ in range(130):
        copies.append(replace_words(rng.choice(copies), rng.randrange(120)))
    rng.shuffle(copies)
    texts = (
        " ".join([*rng.choices("abcd", k=8), copy, *rng.choices("abcd", k=8)])
        for copy in copies
    )
    docs_df = documents(spark, enumerate(texts))
    small_block_rows, large_block_rows = (
        named_rows(remove_similar_passages(docs_df, block_bytes=size))
        for size in (6000, 1 << 19)
    )
    assert {row.doc_id: removed(row) for row in small_block_rows} == {
        row.doc_id: removed(row) for row in large_block_rows
    }


def test_handles_edge_case_long_periodic_and_duplicate_rows(spark):
    long_text = random_text("long", 20_000)
    periodic_text = "la di " * 900
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (None, long_text),
        (3, periodic_text),
        (4, periodic_text),
    ]
    result = named_rows(remove_similar_passages(documents(spark, rows)))
    assert len(result) == len(rows)
    for row in result:
        is_duplicate = row.doc_id in (2, 4)
        assert (row.n_removed, row.kept_text) == (
            (row.n_words, "") if is_duplicate else (0, row.text)
        )
        assert (row.n_words, row.variant) == (len(words(row.text)), "extra")


def test_removes_exact_duplicates_and_preserves_unique_text_in_sample(spark, sample):
    removed_counts = {
        row.doc_id: row.n_removed
        for row in named_rows(jobs.similar_passages(spark, str(sample.folder)))
    }
    seen = set()
    for doc in sorted(sample.rows("documents"), key=lambda doc: doc.doc_id):
        ngrams = [
            (start, n, hash(ngram))
            for n in (50, 5)
            for start, ngram in enumerate(shingles(doc.text, n))
        ]
        duplicate_positions = {
            pos
            for start, n, ngram_hash in ngrams
            if n == 50 and ngram_hash in seen
            for pos in range(start, start + 50)
        }
        assert removed_counts[doc.doc_id] >= len(duplicate_positions)
        assert (
            not removed_counts[doc.doc_id]
            or sum(ngram_hash in seen for _, _, ngram_hash in ngrams) >= 41
        )
        seen.update(ngram_hash for _, _, ngram_hash in ngrams)


def test_empty_table_and_invalid_options(spark):
    assert remove_similar_passages(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_similar_passages(documents(spark, []), min_words=5)


def test_removes_footers_and_edit_chains_regardless_of_minhash_position(spark):
    # Use many synthetic footers and edit chains, since a case is trivial when a MinHash falls on the edited words.
    passage, cases = random_text("chain", 60), []
    for footer in (random_text(f"footer {seed}", 52) for seed in range(8)):
        cases += [(replace_words(footer, 49), 0), (footer, 0), (footer, 52)]
    cases += [(passage, 0), *[(passage, 60)] * 100]
    cases += [
        (replace_words(passage, *positions), 60)
        for pos in range(20, 30)
        for positions in ([pos], [pos, pos + 10])
    ]
    docs_df = documents(
        spark,
        [(i, surround_with_random_text(i, text)) for i, (text, _) in enumerate(cases)],
    )
    result = named_rows(remove_similar_passages(docs_df, block_bytes=6000))
    assert {row.doc_id: row.n_removed for row in result} == {
        i: n_removed for i, (_, n_removed) in enumerate(cases)
    }
