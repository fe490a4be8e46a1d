"""Longest common prefix (LCP) arrays, computed from a Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), stopping at a maximum prefix length. Each level of the
breadth-first search is vectorized.
"""

from __future__ import annotations

import numpy as np

from landfall.llm.arrays import run_start_mask, stable_argsort


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols. ``text`` must end in a unique zero sentinel."""
    rank, prefix_length = text.astype(np.uint64), 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = max((64 - len(text).bit_length()) // rank_bits, 2)
        key = rank.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            key <<= np.uint64(rank_bits)
            key[:-shift] |= rank[shift:]
        order = stable_argsort(key)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        rank[order] = np.cumsum(run_start_mask(key.take(order))) - 1


def build_lcp_array(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the common prefix length of each BWT row and the previous row, capped at ``max_length``.

    Level ``n`` holds the row intervals of strings of length ``n``. Prepending a symbol to such a string
    gives a new interval. If no shorter string's interval ended at the same row, the LCP at that
    boundary is exactly ``n``, and only then is the interval carried over to the next level.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    is_run_start = run_start_mask(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(is_run_start, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(
        np.roll(is_run_start, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_length, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(max_length):
        widths = ends - starts
        lower_bounds = np.repeat(starts, widths)
        rows = np.arange(len(lower_bounds)) + np.repeat(
            ends - np.cumsum(widths), widths
        )
        # The first and last occurrence of each symbol bound its extended interval. Extended intervals
        # within a level are disjoint, so their starts and ends line up when sorted separately.
        first_rows = rows.compress(prev_occurrence.take(rows) < lower_bounds)
        last_rows = rows.compress(next_occurrence.take(rows) >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == max_length)
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]
