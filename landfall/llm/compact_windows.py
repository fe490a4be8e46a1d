"""Compact windows: all subsequences of a text, grouped by their min-hash.

In the Cartesian tree of a text's token hashes, every subsequence that contains a node's token and stays
within its subtree has that token's hash as its min-hash. Only subtrees that meet the minimum length
are visited, of which there are about ``2 * tokens / length``. See Peng, Wang and Deng, "Near-duplicate
sequence search at scale for large language model memorization evaluation" (2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from landfall.llm.arrays import (
    POSITION_MASK,
    run_start_mask,
    expand_intervals,
    permutation_multipliers,
    slice_by_size,
    sliding_minima,
    stable_argsort,
    pack_positions,
)

# Build trees in batches of about this many tokens to keep the sparse table small.
TOKEN_BATCH_SIZE = 25_000

# Trees of random hashes rarely exceed this depth. Trees of periodic text have one level per period.
TYPICAL_TREE_DEPTH = 16


class CompactWindows(NamedTuple):
    """Parallel arrays of windows, sorted by position within each hash ``function``. Subsequences that
    start in ``[first, end)`` have min-hash ``key``, which is the hash of the token at ``center``.
    """

    function: np.ndarray
    key: np.ndarray
    center: np.ndarray
    first: np.ndarray
    end: np.ndarray


def compact_windows(
    tokens: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
    n_hash_functions: int,
) -> CompactWindows:
    """Group the subsequences of ``length`` tokens within each ``[start, end)`` range by min-hash."""
    results = []
    for batch in slice_by_size(ends - starts, TOKEN_BATCH_SIZE):
        start, stop = starts[batch][0], ends[batch][-1]
        bounds = (starts[batch] - start, ends[batch] - start)
        function_ids, keys, *positions = _build_tree_nodes(
            tokens[start:stop], *bounds, length, n_hash_functions
        )
        results.append((function_ids, keys, *(pos + start for pos in positions)))
    return CompactWindows(*map(np.concatenate, zip(*results, strict=True)))


def _build_tree_nodes(
    tokens: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
    n_hash_functions: int,
) -> CompactWindows:
    """Traverse all Cartesian trees together, level by level, splitting each subtree at its minimum hash."""
    hashes = (permutation_multipliers(n_hash_functions)[:, None] * tokens).ravel()
    sparse_table = _build_sparse_table(
        pack_positions(hashes), length, int(np.max(ends - starts))
    )
    function_offsets = np.arange(n_hash_functions)[:, None] * len(tokens)
    left = (function_offsets + starts).ravel()
    right = (function_offsets + ends).ravel()
    nodes = []
    for _ in range(TYPICAL_TREE_DEPTH):
        eligible = np.flatnonzero(right - left >= length)
        left, right = left[eligible], right[eligible]
        level = np.frexp((right - left) // length)[1] - 1
        range_min = np.minimum(
            sparse_table[level, left], sparse_table[level, right - (length << level)]
        )
        root = (range_min & POSITION_MASK).view(np.int64)
        nodes.append(
            (
                root,
                np.maximum(left, root - length + 1),
                np.minimum(root, right - length) + 1,
            )
        )
        left = np.concatenate([left, root + 1])
        right = np.concatenate([root, right])

    # Compute any deeper nodes in one pass: they are the minima of their subtrees' shortest subsequences.
    window_starts, _ = expand_intervals(left, np.maximum(right - length + 1, left))
    roots = (sparse_table[0, window_starts] & POSITION_MASK).view(np.int64)
    is_run_start = run_start_mask(roots)
    nodes.append(
        (
            roots[is_run_start],
            window_starts[is_run_start],
            window_starts[np.roll(is_run_start, -1)] + 1,
        )
    )

    nodes = np.concatenate(nodes, axis=1)
    positions = nodes.take(stable_argsort(nodes[0].view(np.uint64)), axis=1)
    function_ids = positions[0] // len(tokens)
    return CompactWindows(
        function_ids,
        hashes[positions[0]],
        *(pos - function_ids * len(tokens) for pos in positions),
    )


def _build_sparse_table(
    values: np.ndarray, min_length: int, max_length: int
) -> np.ndarray:
    """Build a range-minimum sparse table: row ``n`` holds the minima of windows of size ``min_length * 2 ** n``."""
    table = np.empty(
        (max(max_length // min_length, 1).bit_length(), len(values)), values.dtype
    )
    table[0] = sliding_minima(values, min_length)
    for level in range(1, len(table)):
        half = min_length << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
