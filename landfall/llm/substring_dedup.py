"""Remove passages that are exact or near duplicates of text in an earlier document."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    run_start_mask,
    expand_intervals,
    sizes_to_offsets,
    rolling_hashes,
    slice_by_size,
    stable_argsort,
    word_hashes,
)
from landfall.llm.compact_windows import CompactWindows, compact_windows
from landfall.llm.frames import (
    bind_once,
    restore_columns,
    stash_columns,
    split_words_with_whitespace,
    word_count,
)
from landfall.llm.passages import (
    TextBlock,
    WindowSignatures,
    Matcher,
    RepeatedWindows,
    gaps_between,
    total_span_length,
    with_repeated_spans,
)

VERIFICATION_BATCH_SIZE = 1 << 13
PAIR_BATCH_SIZE = 1 << 18

# Maximum compact windows to try per key. The rare-shingle search covers the remaining candidates.
CANDIDATES_PER_KEY = 4


def remove_similar_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: float = 0.8,
    *,
    shingle_words: int = 5,
    num_hashes: int = 6,
    min_collisions: int = 2,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove passages of at least ``min_words`` with a near duplicate in a document with a smaller ``doc_id``.

    Each window of ``min_words`` words, with A-Z lowercased, is treated as a multiset of shingles. Two windows
    are a candidate pair if their MinHash values agree for at least ``min_collisions`` of ``num_hashes`` hash
    functions. They match if their Jaccard similarity is at least ``similarity``.
    Identical windows always collide; with the defaults, windows with similarity 0.8 collide 99.8% of the time.
    For every match, the words from the first shared shingle to the last are removed from the later window.

    Every removal has a verified earlier match. A passage with more copies than fit in ``block_bytes``
    is processed in multiple passes with the same result, since removed windows can still match later ones.

    Adds or overwrites ``n_words``, ``n_removed``, ``spans`` (the maximal removed ranges, as word offsets)
    and ``kept_text``. Rows with a null ID or text are left unchanged.
    Rows with the same ID are treated as one document, which is never matched against itself.
    Texts are never truncated, and empty input produces an empty result.
    """
    if not (
        0 < shingle_words < min_words
        and 0 < similarity <= 1
        and 0 < min_collisions <= num_hashes
    ):
        raise ValueError(
            "need 0 < shingle_words < min_words, 0 < similarity <= 1, 0 < min_collisions <= functions"
        )
    matcher = SimilarWordsMatcher(
        min_words, block_bytes, similarity, shingle_words, num_hashes, min_collisions
    )
    spans_df = with_repeated_spans(stash_columns(docs, "doc_id", "text"), matcher)
    spans = F.col("spans")
    output_columns = {
        "n_words": word_count("text"),
        "n_removed": total_span_length(spans),
        "spans": spans,
        "kept_text": F.when(F.size(spans) == 0, F.col("text")).otherwise(
            bind_once(
                split_words_with_whitespace("text"),
                lambda words: _remove_spans(words, spans),
            )
        ),
    }
    return restore_columns(spans_df.withColumns(output_columns), docs, *output_columns)


@dataclass(frozen=True)
class SimilarWordsMatcher(Matcher):
    """Matches windows from different documents by the Jaccard similarity of their shingles."""

    window: int
    block_bytes: int
    similarity: float
    shingle_words: int
    functions: int
    min_collisions: int
    dtype = np.uint32
    tile = 1 << 10
    within_documents = False
    is_transitive = False

    @property
    def n_shingles(self) -> int:
        return self.window - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Minimum overlap for two multisets of ``n_shingles`` to meet the similarity threshold."""
        similarity = Fraction(str(self.similarity))
        return ceil(2 * self.n_shingles * similarity / (1 + similarity))

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = word_hashes(texts)
        return hashes.astype(self.dtype), offsets

    def marks(self, block: TextBlock, fine: bool) -> WindowSignatures:
        """Key each window by its MinHash values, or by all of its shingles if ``fine`` is set."""
        shingles = rolling_hashes(block.symbols, self.shingle_words)
        if fine:
            positions, _ = expand_intervals(
                block.offsets[:-1], block.offsets[1:] - self.shingle_words + 1
            )
            return WindowSignatures(
                shingles[positions], positions - self.n_shingles + 1, positions + 1
            )
        windows = self.compact_windows(block, shingles)
        return WindowSignatures(windows.key, windows.first, windows.end).fused()

    def quorum(self, fine: bool) -> int:
        return self.min_shared if fine else self.min_collisions

    def repeats(
        self, block: TextBlock, doc_ids: np.ndarray, piece_positions: np.ndarray
    ) -> RepeatedWindows:
        join = _WindowJoin(self, block, doc_ids)
        join.by_min_hash()
        for aligned in (True, False):
            if join.is_open.any():
                join.by_rare_shingles(aligned)
        return RepeatedWindows(*np.concatenate(join.found, axis=1))

    def redundant(
        self, block: TextBlock, doc_ids: np.ndarray, repeats: RepeatedWindows
    ) -> np.ndarray:
        """Return windows with the same relevant shingles and MinHash values as a window in an earlier document.

        The earlier window already removes everything that a match on this route could, and it matches
        every window that its duplicates would.
        """
        shingles = rolling_hashes(block.symbols, self.shingle_words)
        windows = self.compact_windows(block, shingles)
        is_relevant = (
            np.ones(len(shingles), bool)
            if block.is_relevant is None
            else block.is_relevant
        )
        hashes = rolling_hashes(shingles * is_relevant, self.n_shingles)
        starts, compact_idx = expand_intervals(windows.first, windows.end)
        np.add.at(
            hashes, starts, (windows.key * is_relevant[windows.center])[compact_idx]
        )
        window_starts = np.flatnonzero(block.starts_window)
        _, first_idx, group_ids = np.unique(
            hashes[window_starts], return_index=True, return_inverse=True
        )
        window_doc_ids = doc_ids[block.piece[window_starts]]
        return window_starts[window_doc_ids > window_doc_ids[first_idx[group_ids]]]

    def compact_windows(self, block: TextBlock, shingles: np.ndarray) -> CompactWindows:
        ends = block.offsets[1:] - self.shingle_words + 1
        return compact_windows(
            shingles, block.offsets[:-1], ends, self.n_shingles, self.functions
        )


class _WindowJoin:
    """Similarity join of a block's windows against earlier documents. Stops once no match can remove more words."""

    def __init__(
        self, matcher: SimilarWordsMatcher, block: TextBlock, doc_ids: np.ndarray
    ) -> None:
        self.rule, self.block = matcher, block
        shingles = rolling_hashes(block.symbols, matcher.shingle_words)
        size = len(block.symbols)
        self.windows = windows = matcher.compact_windows(block, shingles)
        self.signatures = np.zeros((size, matcher.functions), np.uint64)
        starts, compact_idx = expand_intervals(windows.first, windows.end)
        self.signatures[starts, windows.function[compact_idx]] = windows.key[
            compact_idx
        ]

        self.doc_start = block.offsets[np.searchsorted(doc_ids, doc_ids)][block.piece]
        _, self.tokens = np.unique(shingles, return_inverse=True)
        self.bags = sliding_window_view(
            self.tokens.astype(np.int32), matcher.n_shingles
        )

        # Inverted index: a shingle's postings in earlier documents are ``places[head : head + n_earlier]``.
        self.places = stable_argsort(self.tokens.view(np.uint64))
        is_token_start = run_start_mask(self.tokens[self.places])
        is_doc_start = is_token_start | run_start_mask(self.doc_start[self.places])
        token_heads, doc_heads = np.maximum.accumulate(
            [is_token_start, is_doc_start] * np.arange(size), axis=1
        )
        self.head, self.n_earlier = np.empty((2, size), np.int32)
        self.head[self.places], self.n_earlier[self.places] = (
            token_heads,
            doc_heads - token_heads,
        )

        # Prune windows that share too few shingles or MinHash values with earlier documents to match.
        is_seen = self.n_earlier > 0
        seen_before = sizes_to_offsets(is_seen)
        is_seen_key = is_seen[windows.center]
        may_collide = (
            _coverage_counts(windows.first[is_seen_key], windows.end[is_seen_key], size)
            >= matcher.min_collisions
        )
        self.is_open = (
            seen_before[matcher.n_shingles :] - seen_before[: -matcher.n_shingles]
            >= matcher.min_shared
        )
        self.is_open &= (block.starts_window & may_collide)[: len(self.is_open)]

        # A match is bounded by the window's first and last shingles that occur in earlier documents.
        active = np.flatnonzero(self.is_open)
        seen = np.flatnonzero(is_seen)
        self.first_seen, self.last_seen = np.zeros((2, size), np.int64)
        self.first_seen[active], self.last_seen[active] = (
            seen[seen_before[active]],
            seen[seen_before[active + matcher.n_shingles] - 1],
        )
        self.is_kept = np.ones(size, bool)
        self.found: list = [np.empty((3, 0), np.int64)]

    def by_min_hash(self) -> None:
        """Join each compact window to the first few with the same key, aligned on their shared minimum."""
        key_order = np.argsort(self.windows.key, kind="stable")
        _, key, center, first, end = (column[key_order] for column in self.windows)
        later = np.arange(len(key))
        earlier = np.searchsorted(key, key)
        for _ in range(CANDIDATES_PER_KEY):
            active = np.flatnonzero(self.is_open)
            lower, upper = np.searchsorted(active, [first[later], end[later]])
            has_candidates = (lower < upper) & (
                center[earlier] < self.doc_start[center[later]]
            )
            if not has_candidates.any():
                return
            later = later[has_candidates]
            earlier = earlier[has_candidates]
            active_idx, pair_idx = expand_intervals(
                lower[has_candidates], upper[has_candidates]
            )
            queries = active[active_idx]
            ref_idx = earlier[pair_idx]
            self._compare(
                queries,
                np.clip(
                    queries + center[ref_idx] - center[later[pair_idx]],
                    first[ref_idx],
                    end[ref_idx] - 1,
                ),
            )
            earlier = earlier + 1

    def by_rare_shingles(self, aligned: bool) -> None:
        """Finish searching hot keys by looking up earlier occurrences of each active window's probe shingles.

        Most matches have the shingle at the same offset, so the ``aligned`` search resolves most windows cheaply.
        The unaligned search tries every window that contains the occurrence.
        """
        matcher = self.rule
        offsets = self.block.offsets
        head = self.head
        n_earlier = self.n_earlier
        (queries, shingle), n_scanned = self._telling_shingles(), 0
        while (
            has_candidates := self.is_open[queries] & (n_earlier[shingle] > n_scanned)
        ).any():
            queries = queries[has_candidates]
            shingle = shingle[has_candidates]
            limit = n_scanned + 1 + min(n_scanned, PAIR_BATCH_SIZE // len(queries))
            posting, probe = expand_intervals(
                head[shingle] + n_scanned,
                head[shingle] + np.minimum(n_earlier[shingle], limit),
            )
            position, n_scanned = self.places[posting], limit
            piece = self.block.piece[position]
            bounds = (
                [position + (queries - shingle)[probe]] * 2
                if aligned
                else [position - matcher.n_shingles + 1, position]
            )
            first, last = np.clip(
                bounds, offsets[piece], offsets[piece + 1] - matcher.window
            )
            for batch in slice_by_size(last + 1 - first, PAIR_BATCH_SIZE):
                candidates, pair_idx = expand_intervals(first[batch], last[batch] + 1)
                self._compare(queries[probe[batch][pair_idx]], candidates)

    def _telling_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return active windows paired with probe shingles. Any match that removes more words contains a probe.

        If a match can miss at most k shingles, it must contain one of the k + 1 rarest (prefix filtering).
        To remove a remaining word, it must also contain a shingle at or beyond that word. Of these two sets,
        the one with fewer earlier occurrences is used.
        """
        matcher = self.rule
        active = np.flatnonzero(self.is_open)
        counts = sliding_window_view(self.n_earlier, matcher.n_shingles)[active]
        max_missing = matcher.n_shingles - matcher.min_shared
        is_rare = np.zeros(counts.shape, bool)
        np.put_along_axis(
            is_rare,
            np.argpartition(counts, max_missing)[:, : max_missing + 1],
            True,
            axis=1,
        )

        kept_positions = (
            np.flatnonzero(np.pad(self.is_kept, 1, constant_values=True)) - 1
        )
        middle = np.searchsorted(kept_positions, active + matcher.n_shingles // 2)
        offset = np.arange(matcher.n_shingles)
        left = (kept_positions[middle - 1] - active)[:, None]
        right = (kept_positions[middle] - active)[:, None]
        is_outer = (offset <= left) | (offset + matcher.shingle_words > right)

        use_outer = counts.sum(axis=1, where=is_outer) < counts.sum(
            axis=1, where=is_rare
        )
        row, offset = np.nonzero(np.where(use_outer[:, None], is_outer, is_rare))
        return active[row], active[row] + offset

    def _compare(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Verify pairs with enough MinHash collisions, then deactivate windows with no removable words left."""
        pairs = np.sort(
            (queries * len(self.tokens) + candidates)[self.is_open[queries]]
        )
        queries, candidates = np.divmod(pairs[run_start_mask(pairs)], len(self.tokens))
        collides = (self.signatures[queries] == self.signatures[candidates]).sum(
            axis=1
        ) >= self.rule.min_collisions
        queries, candidates = queries[collides], candidates[collides]
        if not len(queries):
            return
        batches = (
            slice(i, i + VERIFICATION_BATCH_SIZE)
            for i in range(0, len(queries), VERIFICATION_BATCH_SIZE)
        )
        matches = RepeatedWindows(
            *np.concatenate(
                [self._verify(queries[batch], candidates[batch]) for batch in batches],
                axis=1,
            )
        )
        self.found.append(matches)
        self.is_kept &= (
            _coverage_counts(matches.first, matches.end, len(self.is_kept)) == 0
        )
        queries, kept_before = np.flatnonzero(self.is_open), sizes_to_offsets(
            self.is_kept
        )
        first = self.first_seen[queries]
        end = self.last_seen[queries] + self.rule.shingle_words
        self.is_open[queries] = kept_before[end] > kept_before[first]

    def _verify(self, queries: np.ndarray, candidates: np.ndarray) -> RepeatedWindows:
        """Return the matched spans of pairs that meet the similarity threshold.

        Most pairs match by position or have too few equal tokens, so they skip the full multiset intersection.
        """
        query_bags = self.bags[queries]
        candidate_bags = self.bags[candidates]
        min_shared = self.rule.min_shared
        is_shared = query_bags == candidate_bags
        pair_idx = np.arange(len(queries))
        is_match = is_shared.sum(axis=1) >= min_shared
        covers_bounds = (
            is_shared[pair_idx, self.first_seen[queries] - queries]
            & is_shared[pair_idx, self.last_seen[queries] - queries]
        )
        unresolved = np.flatnonzero(~(is_match & covers_bounds))
        merged = np.sort(
            np.hstack([query_bags[unresolved], candidate_bags[unresolved]])
        )
        unresolved = unresolved[
            (merged[:, 1:] == merged[:, :-1]).sum(axis=1) >= min_shared
        ]
        in_intersection = _shared_token_mask(
            query_bags[unresolved], candidate_bags[unresolved]
        )
        is_match[unresolved] = in_intersection.sum(axis=1) >= min_shared
        is_shared[unresolved] |= in_intersection
        queries = queries[is_match]
        is_shared = is_shared[is_match]
        n_leading = is_shared.argmax(axis=1)
        n_trailing = is_shared[:, ::-1].argmax(axis=1)
        return RepeatedWindows(
            queries, queries + n_leading, queries + self.rule.window - n_trailing
        )


def _coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals covering each of ``size`` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]


def _shared_token_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens in ``left`` that are in its row-wise multiset intersection with ``right``."""
    row_prefixes = np.arange(len(left))[:, None] << 32
    left_tokens = (row_prefixes + left).ravel()
    sorted_right = (row_prefixes + np.sort(right, axis=1)).ravel()
    order = np.argsort(left_tokens, kind="stable")
    sorted_left = left_tokens[order]
    occurrence = np.arange(len(sorted_left)) - np.searchsorted(sorted_left, sorted_left)
    is_shared = np.empty(len(left_tokens), bool)
    match_idx = np.searchsorted(sorted_right, sorted_left) + occurrence
    is_shared[order] = (
        np.append(sorted_right, -1).take(match_idx, mode="clip") == sorted_left
    )
    return is_shared.reshape(left.shape)


def _remove_spans(words: Column, spans: Column) -> Column:
    gaps = gaps_between(spans, F.size(words))
    return F.array_join(
        F.flatten(
            F.transform(gaps, lambda gap: F.slice(words, gap["position"], gap["size"]))
        ),
        "",
    )
