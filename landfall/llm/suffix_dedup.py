"""Remove long byte sequences that are exact duplicates of earlier text in the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    POSITION_MASK,
    run_start_mask,
    sizes_to_offsets,
    rolling_hashes,
    sliding_minima,
    pack_positions,
)
from landfall.llm.bwt import build_lcp_array, build_suffix_array
from landfall.llm.frames import bind_once, null_to_empty, restore_columns, stash_columns
from landfall.llm.passages import (
    TextBlock,
    WindowSignatures,
    Matcher,
    RepeatedWindows,
    gaps_between,
    total_span_length,
    with_repeated_spans,
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, *, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same ``text``. Substrings are matched against
    the original input, may overlap, and never span documents. The result is exact: hashes only determine
    where a passage is indexed, and ``block_bytes`` only controls how much is indexed at once.

    Adds or overwrites ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, as byte offsets),
    ``kept_bytes`` and ``kept_text``. Partial UTF-8 characters left at span boundaries are also dropped
    from ``kept_text``.

    Null text is treated as empty and yields a null ``kept_text``. Rows with a null ID are left unchanged and
    excluded from matching. Duplicate rows are treated as one document and all get the same result.
    Texts are never truncated, and empty input produces an empty result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    spans_df = with_repeated_spans(
        stash_columns(docs, "doc_id", "text"), ExactBytesMatcher(min_bytes, block_bytes)
    )
    data = null_to_empty("text").cast("binary")
    spans = F.col("spans")
    output_columns = {
        "n_bytes": F.length(data).cast("long"),
        "n_removed": total_span_length(spans),
        "spans": spans,
        "kept_bytes": bind_once(data, lambda data: _remove_spans(data, spans)).cast(
            "binary"
        ),
        "kept_text": F.when(F.size(spans) == 0, F.col("text")).otherwise(
            bind_once(
                data,
                lambda data: _remove_spans(
                    data, _align_to_utf8_boundaries(data, spans)
                ),
            )
        ),
    }
    return restore_columns(spans_df.withColumns(output_columns), docs, *output_columns)


@dataclass(frozen=True)
class ExactBytesMatcher(Matcher):
    """Matches windows with identical bytes."""

    window: int
    block_bytes: int
    dtype = np.uint8
    tile = 1 << 14
    within_documents = True

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(texts.to_pylist()), np.uint8), sizes_to_offsets(
            pc.binary_length(texts).to_numpy()
        )

    def marks(self, block: TextBlock, fine: bool) -> WindowSignatures:
        """Key each window by its minimizer, or by its full hash if ``fine`` is set.

        The minimizer is the smallest hash among the substrings one third of the window's length.
        """
        length = self.window if fine else max(self.window // 3, 1)
        hashes = rolling_hashes(block.symbols, length)
        minimizers = sliding_minima(pack_positions(hashes), self.window - length + 1)
        starts = np.flatnonzero(
            run_start_mask(minimizers) | run_start_mask(block.starts_window)
        )
        ends = np.append(starts[1:], len(minimizers))
        starts, ends = (
            starts[block.starts_window[starts]],
            ends[block.starts_window[starts]],
        )
        return WindowSignatures(
            hashes[minimizers[starts] & POSITION_MASK], starts, ends
        ).fused()

    def quorum(self, fine: bool) -> int:
        return 1

    def repeats(
        self, block: TextBlock, doc_ids: np.ndarray, piece_positions: np.ndarray
    ) -> RepeatedWindows:
        """Find duplicate windows by grouping adjacent suffixes whose LCP is at least the window length."""
        text = np.append(block.symbols.astype(np.uint16) + 1, np.uint16(0))
        suffixes = build_suffix_array(text, self.window)
        group_ids = np.cumsum(
            build_lcp_array(text[suffixes - 1], self.window) < self.window
        )
        is_window = np.append(block.starts_window, False)[suffixes]
        windows = suffixes[is_window]
        is_group_start = run_start_mask(group_ids[is_window])
        positions = (
            windows + (piece_positions - block.offsets[:-1])[block.piece[windows]]
        )
        first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        duplicates = windows[positions > first_positions[np.cumsum(is_group_start) - 1]]
        return RepeatedWindows(duplicates, duplicates, duplicates + self.window)


def _remove_spans(data: Column, spans: Column) -> Column:
    gaps = gaps_between(spans, F.length(data))
    segments = F.transform(
        gaps, lambda gap: F.substring(data, gap["position"], gap["size"]).cast("string")
    )
    return F.array_join(segments, "")


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand spans so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = [(offset + step * distance).cast("int") for distance in range(4)]
        char_starts = (
            F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        )
        return F.coalesce(*char_starts, offset)

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )
