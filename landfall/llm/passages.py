"""Group candidate duplicate passages into blocks small enough for a single task to index.

Texts are sequences of symbols (bytes or words), and a *window* is a fixed number of consecutive symbols.

1. A matcher assigns *signature* keys to runs of windows, such that matching windows share keys.
2. Keys that occur once are dropped. Each remaining key gets a *route*, a partition key that identifies the
   text segment where it first occurs. The keys of a copied passage share a route, so their windows merge
   back into that passage and are shuffled once. If a match requires ``n`` shared keys, a window is not sent
   to the routes of its ``n - 1`` most frequent keys (prefix filtering).
3. The passages of a route are searched together, with several routes packed into each block.
4. A route too large for one block is salted into partitions. Each partition finds its local duplicates and
   drops the windows made redundant by an earlier one. The remaining windows, matched or not, return to
   step 1 with the matcher's fine-grained signatures. Each pass should reduce the number of copies by a large
   factor. If it does not, every pair of partitions within a route is compared once.

Two windows are guaranteed to be compared on the route of their rarest shared key. Keys rarer than all of a
route's own keys are therefore not *relevant* to it, and copies that differ only in those keys are interchangeable.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, groupby
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    run_start_mask,
    find_covered_intervals,
    expand_intervals,
    sizes_to_offsets,
    iter_rows,
    slice_by_size,
    stable_argsort,
)
from landfall.operators.joins import join_lookup, union_by_name
from landfall.workspace import SaveFn, materialize, saved_steps

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
TEXT_SLICE_BYTES = 1 << 21

# Blocks of these sizes fit in the CPU cache during processing.
SIGNATURE_BLOCK_BYTES = 96 << 10
SEARCH_BLOCK_BYTES = 48 << 10

# A signature's start position and window count are packed into one integer, with the count in the low bits.
_RUN_BITS = 16


@dataclass
class TextBlock:
    """Text segments concatenated in corpus order."""

    symbols: np.ndarray
    offsets: np.ndarray
    window: int
    is_relevant: np.ndarray | None = (
        None  # Whether the fine-grained key at each position is relevant, if known.
    )

    @cached_property
    def piece(self) -> np.ndarray:
        """The index of the segment that contains each position."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @cached_property
    def starts_window(self) -> np.ndarray:
        """A mask of the positions that start a full window within their segment."""
        return np.arange(len(self.symbols)) <= np.repeat(
            self.offsets[1:] - self.window, np.diff(self.offsets)
        )


class WindowSignatures(NamedTuple):
    """Signatures for runs of windows. Each ``key`` applies to the windows that start in ``[first, end)``."""

    key: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def fused(self) -> WindowSignatures:
        """Merge adjacent runs with the same key, as found in periodic text.

        Merged runs are emitted twice so that they still count as duplicates.
        """
        is_run_start = run_start_mask(self.key) | (self.first != np.roll(self.end, 1))
        first_idx = np.flatnonzero(is_run_start)
        last_idx = np.flatnonzero(np.roll(is_run_start, -1))
        first_idx, last_idx = np.repeat(
            [first_idx, last_idx], 1 + (last_idx > first_idx), axis=1
        )
        return WindowSignatures(
            self.key[first_idx], self.first[first_idx], self.end[last_idx]
        )


class RepeatedWindows(NamedTuple):
    """Windows that match an earlier window, with the position range ``[first, end)`` that each covers."""

    windows: np.ndarray
    first: np.ndarray
    end: np.ndarray


class Matcher(ABC):
    """Base class that defines when windows match and finds the repeated windows in a block."""

    window: int
    dtype: type
    tile: int  # Maximum number of windows per text segment.
    block_bytes: int
    within_documents: bool
    is_transitive = True  # If False, each fine-grained signature represents the start position of its last window.

    @abstractmethod
    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all texts and the start offset of each text."""

    @abstractmethod
    def marks(self, block: TextBlock, fine: bool) -> WindowSignatures:
        """Compute keys shared by matching windows: a few per window, or many more selective ones if ``fine``."""

    @abstractmethod
    def quorum(self, fine: bool) -> int:
        """Return the minimum number of signatures that two windows must share to match."""

    @abstractmethod
    def repeats(
        self, block: TextBlock, doc_ids: np.ndarray, corpus_positions: np.ndarray
    ) -> RepeatedWindows:
        """Find the repeated windows in a block, given each segment's document ID and start in corpus order."""

    def redundant(
        self, block: TextBlock, doc_ids: np.ndarray, repeats: RepeatedWindows
    ) -> np.ndarray:
        """Return the windows that later passes can skip. For transitive matching, these are all repeated windows."""
        return repeats.windows


def with_repeated_spans(rows: DataFrame, matcher: Matcher) -> DataFrame:
    """Add a ``spans`` column with the maximal repeated symbol ranges of each row, in order.

    Requires ``doc_id`` and ``text``. Rows where either is null get no spans. Texts that share an ID are
    distinguished and ordered by their hash.
    """
    rows = rows.withColumn("variant", F.hash("text"))
    segments = rows.filter(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    ).select(
        F.col("doc_id").cast("long"),
        "variant",
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("content"),
    )
    with saved_steps(rows.sparkSession) as save:
        span_dfs, prev_n_partitions = [], inf
        for iteration in count():
            passages = save(_route_passages(segments, matcher, iteration > 0, save))
            route_sizes = passages.groupBy("route").agg(
                F.sum("n_bytes").alias("n_bytes")
            )
            skewed_routes = route_sizes.select(
                "route", F.ceil(F.col("n_bytes") / matcher.block_bytes).alias("parts")
            )
            skewed_routes = save(skewed_routes.filter("parts > 1"))
            n_partitions = skewed_routes.agg(F.sum("parts")).first()[0] or 0
            is_last = n_partitions == 0 or 2 * n_partitions > prev_n_partitions
            search_results = save(
                _search(passages, skewed_routes, matcher, iteration, is_last)
            )
            span_dfs.append(search_results.filter("content is null").drop("content"))
            if is_last:
                break
            segments = search_results.filter("content is not null").drop("end")
            # Near-duplicates only start to shrink once fine-grained signatures identify the relevant differences.
            prev_n_partitions = (
                n_partitions if iteration or matcher.is_transitive else inf
            )
        spans = materialize(_merged(union_by_name(*span_dfs), matcher.window))
    rows = rows.join(spans.hint("shuffle_hash"), ["doc_id", "variant"], "left")
    return rows.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE)))


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after ``spans``, each as a 1-based position and a size."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(
        starts,
        ends,
        lambda first, end: F.struct(
            (first + 1).cast("int").alias("position"),
            F.greatest(end - first, F.lit(0)).cast("int").alias("size"),
        ),
    )


def total_span_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _route_passages(
    segments: DataFrame, matcher: Matcher, fine: bool, save: SaveFn
) -> DataFrame:
    tile_idx = F.expr(f"(start + shiftright(run, {_RUN_BITS})) div {matcher.tile}")
    route = F.when(tile_idx == 0, F.col("doc_id")).otherwise(
        F.xxhash64("doc_id", tile_idx)
    )
    # Filtering out within-document repeats is only worth the cost for the few fine-grained signatures of later passes.
    needs_distinct_routes = fine and not matcher.within_documents
    is_shared = (
        F.min(route) < F.max(route) if needs_distinct_routes else F.count("*") > 1
    ).alias("is_shared")
    with saved_steps(segments.sparkSession) as save_temp:
        signature_fn = partial(_compute_signatures, matcher, fine)
        signatures = save_temp(
            segments.drop("variant").mapInArrow(
                signature_fn, "key long, doc_id long, start long, run long"
            )
        )
        key_routes = signatures.groupBy("key").agg(
            F.min(route).alias("route"), F.count("*").alias("uses"), is_shared
        )
        key_routes = save_temp(key_routes.filter("is_shared").drop("is_shared"))
        by_segment = signatures.join(key_routes.hint("shuffle_hash"), "key").groupBy(
            "doc_id", "start"
        )
        shared_signatures = save(
            by_segment.agg(
                F.collect_set(F.struct("route", "run", "uses", "key")).alias("marks")
            )
        )
    return segments.join(
        shared_signatures.hint("shuffle_hash"), ["doc_id", "start"]
    ).mapInArrow(
        partial(_extract_passages, matcher, fine),
        "route long, doc_id long, variant int, start long, content binary, relevant binary, n_bytes int",
    )


def _search(
    passages: DataFrame, split: DataFrame, matcher: Matcher, seed: int, is_last: bool
) -> DataFrame:
    n_partitions = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "variant", "start"), n_partitions)
    paired_salts = F.sequence(F.lit(0), n_partitions - 1) if is_last else F.array(salt)
    salted = join_lookup(
        passages, split, ["route"], "left", spread="doc_id"
    ).withColumn("other", F.explode(paired_salts))
    salted = salted.select(
        F.xxhash64("route", F.least(salt, "other"), F.greatest(salt, "other")).alias(
            "group"
        ),
        ((n_partitions > 1) & F.lit(not is_last)).alias("is_partial"),
        "doc_id",
        "variant",
        "start",
        "content",
        "relevant",
    )
    return (
        salted.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_search_groups, matcher),
            "doc_id long, variant int, start long, end long, content binary",
        )
    )


def _merged(spans: DataFrame, min_length: int) -> DataFrame:
    doc_window = Window.partitionBy("doc_id", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "variant", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= min_length)
    )
    return merged_spans.groupBy("doc_id", "variant").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _read(
    matcher: Matcher, fine: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield batch slices with their symbols. The first pass reads raw text; later passes read serialized symbols."""
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["content"]),
            SIGNATURE_BLOCK_BYTES if fine else TEXT_SLICE_BYTES,
        ):
            rows = batch[chunk]
            if fine:
                yield rows, _build_block(rows["content"].to_pylist(), matcher)
            else:
                yield rows, TextBlock(*matcher.symbols(rows["content"]), matcher.window)


def _build_block(contents: list[bytes], matcher: Matcher) -> TextBlock:
    symbols = np.frombuffer(b"".join(contents), matcher.dtype)
    return TextBlock(
        symbols,
        sizes_to_offsets([len(content) for content in contents]) // symbols.itemsize,
        matcher.window,
    )


def _extract_contents(
    block: TextBlock, first: np.ndarray, end: np.ndarray
) -> list[bytes]:
    """Return the symbols covered by each run of windows, as bytes."""
    return [
        block.symbols[start:stop].tobytes()
        for start, stop in zip(first, end + block.window - 1, strict=True)
    ]


def _split_runs(
    first: np.ndarray, end: np.ndarray, tile_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into tiles of at most ``tile_size`` windows. Return each tile's bounds and source run index."""
    tile_idx, run_idx = expand_intervals(
        np.zeros_like(first), np.maximum(-((first - end) // tile_size), 0)
    )
    first = first[run_idx] + tile_idx * tile_size
    return first, np.minimum(first + tile_size, end[run_idx]), run_idx


def _compute_signatures(
    matcher: Matcher, fine: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in _read(matcher, fine, batches):
        first, end, tile_row_idx = _split_runs(
            texts.offsets[:-1], texts.offsets[1:] - matcher.window + 1, matcher.tile
        )
        contents = _extract_contents(texts, first, end)
        for chunk in slice_by_size(
            [len(content) for content in contents], SIGNATURE_BLOCK_BYTES
        ):
            tiles = _build_block(contents[chunk], matcher)
            signatures = matcher.marks(tiles, fine)
            tile_idx = np.searchsorted(tiles.offsets, signatures.end) - 1
            row_idx = tile_row_idx[chunk][tile_idx]
            position = (
                signatures.first
                - tiles.offsets[tile_idx]
                + first[chunk][tile_idx]
                - texts.offsets[row_idx]
            )
            yield pa.record_batch(
                {
                    "key": signatures.key.view(np.int64),
                    "doc_id": rows["doc_id"].take(row_idx),
                    "start": rows["start"].take(row_idx),
                    "run": (position << _RUN_BITS) + signatures.end - signatures.first,
                }
            )


def _extract_passages(
    matcher: Matcher, fine: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each route's passages: the windows that still have one of its keys after prefix filtering."""
    for rows, texts in _read(matcher, fine, batches):
        signatures = rows["marks"].flatten()
        parent_idx = pc.list_parent_indices(rows["marks"]).to_numpy()
        position, run_length = np.divmod(
            signatures.field("run").to_numpy(), 1 << _RUN_BITS
        )
        n_windows = np.maximum(np.diff(texts.offsets) - matcher.window + 1, 0)
        first, end = texts.offsets[parent_idx] + np.clip(
            [position, position + run_length], 0, n_windows[parent_idx]
        )
        order = np.lexsort(
            [signatures.field("key").to_numpy(), -signatures.field("uses").to_numpy()]
        )
        first, end, signature_idx = _find_overlapping_runs(
            matcher.quorum(fine) - 1, first[order], end[order]
        )

        # Offset each route into a disjoint range so that a single sweep merges the runs of every route.
        routes, route_idx = np.unique(
            signatures.field("route").to_numpy()[order], return_inverse=True
        )
        stride = len(texts.symbols) + 1
        merged = find_covered_intervals(
            first + route_idx[signature_idx] * stride,
            end + route_idx[signature_idx] * stride,
        )
        (route_idx, _), (first, end) = np.divmod(merged, stride)

        first, end, run_idx = _split_runs(first, end, matcher.tile)
        row_idx = np.searchsorted(texts.offsets, first, "right") - 1
        contents = pa.array(_extract_contents(texts, first, end), pa.binary())
        relevance_masks = pa.nulls(len(contents), pa.binary())
        if fine and not matcher.is_transitive:
            relevance_masks = pa.array(
                _relevance_masks(
                    texts,
                    signatures,
                    parent_idx,
                    zip(row_idx, routes[route_idx[run_idx]], first, end),
                ),
                pa.binary(),
            )
        yield pa.record_batch(
            {
                "route": routes[route_idx[run_idx]],
                "doc_id": rows["doc_id"].take(row_idx),
                "variant": rows["variant"].take(row_idx),
                "start": rows["start"].to_numpy()[row_idx]
                + first
                - texts.offsets[row_idx],
                "content": contents,
                "relevant": relevance_masks,
                "n_bytes": pc.binary_length(contents),
            }
        )


def _relevance_masks(
    texts: TextBlock, marks: pa.StructArray, row: np.ndarray, runs: Iterable[tuple]
) -> list[bytes]:
    """For each run, flag the symbols whose key is at least as frequent as the text's rarest key on that route."""
    key_counts = marks.field("uses").to_numpy()
    min_counts = {}
    for text_route, key_count in zip(
        zip(row.tolist(), marks.field("route").to_numpy().tolist()), key_counts.tolist()
    ):
        min_counts[text_route] = min(key_count, min_counts.get(text_route, inf))
    position, run_length = np.divmod(marks.field("run").to_numpy(), 1 << _RUN_BITS)
    symbol_idx = texts.offsets[row] + position + run_length - 1
    in_bounds = symbol_idx < texts.offsets[row + 1]
    counts_by_position = np.zeros(len(texts.symbols), np.int64)
    np.maximum.at(counts_by_position, symbol_idx[in_bounds], key_counts[in_bounds])
    return [
        (
            counts_by_position[first : end + texts.window - 1]
            >= min_counts[text_idx, route]
        ).tobytes()
        for text_idx, route, first, end in runs
    ]


def _find_overlapping_runs(
    min_overlaps: int, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subintervals of runs covered by at least ``min_overlaps`` earlier runs, with their source run index."""
    boundaries, boundary_idx = np.unique([first, end], return_inverse=True)
    interval_idx, run_idx = expand_intervals(*boundary_idx)
    order = stable_argsort(interval_idx.view(np.uint64))
    interval_idx = interval_idx[order]
    run_idx = run_idx[order]
    selected = (
        np.flatnonzero(
            interval_idx[min_overlaps:]
            == interval_idx[: len(interval_idx[min_overlaps:])]
        )
        + min_overlaps
    )
    return (
        boundaries[interval_idx[selected]],
        boundaries[interval_idx[selected] + 1],
        run_idx[selected],
    )


def _search_groups(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack whole groups into blocks and search each block."""
    pending, n_bytes = {}, 0
    for _, group in groupby(iter_rows(batches), key=lambda row: row.group):
        for row in group:
            segment = (row.doc_id, row.variant, row.start, row.content, row.relevant)
            pending[segment] = pending.get(segment, False) or row.is_partial
            n_bytes += len(row.content)
        if n_bytes >= SEARCH_BLOCK_BYTES:
            yield from _search_block(matcher, pending)
            pending, n_bytes = {}, 0
    if pending:
        yield from _search_block(matcher, pending)


def _search_block(
    matcher: Matcher, is_partial: dict[tuple, bool]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans (with null content), then the segments of salted routes needed by the next pass."""
    segments = sorted(is_partial)
    doc_ids, variants, starts = (
        np.array([segment[field] for segment in segments]) for field in range(3)
    )
    block = _build_block([segment[3] for segment in segments], matcher)
    corpus_positions = (
        np.cumsum(run_start_mask(doc_ids) | run_start_mask(variants)) << 32
    ) + starts
    repeats = matcher.repeats(block, doc_ids, corpus_positions)

    def build_span_batch(
        segment_idx: np.ndarray, first: np.ndarray, end: np.ndarray, contents: list
    ) -> pa.RecordBatch:
        shift = starts[segment_idx] - block.offsets[segment_idx]
        columns = [
            doc_ids[segment_idx],
            variants[segment_idx],
            first + shift,
            end + shift,
            pa.array(contents, pa.binary()),
        ]
        return pa.record_batch(
            columns, ["doc_id", "variant", "start", "end", "content"]
        )

    # Pad by one position between segments so that spans from adjacent segments do not merge.
    padding = block.piece[repeats.windows]
    first, end = find_covered_intervals(repeats.first + padding, repeats.end + padding)
    segment_idx = (
        np.searchsorted(block.offsets + np.arange(len(block.offsets)), first, "right")
        - 1
    )
    yield build_span_batch(
        segment_idx, first - segment_idx, end - segment_idx, [None] * len(segment_idx)
    )

    needs_next_pass = (
        block.starts_window
        & np.array([is_partial[segment] for segment in segments])[block.piece]
    )
    if not needs_next_pass.any():
        return
    if segments[0][4] is not None:
        block.is_relevant = np.frombuffer(
            b"".join(segment[4] for segment in segments), bool
        )
    needs_next_pass[matcher.redundant(block, doc_ids, repeats)] = False
    first, end = (
        np.flatnonzero(np.diff(needs_next_pass, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    yield build_span_batch(
        block.piece[first], first, end, _extract_contents(block, first, end)
    )
