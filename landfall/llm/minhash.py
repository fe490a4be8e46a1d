"""Near-duplicate detection using an inverted-index join on the coordinates of MinHash signatures.

Each distinct text is indexed by the (coordinate, value) pairs of its signature, called *tokens*.
With tokens sorted by ascending frequency, two texts that collide on ``T`` of their ``n`` shared tokens must
collide on one of the first ``n - T + 1``, their *prefix*. Posting lists that start with the same document form
a *cell*, so a text is shuffled once to each of the few cells of its prefix rather than once per token. Within
a cell, prefix lists are merged, the longer lists are only probed by binary search, and pairs that are already
connected are never compared. Each task emits a spanning forest rather than all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property, partial
from itertools import accumulate, groupby
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import (
    run_start_mask,
    expand_intervals,
    sizes_to_offsets,
    permutation_multipliers,
    rolling_hashes,
    iter_rows,
    slice_by_size,
    word_hashes,
)
from landfall.llm.components import find_connected_components
from landfall.llm.frames import (
    NON_WHITESPACE_PATTERN,
    skew_join_aggregate,
    null_to_empty,
    restore_columns,
    stash_columns,
)
from landfall.workspace import SaveFn, materialize, saved_steps

TEXT_SLICE_BYTES = 1 << 19
BLOCK_BYTES = 1 << 21

# Estimated size of a member's postings, counted toward the block size in addition to its text.
MEMBER_BYTES = 1 << 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false-negative bound for near-duplicate detection.

    A text is represented as its set of ``shingle_words``-word shingles, with A-Z lowercased; a shorter text is
    a single shingle. A pair whose Jaccard similarity equals ``similarity`` has too few collisions among the
    ``coordinates`` with probability at most ``miss_chance``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.similarity <= 1
            and 0 < self.coordinates <= 512
        ):
            raise ValueError(
                "need shingle_words > 0, 0 < similarity <= 1 and 0 < coordinates <= 512"
            )

    @cached_property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(sum(tail <= self.miss_chance for tail in binomial_cdf), 1)

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(width)), strict=False),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return (
            overlap * self._ratio.denominator
            >= (len(left) + len(right) - overlap) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.similarity))


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that are connected, directly or transitively, by similar ``text``.

    Every match is verified on the full shingle sets. ``block_bytes`` limits how much data a task holds in memory
    and does not affect the result. Adds these columns, replacing any with the same name: ``n_shingles``,
    ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (whether that equals the row's ``doc_id``).

    A text that is null or has no words matches nothing. Duplicate rows get the same result. A row with a null
    id joins the group of an identical text that has an id; otherwise it is kept, with a null group.
    Texts are never truncated, and empty input produces an empty result.
    """
    df = _with_digest(docs)
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(
        F.col("doc_id")
    )
    result_columns = {
        "component_id": component,
        "kept": component.eqNullSafe(F.col("doc_id")),
    }
    df = df.join(
        _group_distinct_texts(df, likeness, block_bytes), "digest"
    ).withColumns(result_columns)
    return restore_columns(df, docs, "n_shingles", *result_columns)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, unmodified and deduplicated on id and text."""
    df = _with_digest(docs)
    row_key = F.struct("doc_id", "digest").alias("identity")
    kept_keys = (
        _group_distinct_texts(df, likeness, block_bytes)
        .withColumnRenamed("group", "doc_id")
        .select(row_key, "n_shingles")
    )
    has_words = (
        F.col("text").cast("string").rlike(NON_WHITESPACE_PATTERN).alias("has_words")
    )
    df = (
        df.select("*", row_key, has_words)
        .dropDuplicates(["identity"])
        .join(kept_keys, "identity", "left")
    )
    return restore_columns(df.filter("n_shingles is not null or not has_words"), docs)


def _with_digest(docs: DataFrame) -> DataFrame:
    return stash_columns(docs, "doc_id", "text").withColumns(
        {
            "doc_id": F.col("doc_id").cast("long"),
            "text": null_to_empty("text").cast("binary"),
            "digest": F.unhex(F.sha2(null_to_empty("text"), 256)),
        }
    )


def _group_distinct_texts(
    df: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return ``digest``, ``n_shingles`` and ``group`` (the group's smallest id) for each distinct text."""
    with saved_steps(df.sparkSession) as save:
        sketches = df.select("digest", "doc_id", "text").mapInArrow(
            partial(_compute_sketches, likeness),
            "digest binary, doc_id long, n_shingles long, tokens array<long>",
        )
        sketches = save(
            sketches.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                *(F.first(name).alias(name) for name in ("n_shingles", "tokens")),
            )
        )
        prefixes = save(
            _build_prefix_index(sketches.filter("doc_id is not null"), likeness, save)
        )
        candidates = save(
            df.select("doc_id", "text")
            .join(prefixes, "doc_id")
            .dropDuplicates(["doc_id", "text"])
        )
        parents = _cluster_candidates(
            candidates, likeness, block_bytes, save
        ).withColumnRenamed("node", "doc_id")
        return materialize(
            sketches.join(parents, "doc_id", "left").select(
                "digest", "n_shingles", F.coalesce("parent", "doc_id").alias("group")
            )
        )


def _build_prefix_index(
    sketches: DataFrame, likeness: SimilarityConfig, save: SaveFn
) -> DataFrame:
    """Return documents with enough shared ``tokens``, sorted rarest first, and the ``cells`` of their prefix tokens."""
    postings = sketches.select("doc_id", F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("cell")
    )
    shared_postings = postings.join(save(token_stats.filter("size > 1")), "token")
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("size", "token", "cell"))
    )
    doc_tokens = shared_postings.groupBy("doc_id").agg(
        tokens_by_frequency.alias("lists")
    )
    token_stats = F.col("lists")
    prefix_length = F.size(token_stats) - likeness.min_collisions + 1
    return doc_tokens.filter(prefix_length > 0).select(
        "doc_id",
        token_stats["token"].alias("tokens"),
        F.slice(token_stats["cell"], 1, prefix_length).alias("cells"),
    )


def _cluster_candidates(
    candidates: DataFrame, likeness: SimilarityConfig, block_bytes: int, save: SaveFn
) -> DataFrame:
    """Return the components of the similarity graph, in the format of ``find_connected_components``.

    A large cell is first searched in salted blocks that share one pivot member, which connects a group of
    duplicates in linear time. Only blocks of members outside its largest component are then compared with the others.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        return (
            assignments.select("doc_id", "cell", "meeting", "component")
            .join(candidates, "doc_id")
            .repartition("cell", "meeting")
            .sortWithinPartitions("cell", "meeting", "doc_id")
            .mapInArrow(
                partial(_link_candidate_blocks, likeness), "node long, parent long"
            )
        )

    def count_blocks(n_bytes: Column) -> Column:
        return F.ceil(n_bytes / block_bytes)

    def salt(n_buckets: Column | str) -> Column:
        return F.pmod(F.xxhash64("cell", "doc_id"), n_buckets)

    members = candidates.select(
        "doc_id",
        F.least(F.length("text") + MEMBER_BYTES, F.lit(block_bytes // 2)).alias(
            "n_bytes"
        ),
        F.explode(F.array_distinct("cells")).alias("cell"),
    )
    cells = members.groupBy("cell").agg(
        count_blocks(F.sum("n_bytes")).alias("blocks"),
        F.min("doc_id").alias("pivot"),
        F.count("*").alias("size"),
    )
    members = save(skew_join_aggregate(members, cells.filter("size > 1"), "cell"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assignment = F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(
        F.array(salt("blocks"))
    )
    intra_block = members.select(
        "*", F.explode(assignment).alias("meeting"), F.col("doc_id").alias("component")
    )
    parents = find_connected_components(find_edges(intra_block), save)

    split_members = members.filter("blocks > 1").join(
        parents.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    split_members = split_members.select(
        "cell", "doc_id", "n_bytes", F.coalesce("parent", "doc_id").alias("component")
    )
    components = split_members.groupBy("cell", "component").agg(
        F.sum("n_bytes").alias("n_bytes")
    )
    unresolved_cells = components.groupBy("cell").agg(
        F.max(F.struct("n_bytes", "component"))["component"].alias("largest"),
        count_blocks(F.max("n_bytes")).alias("inner"),
        count_blocks(F.sum("n_bytes") - F.max("n_bytes")).alias("outer"),
    )
    unresolved_cells = save(unresolved_cells.filter(F.col("outer") > 0))
    if unresolved_cells.isEmpty():
        return parents
    in_largest = F.col("component") == F.col("largest")
    n_outer = F.col("outer")
    n_blocks = F.col("outer") + F.col("inner")
    assignment = F.when(in_largest, n_outer + salt("inner")).otherwise(salt(n_outer))
    other_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_blocks) - 1
    )
    cross_block = skew_join_aggregate(
        split_members, unresolved_cells, "cell"
    ).withColumn("other", F.explode(other_blocks))
    cross_block = cross_block.withColumn(
        "meeting",
        F.least(assignment, "other") * n_blocks + F.greatest(assignment, "other"),
    )
    return find_connected_components(parents.unionByName(find_edges(cross_block)), save)


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    factors = permutation_multipliers(likeness.coordinates)
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]), TEXT_SLICE_BYTES
        ):
            rows = batch[row_slice]
            shingles, offsets = _shingle_hashes(rows["text"], likeness.shingle_words)
            has_shingles = np.diff(offsets) > 0
            starts = offsets[:-1][has_shingles]
            signatures = np.stack(
                [np.minimum.reduceat(shingles * factor, starts) for factor in factors],
                axis=1,
            )
            tokens = (signatures >> 10).astype(np.int64) * len(factors) + np.arange(
                len(factors)
            )
            sizes = [
                np.count_nonzero(run_start_mask(np.sort(hashes)))
                for hashes in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "digest": rows["digest"],
                    "doc_id": rows["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "tokens": pa.ListArray.from_arrays(
                        sizes_to_offsets(has_shingles) * len(factors), tokens.ravel()
                    ),
                }
            )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each text's offset into it."""
    words, offsets = word_hashes(texts)
    sizes = np.diff(offsets)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    starts = sizes_to_offsets(sizes + padding)[:-1]
    counts = np.maximum(sizes + padding - width + 1, 0)
    return rolling_hashes(words, width)[
        expand_intervals(starts, starts + counts)[0]
    ], sizes_to_offsets(counts)


def _link_candidate_blocks(
    likeness: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, members in groupby(
        iter_rows(batches), key=lambda row: (row.cell, row.meeting)
    ):
        members = list(members)
        old_labels = np.array([member.component for member in members])
        new_labels = _merge_components(members, old_labels.copy(), likeness)
        if (changed := new_labels != old_labels).any():
            yield pa.record_batch(
                {"node": old_labels[changed], "parent": new_labels[changed]}
            )


def _merge_components(
    members: list[tuple], labels: np.ndarray, likeness: SimilarityConfig
) -> np.ndarray:
    """Match each member against earlier ones and assign connected members their smallest component label."""
    n_members = len(members)
    offsets = sizes_to_offsets([len(member.tokens) for member in members])
    _, list_keys = np.unique(
        np.concatenate([member.tokens for member in members]), return_inverse=True
    )
    # Pack all posting lists into one sorted array: member m in list l is encoded as l * n_members + m.
    list_keys = list_keys * n_members
    postings = np.sort(list_keys + np.repeat(np.arange(n_members), np.diff(offsets)))
    get_shingles = cache(lambda index: likeness.shingles(members[index].text))
    for i, member in enumerate(members[1:], 1):
        prefix, suffix = np.split(
            list_keys[offsets[i] : offsets[i + 1]], [len(member.cells)]
        )
        entries, prefix_pos = expand_intervals(
            np.searchsorted(postings, prefix), np.searchsorted(postings, prefix + i)
        )
        candidates, first_hit, collisions = np.unique(
            postings[entries] % n_members, return_index=True, return_counts=True
        )
        # Each pair is compared only in the cell of its rarest shared token.
        pending = np.flatnonzero(member.cells[prefix_pos[first_hit]] == member.cell)
        pending = pending[np.argsort(-collisions[pending], kind="stable")]
        batch_size = 4
        while len(pending := pending[labels[candidates[pending]] != labels[i]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            for j in _skip_merge(
                postings,
                suffix,
                candidates[batch],
                likeness.min_collisions - collisions[batch],
            ):
                low, high = sorted(labels[[i, j]])
                if low != high and likeness.links(
                    get_shingles(i), get_shingles(int(j))
                ):
                    labels[labels == high] = low
    return labels


def _skip_merge(
    postings: np.ndarray,
    list_keys: np.ndarray,
    candidates: np.ndarray,
    n_needed: np.ndarray,
) -> np.ndarray:
    """Return the ``candidates`` in at least ``n_needed`` of the long posting lists, by binary search to avoid a scan."""
    n_remaining = len(list_keys)
    for chunk in np.array_split(list_keys, 2):
        probes = chunk[:, None] + candidates
        n_needed = n_needed - (
            postings[np.searchsorted(postings, probes)] == probes
        ).sum(axis=0)
        n_remaining -= len(chunk)
        candidates = candidates[n_needed <= n_remaining]
        n_needed = n_needed[n_needed <= n_remaining]
    return candidates
