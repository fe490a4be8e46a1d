"""Byte-level BPE encoding and decoding, with a two-tier lookup of pre-tokens."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrays import sizes_to_offsets, broadcast_with_class, slice_by_size
from landfall.llm.perfect_hash import PerfectHash
from landfall.llm.pretokens import (
    PRETOKEN_PATTERN,
    PretokenCache,
    PretokenBatch,
    sanitize_text,
    pretokenize_batches,
)

PRETOKEN_CACHE_SIZE = 600_000
TOKEN_ID_BATCH_SIZE = 1 << 20


class BytePairCodec:
    """BPE column functions for a rank file in tiktoken's format: a base64 token and its rank on each line.

    Token ids match tiktoken's ``encode_ordinary``, so there are no special tokens. The file is read once
    on the driver and broadcast. Rows are processed independently, without a shuffle, and texts are never
    truncated. Null texts and null id lists are treated as empty. Duplicate rows produce identical
    results, other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | Path,
        pattern: str = PRETOKEN_PATTERN,
    ) -> None:
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._vocabulary = broadcast_with_class(spark, Vocabulary(ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        vocabulary = self._vocabulary

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return vocabulary.value.encode(batches)

        return F.arrow_udf(encode, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if any id is null or out of vocabulary."""
        vocabulary = self._vocabulary

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in slice_by_size(
                    pc.list_value_length(id_lists), TOKEN_ID_BATCH_SIZE
                ):
                    yield vocabulary.value.decode(id_lists[chunk])

        return F.arrow_udf(decode, "binary")(F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded`` bytes."""
        vocabulary = self._vocabulary

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in vocabulary.value.encode(batches):
                yield pa.StructArray.from_arrays(
                    [ids, vocabulary.value.decode(ids)], ["ids", "decoded"]
                )

        return F.arrow_udf(round_trip, "struct<ids: array<int>, decoded: binary>")(
            sanitize_text(text)
        )


class Vocabulary:
    """BPE vocabulary that looks up pre-tokens with a minimal perfect hash and applies merges on a miss."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks, self.pattern = ranks, pattern
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        keys = pa.array(list(ranks), pa.binary())
        self.hash = PerfectHash(keys)
        self.id_in_slot = np.empty(len(ranks), np.int32)
        self.id_in_slot[self.hash.slots(keys)] = list(ranks.values())

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        return map(
            self._encode_pieces,
            pretokenize_batches(batches, regex.compile(self.pattern).findall),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    @cached_property
    def _merged(self) -> PretokenCache:
        return PretokenCache(partial(merge_bytes, self.ranks), PRETOKEN_CACHE_SIZE)

    def _encode_pieces(self, pretokens: PretokenBatch) -> pa.ListArray:
        candidates = self.id_in_slot[self.hash.slots(pretokens.distinct)]
        is_miss = pc.not_equal(
            self.tokens.take(candidates), pretokens.distinct
        ).to_numpy(zero_copy_only=False)
        merged = self._merged.results(pretokens.distinct.filter(is_miss))
        sizes = np.ones(len(candidates), np.int64)
        sizes[is_miss] = (
            np.fromiter(map(len, merged), np.int64, len(merged)) // candidates.itemsize
        )
        ids = np.repeat(candidates, sizes)
        ids[np.repeat(is_miss, sizes)] = np.frombuffer(b"".join(merged), np.int32)
        ordered_ids = pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids).take(
            pretokens.index
        )
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(pretokens.offsets), ordered_ids.values
        )


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> bytes:
    """Apply BPE merges to one pre-token in ``O(n log n)`` and return its ids packed as 32-bit integers.

    Tokens are kept in a linked list, and a min-heap yields the lowest-ranked pair, leftmost first.
    A heap entry is stale once its two tokens no longer span its original byte range.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = array("i"), 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids.tobytes()
