"""NumPy and Arrow helpers for operator code that runs on executors."""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB

# Low bits of a hash that store its position. The order stays random, and ties go to the leftmost position.
POSITION_MASK = np.uint64((1 << 24) - 1)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(MIX_B)
    return values ^ (values >> 31)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a different permutation of well-mixed hashes."""
    return mix_hashes(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN)
    ) | np.uint64(1)


def pack_positions(hashes: np.ndarray) -> np.ndarray:
    """Pack each hash's index into its low bits, so a range minimum also gives its position; see ``POSITION_MASK``."""
    if len(hashes) > POSITION_MASK:
        raise ValueError(f"a block of {len(hashes)} hashes is too long to number")
    return (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the sliding window starting at each position. Overwrites ``values``."""
    buffer, width = np.empty_like(values), 1
    while step := min(width, window_size - width):
        np.minimum(values[:-step], values[step:], out=buffer[:-step])
        buffer[-step:] = values[-step:]
        values, buffer, width = buffer, values, width + step
    return values


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, padding with zeros past the end."""
    symbols = symbols.astype(np.uint64, copy=False)
    hashes, width = symbols, 1
    for bit in f"{window_size:b}"[1:]:
        for tail, size in [(hashes, width), (symbols, 1)][: 1 + int(bit)]:
            hashes = hashes * np.uint64(pow(GOLDEN, size, 1 << 64))
            hashes[:-width] += tail[width:]
            width += size
    return mix_hashes(hashes)


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words, and the offsets at which each text's words start."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = fingerprints(encoded.dictionary)[encoded.indices.to_numpy()[is_word]]
    return hashes, sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every point in the half-open intervals, and the index of the interval each belongs to."""
    sizes = ends - starts
    interval_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(interval_ids)) + (ends - np.cumsum(sizes))[interval_ids],
        interval_ids,
    )


def find_covered_intervals(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal intervals covered by at least ``min_coverage`` of the given half-open intervals."""
    starts = np.sort(starts)[min_coverage - 1 :]
    ends = np.sort(ends)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    is_interval_start = np.ones(len(starts), bool)
    is_interval_start[1:] = starts[1:] > ends[:-1]
    return starts[is_interval_start], ends[np.roll(is_interval_start, -1)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of unsigned keys. Sorting with the index packed into unused bits is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys << np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    return packed.view(np.int64)


def slice_by_size(sizes: np.ndarray | pa.Array, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices. A slice may exceed ``target_size`` by less than its last row's size."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(np.asarray(sizes))[:-1] // target_size)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as named tuples, with lists as NumPy arrays."""
    for batch in batches:
        row_type = namedtuple("Row", batch.schema.names)
        yield from map(
            row_type,
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns),
        )


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Each Python worker keeps one copy, including its caches."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
