"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import run_start_mask, fingerprints, mix_hashes

SEED_BATCH_SIZE = 64


class PerfectHash:
    """Maps ``n`` distinct byte strings to unique slots from 0 to ``n - 1``. Unknown strings map to an arbitrary slot.

    Keys are hashed into ``n`` buckets. In descending order of size, each bucket is assigned a seed that maps its
    keys to free slots. A single-key bucket stores its slot directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = fingerprints(keys)
        size = np.uint64(len(keys))
        if not size or not run_start_mask(np.sort(hashes)).all():
            raise ValueError("a perfect hash needs distinct keys, and at least one")
        hashes = hashes[np.argsort(hashes % size, kind="stable")]
        buckets = np.split(hashes, np.flatnonzero(run_start_mask(hashes % size))[1:])
        self.seeds = np.zeros(len(keys), np.int32)
        is_free = np.ones(len(keys), bool)
        for bucket in sorted(
            (bucket for bucket in buckets if len(bucket) > 1), key=len, reverse=True
        ):
            self.seeds[bucket[0] % size] = self._place(bucket, is_free)
        singleton_hashes = np.array(
            [bucket[0] for bucket in buckets if len(bucket) == 1], np.uint64
        )
        self.seeds[singleton_hashes % size] = ~np.flatnonzero(is_free)

    def slots(self, strings: pa.Array) -> np.ndarray:
        hashes = fingerprints(strings)
        seeds = self.seeds[hashes % np.uint64(len(self.seeds))]
        return np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (
            mix_hashes(hashes + seeds.astype(np.uint64)) % np.uint64(len(self.seeds))
        ).astype(np.int64)

    def _place(self, bucket: np.ndarray, is_free: np.ndarray) -> int:
        for base_seed in count(0, SEED_BATCH_SIZE):
            candidate_slots = self._displaced(
                bucket, np.arange(base_seed, base_seed + SEED_BATCH_SIZE)[:, None]
            )
            for seed_offset in np.flatnonzero(is_free[candidate_slots].all(axis=1)):
                if len(set(candidate_slots[seed_offset])) == len(bucket):
                    is_free[candidate_slots[seed_offset]] = False
                    return base_seed + seed_offset
