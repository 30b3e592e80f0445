"""A read-only table from 64-bit hashes to rows of counts, stored as sorted memory-mapped arrays."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trackpulse.llm.batches import mixed, lengths_to_offsets, find_run_starts
from trackpulse.llm.mapped import ShardFiles

_ENTRIES_PER_BUCKET = 12


def row_hashes(columns: np.ndarray) -> np.ndarray:
    """Compute one hash per row from integer columns of equal length."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64)
        hashes = mixed(hashes)
    return hashes


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each hash's shard, partitioning the hash space into ``num_shards`` equal ranges."""
    return ((hashes >> 32) * num_shards >> 32).astype(np.min_scalar_type(num_shards))


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table with ``width`` counts per hash, stored as one file per shard.

    The high bits of a hash select its shard and a bucket of about 12 entries, so only its low
    ``key_bytes`` bytes are stored. With four bytes, the false positive rate is three per billion.
    Most rows of counts are duplicates, so they are dictionary-encoded within each shard. An
    entry takes five to seven bytes, and counts are stored exactly.
    """

    files: ShardFiles
    shards: int
    width: int
    key_bytes: int = 4

    def write(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard's distinct hashes and their ``counts``, given as one array per column."""
        num_buckets = len(hashes) // _ENTRIES_PER_BUCKET + 1
        buckets = self._buckets(hashes, num_buckets)
        keys = self._keys(hashes)
        key_order = np.argsort(keys)
        downcast_buckets = buckets.astype(np.min_scalar_type(num_buckets))
        order = key_order[np.argsort(downcast_buckets[key_order], kind="stable")]
        encoded = pa.array(row_hashes(counts)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_row_indices = np.empty(len(encoded.dictionary), np.intp)
        distinct_row_indices[codes] = np.arange(len(codes))
        # Reserve code 0 for the all-zero row returned for missing hashes.
        rows = np.vstack(
            [np.zeros(self.width, np.int64), counts[:, distinct_row_indices].T]
        )
        arrays = {
            "bounds": lengths_to_offsets(
                np.bincount(buckets, minlength=num_buckets)
            ).astype(np.int32),
            "keys": keys.take(order),
            "codes": (codes + 1)
            .astype(np.min_scalar_type(len(distinct_row_indices)))
            .take(order),
            "rows": rows.ravel(),
        }
        self.files.save(shard, arrays)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row of counts for each hash, or zeros if the hash is missing."""
        rows = np.zeros((len(hashes), self.width), np.int64)
        shard_ids = hash_to_shard(hashes, self.shards)
        order = np.argsort(shard_ids, kind="stable")
        hashes, shard_ids = hashes.take(order), shard_ids.take(order)
        for start, stop in pairwise(
            [*find_run_starts(shard_ids).tolist(), len(hashes)]
        ):
            arrays = {
                name: array.to_numpy()
                for name, array in self.files[shard_ids[start]].items()
            }
            if len(arrays["keys"]):
                codes = self._codes(arrays, hashes[start:stop])
                rows[start:stop] = (
                    arrays["rows"].reshape(-1, self.width).take(codes, axis=0)
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0)

    def _codes(self, arrays: dict, hashes: np.ndarray) -> np.ndarray:
        """Find each hash's dictionary code with a vectorised binary search of its bucket."""
        offsets = arrays["bounds"]
        keys = arrays["keys"]
        lookup_keys = self._keys(hashes)
        buckets = self._buckets(hashes, len(offsets) - 1)
        low = offsets.take(buckets).astype(np.intp)
        size = offsets.take(buckets + 1) - low
        for _ in range(int(size.max() - 1).bit_length()):
            half = size >> 1
            low += half * (keys.take(low + half, mode="clip") <= lookup_keys)
            size -= half
        found = (size > 0) & (keys.take(low, mode="clip") == lookup_keys)
        return arrays["codes"].take(low, mode="clip") * found

    def _buckets(self, hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        position_in_shard = (hashes >> 32) * self.shards & 0xFFFFFFFF
        return (position_in_shard * num_buckets >> 32).astype(np.intp)

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(f"u{self.key_bytes}")
