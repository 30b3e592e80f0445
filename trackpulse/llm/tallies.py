"""Partial n-gram counts, pre-aggregated within each task and encoded for the shuffle.

Each shuffled row holds one batch's counts for one shard, as varint-encoded columns. Frequent words
have small ids, so a trigram takes about five bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trackpulse.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    find_run_starts,
)
from trackpulse.llm.hash_arrays import row_hashes, hash_to_shard

BLOCKS_SCHEMA = "shard int, size int, columns array<binary>"

_KIND_BITS = 3


class PartialCounts(NamedTuple):
    """Increments (``amounts``) for n-gram counters of the given ``kinds``.

    ``grams`` holds one array of word ids per position in the n-gram.
    """

    grams: np.ndarray
    kinds: np.ndarray
    amounts: np.ndarray


def to_blocks(counts: PartialCounts, num_shards: int) -> pa.RecordBatch:
    """Sum counts by n-gram and kind, and encode them as one ``BLOCKS_SCHEMA`` row per shard."""
    keys = row_hashes(counts.grams) >> _KIND_BITS << _KIND_BITS | counts.kinds.astype(
        np.uint64
    )
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    amounts, distinct_indices = (
        np.add.reduceat(counts.amounts[order], starts),
        order[starts],
    )

    # Within a block, first word ids are sorted and delta-encoded.
    shard_ids = hash_to_shard(keys[distinct_indices], num_shards)
    first_words = counts.grams[0][distinct_indices]
    order = np.argsort(shard_ids * (first_words.max(initial=0) + 1) + first_words)
    amounts, distinct_indices, first_words = (
        amounts[order],
        distinct_indices[order],
        first_words[order],
    )
    starts = find_run_starts(shard_ids)
    deltas = np.diff(first_words, prepend=0)
    deltas[starts] = first_words[starts]

    bounds = np.append(starts, len(distinct_indices))
    packed_counts = amounts << _KIND_BITS | counts.kinds[distinct_indices]
    columns = [
        deltas,
        *(words[distinct_indices] for words in counts.grams[1:]),
        packed_counts,
    ]
    encoded = pa.concat_arrays([_to_varints(column, bounds) for column in columns])
    block_order = np.arange(len(encoded)).reshape(len(columns), -1).T.ravel()
    return pa.record_batch(
        {
            "shard": shard_ids[starts].astype(np.int32),
            "size": np.diff(bounds).astype(np.int32),
            "columns": pa.ListArray.from_arrays(
                np.arange(len(bounds), dtype=np.int32) * len(columns),
                encoded.take(block_order),
            ),
        }
    )


def from_blocks(blocks: pa.Table, length: int) -> PartialCounts:
    """Decode ``BLOCKS_SCHEMA`` rows into partial counts of n-grams with ``length`` words."""
    sizes = blocks["size"].drop_null().to_numpy()
    encoded = blocks["columns"].combine_chunks().flatten()
    deltas, *other_words, packed_counts = (
        _from_varints(encoded.take(np.arange(i, len(encoded), length + 1)))
        for i in range(length + 1)
    )
    prefix_sums = lengths_to_offsets(deltas)
    first_words = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
    kinds = packed_counts & (1 << _KIND_BITS) - 1
    return PartialCounts(
        np.array([first_words, *other_words]), kinds, packed_counts >> _KIND_BITS
    )


def aggregate_counts(
    counts: PartialCounts, num_kinds: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their hashes, and their totals as one array per kind."""
    hashes, group_ids = np.unique(row_hashes(counts.grams), return_inverse=True)
    distinct_indices = np.empty(len(hashes), np.intp)
    distinct_indices[group_ids] = np.arange(len(group_ids))
    totals = np.zeros(num_kinds * len(hashes), np.int64)
    np.add.at(totals, counts.kinds * len(hashes) + group_ids, counts.amounts)
    return (
        counts.grams.take(distinct_indices, axis=1),
        hashes,
        totals.reshape(num_kinds, -1),
    )


def _to_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode as varints: seven bits per byte, lowest first, with the top bit as continuation bit."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[offsets[1:] - 1] &= 0x7F
    return unflatten_bytes(data, offsets[bounds]).cast(pa.binary())


def _from_varints(encoded: pa.Array) -> np.ndarray:
    data, _ = flatten_bytes(encoded)
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(remaining := np.flatnonzero(data[positions - 1] > 0x7F)):
        pending = pending[remaining]
        positions = positions[remaining] - 1
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
    return values
