"""Similarity self-join of 64-bit fingerprints by Hamming distance, using the pigeonring principle.

Based on Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search" (2018).
The bits are split into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * d / m`` bits.

The shuffle key enforces this bound for the chain's prefix: fingerprints share a bucket only if they
match on it, apart from a set of half-segments allowed by the error budgets. The remaining segments
prune candidate pairs, and the rest are verified on all bits. There are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from trackpulse.llm.batches import find_run_starts
from trackpulse.llm.hash_arrays import row_hashes
from trackpulse.llm.rows import compute_shard_count
from trackpulse.session import materialize

FINGERPRINT_BITS = 64

_SAMPLES_PER_BLOCK = 128
_ROWS_PER_SHARD = 100_000
_LINKS_HELD = 200_000
_FIRST_REACH, _REACH_GROWTH = 32, 4
# Estimated cost of shuffling and sorting one row, measured in pair comparisons.
_PAIRS_PER_ROW = 50


@dataclass(frozen=True)
class PigeonringConfig:
    """Segment layout and error budgets for ``max_distance``. Other fields only affect performance.

    Bucket keys cover at least ``keyed_links`` segments of the chain. At a distance of 4, three
    segments give 25 keys of 25 bits, four give 70 of 32, and five give 210 of 38. A bucket with more
    than ``block_size`` fingerprints is split into blocks, and each block pair is compared separately.
    """

    max_distance: int = 4
    keyed_links: int = 3
    block_size: int = 4096

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}."
            )

    @property
    def segments(self) -> int:
        """Number of segments: ``max_distance + 1``, so a chain's first segment must match exactly."""
        return self.max_distance + 1

    def budget(self, chain_length: int) -> int:
        """Return how many bits may differ in the first ``chain_length`` segments of a chain."""
        return chain_length * self.max_distance // self.segments

    def halves(self, start: int, chain_length: int) -> list[int]:
        """Return the half-segment bitmasks for ``chain_length`` segments beginning at ``start``."""
        n_halves = 2 * self.segments
        indices = (i % n_halves for i in range(2 * start, 2 * (start + chain_length)))
        return [
            (1 << (i + 1) * FINGERPRINT_BITS // n_halves)
            - (1 << i * FINGERPRINT_BITS // n_halves)
            for i in indices
        ]

    def keys(self) -> list[tuple[int, int]]:
        """Return a (start segment, bitmask) pair for each mismatch pattern allowed in the prefix."""
        prefix_length = min(self.keyed_links, self.segments)
        wildcard_sets = [
            wildcards
            for wildcards in combinations(
                range(2 * prefix_length), self.budget(prefix_length)
            )
            if all(
                n_errors <= self.budget(half // 2 + 1)
                for n_errors, half in enumerate(wildcards, 1)
            )
        ]
        chains = {
            start: self.halves(start, prefix_length) for start in range(self.segments)
        }
        return [
            (start, sum(half_masks) - sum(half_masks[i] for i in wildcards))
            for start, half_masks in chains.items()
            for wildcards in wildcard_sets
        ]

    def suited_to(self, n_fingerprints: int) -> PigeonringConfig:
        """Return this config, with longer keys if that is cheaper for this many random fingerprints."""

        def estimate_cost(config: PigeonringConfig) -> float:
            bucket_sizes = (
                n_fingerprints / 2 ** mask.bit_count() for _, mask in config.keys()
            )
            return sum(_PAIRS_PER_ROW + size / 2 for size in bucket_sizes)

        candidate = replace(self, keyed_links=self.keyed_links + 1)
        return (
            candidate.suited_to(n_fingerprints)
            if estimate_cost(candidate) < estimate_cost(self)
            else self
        )


def find_spanning_edges(fingerprints: DataFrame, config: PigeonringConfig) -> DataFrame:
    """Return edges (``low`` < ``high``) that span the similarity graph's connected components.

    ``fingerprints`` must be distinct and is scanned three times. Each task emits only a spanning
    forest of its matches, so the output grows linearly with the size of a near-duplicate cluster.
    """
    n_fingerprints = fingerprints.count()
    config = config.suited_to(n_fingerprints)
    masks = (
        np.array([mask for _, mask in config.keys()], np.uint64).view(np.int64).tolist()
    )
    bucketed_df = fingerprints.select(
        "fingerprint", posexplode(lit(masks).cast("array<long>")).alias("key", "mask")
    ).withColumn("bucket", xxhash64("key", col("fingerprint").bitwiseAND(col("mask"))))
    n_shards = compute_shard_count(
        fingerprints, n_fingerprints * len(masks), _ROWS_PER_SHARD
    )

    def find_shard_edges(rows: pa.Table) -> pa.Table:
        return _build_spanning_forest(rows, config)

    shard = pmod(xxhash64("bucket", "tile"), lit(n_shards)).alias("shard")
    tiled_df = _tile_skewed_buckets(bucketed_df, config.block_size).select(
        shard, "key", "tile", "fingerprint"
    )
    return tiled_df.groupBy("shard").applyInArrow(
        find_shard_edges, "low long, high long"
    )


def _tile_skewed_buckets(bucketed_df: DataFrame, block_size: int) -> DataFrame:
    """Split skewed buckets into blocks and replicate each row to its block pairs (``tile``).

    The block count does not affect which pairs match, so it is estimated from a sample.
    """
    stride = max(block_size // _SAMPLES_PER_BLOCK, 1)
    skewed_buckets_df = materialize(
        bucketed_df.filter(pmod(F.hash("fingerprint"), lit(stride)) == 0)
        .groupBy("bucket")
        .agg(ceil(F.count("*") * stride / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    n_blocks = coalesce("blocks", lit(1))
    row_block = pmod(xxhash64("fingerprint"), n_blocks)
    other_block = col("other")
    return (
        bucketed_df.join(skewed_buckets_df, "bucket", "left")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile",
            least(row_block, other_block) * n_blocks + greatest(row_block, other_block),
        )
    )


def _build_spanning_forest(rows: pa.Table, config: PigeonringConfig) -> pa.Table:
    """Connect each fingerprint in a shard to the smallest one in its shard-local component.

    Each pass sorts every tile by component and compares each row with a window of the rows that
    follow its component. The window grows until a pass reaches the end of every tile. Dense clusters
    merge into one component early, after which their members are not compared with each other.
    """
    starts, masks = zip(*config.keys())
    masks_by_length = {
        chain_length: np.array(
            [sum(config.halves(start, chain_length)) for start in starts], np.uint64
        )
        for chain_length in range(2, config.segments)
    }
    fingerprints, keys = (
        rows["fingerprint"].to_numpy().view(np.uint64),
        rows["key"].to_numpy(),
    )
    tiles = row_hashes(
        [keys, rows["tile"].to_numpy(), fingerprints & np.array(masks, np.uint64)[keys]]
    )
    nodes, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)

    def find_matching_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = fingerprints[left] ^ fingerprints[right]
        for chain_length, chain_masks in masks_by_length.items():
            chain_distances = np.bitwise_count(diff_bits & chain_masks.take(keys[left]))
            candidates = np.flatnonzero(chain_distances <= config.budget(chain_length))
            left = left[candidates]
            right = right[candidates]
            diff_bits = diff_bits[candidates]
        is_match = np.bitwise_count(diff_bits) <= config.max_distance
        return node_ids[np.array([left[is_match], right[is_match]])]

    roots = np.arange(len(nodes))
    order = np.arange(len(rows))
    window_size = _FIRST_REACH
    while len(order):
        order = order[np.lexsort((roots[node_ids[order]], tiles[order]))]
        fingerprints, keys, tiles, node_ids = (
            fingerprints[order],
            keys[order],
            tiles[order],
            node_ids[order],
        )
        tile_ends = _find_run_ends(tiles)
        component_ends = _find_run_ends(roots[node_ids])
        left, candidate_counts = np.arange(len(order)), tile_ends - component_ends
        edge_buffer = [np.empty((2, 0), np.intp)]
        n_buffered = 0
        for offset in count():
            left = left[candidate_counts[left] > offset]
            if offset == window_size or not len(left):
                break
            edge_buffer.append(find_matching_pairs(left, component_ends[left] + offset))
            n_buffered += edge_buffer[-1].shape[1]
            if n_buffered > _LINKS_HELD:
                roots = _union_components(roots, np.hstack(edge_buffer))
                edge_buffer = edge_buffer[:1]
                n_buffered = 0
        roots = _union_components(roots, np.hstack(edge_buffer))
        window_size = window_size * _REACH_GROWTH
        order = np.flatnonzero(np.isin(tile_ends, tile_ends[left]))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"low": nodes[roots[non_roots]], "high": nodes[non_roots]})


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run of equal values."""
    bounds = np.append(find_run_starts(values), len(values))
    return np.repeat(bounds[1:], np.diff(bounds))


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components joined by ``edges`` and map each node to its component's smallest node."""
    while (roots_differ := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, roots_differ]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
