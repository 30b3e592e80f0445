"""A bucket priority queue for small integer ranks, with a constant cost per rank."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from trackpulse.llm.batches import find_run_starts

_WORD_BITS = 64


class RankQueue:
    """A queue of positions bucketed by rank and indexed by a hierarchical bitmap.

    A set bit marks a non-empty bucket at the lowest level, and a non-zero word in the level below
    at higher levels. Finding the minimum rank takes one find-first-set per level.
    """

    def __init__(self, n_ranks: int):
        self._ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-n_ranks // _WORD_BITS)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to its rank's bucket; ranks above the queue's range are ignored."""
        valid_indices = np.flatnonzero(ranks < self._ranks)
        order = valid_indices[np.argsort(ranks[valid_indices], kind="stable")]
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks)
        spans = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), spans):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the minimum rank and all its positions, in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
