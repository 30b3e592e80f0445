"""A vantage-point tree for batched nearest-neighbour search over one shard of vectors.

Based on Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces" (1993). Node ``n`` splits its vectors at the median distance from its vantage point: the
nearer half goes to node ``2n`` and the rest to ``2n + 1``. All vectors are stored in the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trackpulse.llm.mapped import memory_map_arrays, save_arrays

# Relative tolerance on distance bounds, so that floating-point rounding cannot prune a tie.
_ROUNDING_TOLERANCE = 1e-9
_COMPONENTS_PER_BATCH = 1 << 20


class TopKNeighbours:
    """The ``k`` nearest candidates so far for each query in a batch; ties go to the smaller id."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.skip_own = skip_own
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distances = np.full((len(queries), k), np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update the top-k results of the selected queries with candidate ``vectors``.

        A matrix product gives lower bounds that prune pairs before exact distances are computed.
        """
        queries = self.queries[query_indices]
        squared_norms = np.add.outer((queries**2).sum(axis=1), (vectors**2).sum(axis=1))
        lower_bounds = (
            squared_norms * (1 - _ROUNDING_TOLERANCE) - 2 * queries @ vectors.T
        )
        is_candidate = lower_bounds <= self.distances[query_indices, -1:] ** 2
        if self.skip_own:
            is_candidate &= self.query_ids[query_indices, None] != ids
        has_candidates = is_candidate.any(axis=1)
        query_indices = query_indices[has_candidates]
        is_candidate = is_candidate[has_candidates]

        exact_distances = np.full(is_candidate.shape, np.inf)
        pairs = np.argwhere(is_candidate)
        for chunk in np.array_split(
            pairs, len(pairs) * vectors.shape[1] // _COMPONENTS_PER_BATCH + 1
        ):
            rows, columns = chunk.T
            exact_distances[rows, columns] = _euclidean_distances(
                self.queries[query_indices[rows]], vectors[columns]
            )
        distances = np.hstack([self.distances[query_indices], exact_distances])
        candidate_ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(ids, exact_distances.shape)]
        )
        top_k = np.lexsort((candidate_ids, distances))[:, : self.ids.shape[1]]
        self.distances[query_indices] = np.take_along_axis(distances, top_k, axis=1)
        self.ids[query_indices] = np.take_along_axis(candidate_ids, top_k, axis=1)


@dataclass(frozen=True)
class VantagePointTree:
    """Stores ``ids`` and ``vectors`` in leaf order, and inner nodes' vantage points and radii."""

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> VantagePointTree:
        """Build the tree. Nodes are split by position, so it is balanced even with duplicates."""
        num_leaves = 1 << ((len(ids) - 1) // leaf_size).bit_length()
        order = np.argsort(ids, kind="stable")
        vantages = np.zeros((num_leaves, vectors.shape[1]))
        radii = np.zeros(num_leaves)
        for node in range(1, num_leaves):
            # Vectors are sorted by distance from the parent's vantage point; the last is farthest.
            members = order[_node_slice(node, len(ids))]
            vantages[node] = vectors[members[-1]]
            distances = _euclidean_distances(vectors[members], vantages[node])
            by_distance = np.argsort(distances, kind="stable")
            members[:] = members[by_distance]
            radii[node] = np.median(distances)
        return cls(ids[order], vectors[order], vantages, radii)

    @classmethod
    def mapped(cls, uri: str) -> VantagePointTree:
        """Memory-map a tree written by ``save``. Leaves are read only when a query visits them."""
        ids, vectors, vantages, radii = (
            array.to_numpy() for array in memory_map_arrays(uri).values()
        )
        return cls(
            ids, vectors.reshape(len(ids), -1), vantages.reshape(len(radii), -1), radii
        )

    def save(self, uri: str) -> None:
        """Write the tree to shared storage."""
        save_arrays(uri, {name: values.ravel() for name, values in vars(self).items()})

    def search(self, neighbours: TopKNeighbours, relaxation: float) -> None:
        """Update ``neighbours`` from each query's own leaf, then from all other unpruned leaves."""
        query_nodes = np.ones(len(neighbours.queries), np.intp)
        while query_nodes[0] < len(self.radii):
            is_outside = (
                _euclidean_distances(neighbours.queries, self.vantages[query_nodes])
                >= self.radii[query_nodes]
            )
            query_nodes = 2 * query_nodes + is_outside
        for leaf in np.unique(query_nodes).tolist():
            self._offer(neighbours, leaf, np.flatnonzero(query_nodes == leaf))
        for leaf, query_indices in self._leaves_in_reach(
            neighbours, relaxation, 1, np.arange(len(query_nodes))
        ):
            self._offer(
                neighbours, leaf, query_indices[query_nodes[query_indices] != leaf]
            )

    def _leaves_in_reach(
        self,
        neighbours: TopKNeighbours,
        relaxation: float,
        node: int,
        query_indices: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unpruned leaf under ``node`` with the indices of the queries that visit it.

        By the triangle inequality, no vector across a node's boundary is closer than the boundary.
        """
        if node >= len(self.radii):
            yield node, query_indices
            return
        distances = _euclidean_distances(
            neighbours.queries[query_indices], self.vantages[node]
        )
        signed_distances = distances - self.radii[node]
        tolerance = _ROUNDING_TOLERANCE * (distances + self.radii[node])
        for child, lower_bounds in (
            (2 * node, signed_distances),
            (2 * node + 1, -signed_distances),
        ):
            should_visit = (
                relaxation * (lower_bounds - tolerance)
                <= neighbours.distances[query_indices, -1]
            )
            if should_visit.any():
                yield from self._leaves_in_reach(
                    neighbours, relaxation, child, query_indices[should_visit]
                )

    def _offer(
        self, neighbours: TopKNeighbours, leaf: int, query_indices: np.ndarray
    ) -> None:
        leaf_slice = _node_slice(leaf, len(self.ids))
        neighbours.offer(
            query_indices,
            self.ids[leaf_slice],
            self.vectors[leaf_slice].astype(np.float64),
        )


def _node_slice(node: int, num_vectors: int) -> slice:
    """Return the slice of the tree's vectors that belongs to the subtree at ``node``."""
    depth = node.bit_length() - 1
    position = node - (1 << depth)
    return slice(position * num_vectors >> depth, (position + 1) * num_vectors >> depth)


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left - right) ** 2).sum(axis=-1))
