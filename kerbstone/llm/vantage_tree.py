"""A vantage-point tree (Yianilos, SODA 1993) with batched query traversal.

Each node splits its vectors at the median distance from one of them, the vantage point. By the
triangle inequality, a query at distance d from that point is at least d - radius from every vector
in the inner half, and at least radius - d from every vector in the outer half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Relative tolerance subtracted from lower bounds so that floating-point error never prunes a tie.
ROUNDING_TOLERANCE = 1e-12


def euclidean_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute float64 Euclidean distances to a single vector, or row-wise to a matrix of vectors."""
    differences = np.subtract(vectors, others, dtype=np.float64)
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node n has inner child 2n + 1 and outer child 2n + 2."""

    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, max_leaves: int
    ) -> tuple[VantageTree, np.ndarray]:
        """Return the tree and a permutation that makes each leaf contiguous (see ``leaf_rows``)."""
        num_leaves = 1 << max(1, min(max_leaves, len(vectors))).bit_length() - 1
        tree = cls(
            np.empty((num_leaves - 1, vectors.shape[1])), np.empty(num_leaves - 1)
        )
        order = np.arange(len(vectors))
        for node in range(num_leaves - 1):
            child_level_width = 1 << (node + 1).bit_length()
            child_offset = 2 * (node + 1) - child_level_width
            start, middle, stop = (
                len(order) * (child_offset + i) // child_level_width for i in range(3)
            )
            node_vectors = vectors[order[start:stop]]
            # A peripheral vantage point separates vectors by distance better than a central one.
            tree.points[node] = node_vectors[
                np.argmax(euclidean_distances(node_vectors, node_vectors[0]))
            ]
            distances = euclidean_distances(node_vectors, tree.points[node])
            sorted_indices = np.argsort(distances, kind="stable")
            order[start:stop] = order[start:stop][sorted_indices]
            tree.radii[node] = distances[sorted_indices[middle - start]]
        return tree, order

    @property
    def leaves(self) -> int:
        return len(self.radii) + 1

    def leaf_rows(self, leaf: int, row_count: int) -> np.ndarray:
        return np.arange(
            row_count * leaf // self.leaves, row_count * (leaf + 1) // self.leaves
        )

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each vector, including vectors not in the tree."""
        nodes = np.zeros(len(vectors), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = (
                2 * nodes
                + 1
                + (
                    euclidean_distances(vectors, self.points[nodes])
                    >= self.radii[nodes]
                )
            )
        return nodes - len(self.radii)

    def lower_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to any vector in each leaf."""
        bounds = np.zeros((2 * self.leaves - 1, len(queries)))
        for node in range(len(self.radii)):
            bounds[2 * node + 1 : 2 * node + 3] = self._child_bounds(
                node, queries, bounds[node]
            )
        return bounds[len(self.radii) :].T

    def visits(
        self, queries: np.ndarray, search_radii: np.ndarray, relaxation: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, query indices)`` pairs to scan, starting with each query's own leaf.

        A subtree is pruned for a query if its lower bound times ``relaxation`` exceeds the query's
        search radius. The caller shrinks ``search_radii`` in place as it finds neighbours.
        """
        query_leaves = self.leaf_of(queries)
        for leaf in np.unique(query_leaves):
            yield leaf, np.flatnonzero(query_leaves == leaf)
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_indices, bounds = stack.pop()
            within_radius = relaxation * bounds <= search_radii[query_indices]
            query_indices = query_indices[within_radius]
            leaf = node - len(self.radii)
            if leaf >= 0:
                yield leaf, query_indices[query_leaves[query_indices] != leaf]
            elif len(query_indices):
                inner_bounds, outer_bounds = self._child_bounds(
                    node, queries[query_indices], bounds[within_radius]
                )
                stack += [
                    (2 * node + 2, query_indices, outer_bounds),
                    (2 * node + 1, query_indices, inner_bounds),
                ]

    def _child_bounds(
        self, node: int, queries: np.ndarray, parent_bounds: np.ndarray
    ) -> np.ndarray:
        distances = euclidean_distances(queries, self.points[node])
        radius = self.radii[node]
        margins = np.array([distances - radius, radius - distances])
        return np.fmax(
            parent_bounds, margins - ROUNDING_TOLERANCE * (distances + radius)
        )
