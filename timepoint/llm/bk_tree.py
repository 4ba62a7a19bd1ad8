"""A BK-tree over 64-bit fingerprints, with vectorised level-by-level construction and search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FINGERPRINT_BITS = 64

_QUERY_BATCH_SIZE = 256


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """Array-backed BK-tree rooted at node 0. Each edge is keyed by the Hamming distance between parent and child."""

    values: np.ndarray
    parents: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BKTree":
        """Build the same tree as inserting the distinct `values` one by one, in order."""
        parents = np.zeros(len(values), np.int32)
        pending = np.arange(1, len(values))
        while len(pending):
            edges = parents[pending] * (FINGERPRINT_BITS + 1) + hamming_distance(
                values[pending], values[parents[pending]]
            )
            _, children, edge_indices = np.unique(
                edges, return_index=True, return_inverse=True
            )
            remaining = np.delete(np.arange(len(pending)), children)
            parents[pending[remaining]] = pending[children[edge_indices[remaining]]]
            pending = pending[remaining]
        return cls(values, parents)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for pairs within Hamming distance `radius`.

        By the triangle inequality, a query at distance d from a node can only match in subtrees whose edge keys
        are between d - radius and d + radius, so all other subtrees are pruned.
        """
        children = np.zeros(
            (len(self.values), FINGERPRINT_BITS + 1 + 2 * radius), np.int32
        )
        edge_keys = hamming_distance(self.values[1:], self.values[self.parents[1:]])
        children[self.parents[1:], edge_keys + radius] = np.arange(1, len(self.values))
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
            )
            nodes = np.zeros(len(query_indices), np.int32)
            while len(query_indices):
                distance = hamming_distance(queries[query_indices], self.values[nodes])
                yield query_indices[distance <= radius], nodes[distance <= radius]
                candidates = children[
                    nodes[:, None], distance[:, None] + np.arange(2 * radius + 1)
                ]
                rows, columns = np.nonzero(candidates)
                query_indices = query_indices[rows]
                nodes = candidates[rows, columns]
