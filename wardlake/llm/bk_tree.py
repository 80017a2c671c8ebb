"""A Burkhard-Keller tree over 64-bit fingerprints, built and searched one level at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardlake.llm.arrays import concat_ranges

_N_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """Array-backed BK-tree whose edges are labeled with the Hamming distance between parent and child.

    Nodes are numbered breadth-first. Edge ``i`` points to node ``i + 1`` and is encoded as ``65 * parent + distance``,
    so ``edges`` is sorted and a node's children within a distance range are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from one or more unsigned fingerprints, equivalent to inserting them in order."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int32)
        pending = fingerprints[1:]
        parent_ids = np.zeros(len(pending), np.int32)
        while len(pending):
            edge_keys = parent_ids * _N_DISTANCES + np.bitwise_count(
                pending ^ nodes[parent_ids]
            )
            new_edges, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parent_ids = np.delete(len(nodes) + inverse, first_idx).astype(np.int32)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return all (query, stored fingerprint) pairs within Hamming distance ``radius``, with shape (2, n).

        By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
        """
        matches = [np.empty((2, 0), np.uint64)]
        node_ids = np.zeros(len(queries), np.int32)
        while len(queries):
            candidates = self.fingerprints[node_ids]
            distance = np.bitwise_count(queries ^ candidates).astype(np.int32)
            matches.append(
                np.stack([queries[distance <= radius], candidates[distance <= radius]])
            )
            start = np.searchsorted(
                self.edges, node_ids * _N_DISTANCES + np.maximum(distance - radius, 0)
            )
            stop = np.searchsorted(
                self.edges,
                node_ids * _N_DISTANCES
                + np.minimum(distance + radius + 1, _N_DISTANCES),
            )
            queries = np.repeat(queries, stop - start)
            node_ids = concat_ranges(start + 1, stop - start).astype(np.int32)
        return np.concatenate(matches, axis=1)
