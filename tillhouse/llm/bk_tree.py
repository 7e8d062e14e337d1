"""A BK-tree over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BITS = 64
# Batching probes caps the search frontier at the batch size times the tree size.
_PROBE_BATCH_SIZE = 256


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Build a BK-tree from distinct fingerprints and return each node's parent index.

    The first fingerprint is the root and its own parent. Among fingerprints at the same distance from a node,
    the first becomes its child and the rest are inserted into that child's subtree.
    """
    parents = np.zeros(len(fingerprints), np.int32)
    pending = np.arange(1, len(fingerprints))
    while len(pending):
        current_parents = parents[pending].astype(np.int64)
        edges = current_parents * (_BITS + 1) + _hamming_distances(
            fingerprints[pending], fingerprints[current_parents]
        )
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_indices]
        still_pending = children != pending
        pending = pending[still_pending]
        parents[pending] = children[still_pending]
    return parents


def search(
    fingerprints: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, node indices) for all pairs within Hamming distance `radius`.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees whose edge distance
    is between d - radius and d + radius. All other subtrees are pruned.
    """
    children = np.full((len(fingerprints), _BITS + 1 + 2 * radius), -1, np.int32)
    nodes = np.arange(1, len(fingerprints))
    children[
        parents[nodes],
        _hamming_distances(fingerprints[nodes], fingerprints[parents[nodes]]) + radius,
    ] = nodes

    for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
        probe_indices = np.arange(
            batch_start, min(batch_start + _PROBE_BATCH_SIZE, len(probes))
        )
        frontier = np.zeros(len(probe_indices), np.int32)
        while len(probe_indices):
            distances = _hamming_distances(
                probes[probe_indices], fingerprints[frontier]
            )
            yield probe_indices[distances <= radius], frontier[distances <= radius]
            next_nodes = children[
                frontier[:, None], distances[:, None] + np.arange(2 * radius + 1)
            ]
            probe_indices = probe_indices[np.nonzero(next_nodes >= 0)[0]]
            frontier = next_nodes[next_nodes >= 0]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
