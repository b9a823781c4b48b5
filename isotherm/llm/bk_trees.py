"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, vectorised across trees.

Each edge is keyed by the Hamming distance between parent and child. Every node in the child's
subtree is at that same distance from the parent.
"""

from typing import NamedTuple

import numpy as np

from isotherm.llm.batches import offsets_to_parent_indices, expand_ranges

_NUM_DISTANCES = 65


class Forest(NamedTuple):
    """A collection of BK-trees stored as flat node arrays.

    Tree ``i`` occupies ``bounds[i]:bounds[i + 1]``, with its root first. ``parents`` holds
    indices relative to each tree's root, or -1 for the root itself.
    """

    fingerprints: np.ndarray
    parents: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, offsets: np.ndarray) -> "Forest":
        """Build one tree per non-empty segment of distinct fingerprints, level by level."""
        roots = offsets[:-1][offsets_to_parent_indices(offsets)]
        parents = np.full(len(fingerprints), -1, np.int32)
        pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
        ancestors = roots[pending]
        while len(pending):
            edges = ancestors * _NUM_DISTANCES + _hamming_distance(
                fingerprints[pending], fingerprints[ancestors]
            )
            # The first node for each edge becomes the child; the rest descend into its subtree.
            _, first_idx, edge_idx = np.unique(
                edges, return_index=True, return_inverse=True
            )
            inserted = pending[first_idx]
            parents[inserted] = ancestors[first_idx] - roots[inserted]
            ancestors = inserted[edge_idx]
            is_pending = ancestors != pending
            pending = pending[is_pending]
            ancestors = ancestors[is_pending]
        return cls(fingerprints, parents, offsets)

    def within(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with every fingerprint in its tree within Hamming distance ``radius``.

        By the triangle inequality, only edges whose key is within ``radius`` of the query's
        distance to a node can lead to a match, so all other edges are pruned.
        """
        children = np.flatnonzero(self.parents >= 0)
        parents = (
            self.parents + self.bounds[:-1][offsets_to_parent_indices(self.bounds)]
        )[children]
        keys = _hamming_distance(
            self.fingerprints[children], self.fingerprints[parents]
        )
        edges = parents * _NUM_DISTANCES + keys
        order = np.argsort(edges)
        edges, children = edges[order], children[order]

        nodes = self.bounds[tree_ids]
        matches = [np.zeros((2, 0), np.int64)]
        while len(nodes):
            distance = _hamming_distance(queries, self.fingerprints[nodes])
            is_match = distance <= radius
            matches.append(
                np.stack([queries[is_match], self.fingerprints[nodes[is_match]]])
            )
            low, high = (
                np.searchsorted(
                    edges, nodes * _NUM_DISTANCES + np.clip(key, 0, _NUM_DISTANCES)
                )
                for key in (distance - radius, distance + radius + 1)
            )
            queries, nodes = (
                np.repeat(queries, high - low),
                children[expand_ranges(low, high - low)],
            )
        return tuple(np.concatenate(matches, axis=1))


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
