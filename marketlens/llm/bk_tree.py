"""Vectorized Burkhard-Keller trees (BK-trees) for Hamming distance search over 64-bit values."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marketlens.llm.arrays import expand_ranges

_NUM_DISTANCES = 65
_VISITS_PER_BATCH = 1 << 16


class Forest(NamedTuple):
    """One BK-tree per bucket in ``cells``. Children are keyed by their distance to the parent."""

    cells: np.ndarray
    values: np.ndarray
    edge_keys: np.ndarray
    edge_children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, values: np.ndarray) -> "Forest":
        """Build all trees level by level, using the first node of each bucket as its root."""
        order = np.lexsort((values, buckets))
        buckets, values = buckets[order], values[order]
        parents = np.searchsorted(buckets, buckets)
        pending = np.flatnonzero(parents != np.arange(len(buckets)))
        parents = parents[pending]
        keys, children = [pending[:0]], [pending[:0]]
        while len(pending):
            candidate_keys = parents * _NUM_DISTANCES + hamming_distance(
                values[pending], values[parents]
            )
            unique_keys, first_indices, inverse = np.unique(
                candidate_keys, return_index=True, return_inverse=True
            )
            keys.append(unique_keys)
            children.append(pending[first_indices])
            parents = pending[first_indices][inverse]
            pending, parents = pending[parents != pending], parents[parents != pending]
        keys = np.concatenate(keys)
        children = np.concatenate(children)
        order = np.argsort(keys)
        return cls(buckets, values, keys[order], children[order])

    def within(
        self, buckets: np.ndarray, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) index pairs in the same bucket within ``radius``.

        By the triangle inequality, a query at distance d from a node only needs to follow edges
        with keys from d - radius to d + radius.
        """
        roots = np.searchsorted(self.cells, buckets).clip(max=len(self.cells) - 1)
        queries = np.flatnonzero(self.cells[roots] == buckets)
        stack = [(queries, roots[queries])]
        while stack:
            queries, nodes = stack.pop()
            distances = hamming_distance(values[queries], self.values[nodes])
            yield queries[distances <= radius], nodes[distances <= radius]
            min_keys = nodes * _NUM_DISTANCES + (distances - radius).clip(min=0)
            max_keys = nodes * _NUM_DISTANCES + (distances + radius).clip(
                max=_NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edge_keys, min_keys)
            visit_ids, edges = expand_ranges(
                starts, np.searchsorted(self.edge_keys, max_keys, "right") - starts
            )
            for offset in range(0, len(edges), _VISITS_PER_BATCH):
                batch = slice(offset, offset + _VISITS_PER_BATCH)
                stack.append(
                    (queries[visit_ids[batch]], self.edge_children[edges[batch]])
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
