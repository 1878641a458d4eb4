"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_VANTAGE_CANDIDATES = 8
_VISITS_PER_BATCH = 2048


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


@dataclass(frozen=True)
class VantageTree:
    """Array-backed VP-tree. Points within `radius` of a node's `vantage` go to subtree `child`,
    the rest to `child + 1`. For a leaf, `child` stores the bitwise complement of the leaf index.
    """

    vantage: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple[VantageTree, list[np.ndarray]]:
        """Build a tree from distinct points and return it with the points in each leaf."""
        queue, nodes, leaves = deque([points]), [], []
        while queue:
            node_points = queue.popleft()
            if len(node_points) <= leaf_size:
                nodes.append((0, 0, ~len(leaves)))
                leaves.append(node_points)
                continue
            candidates = node_points[:: -(-len(node_points) // _VANTAGE_CANDIDATES)]
            distances = hamming_distance(candidates[:, None], node_points)
            # Higher distance variance means fewer points near the split boundary.
            best = distances.var(axis=1, dtype=np.float32).argmax()
            cumulative_counts = np.cumsum(np.bincount(distances[best]))[:-1]
            radius = np.abs(2 * cumulative_counts - len(node_points)).argmin()
            nodes.append((candidates[best], radius, len(nodes) + len(queue) + 1))
            inside = distances[best] <= radius
            queue.extend([node_points[inside], node_points[~inside]])
        return cls(*np.array(nodes, np.int64).T.copy()), leaves

    def visits(
        self, points: np.ndarray, reach: int, members: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves that may contain a neighbour within distance `reach` of each point.

        Returns parallel arrays: query point, leaf index, and whether it is the point's own leaf.

        Pruning uses the triangle inequality: a point's and its neighbour's distances to a vantage
        point differ by at most `reach`. Set `members` if the query points are in the tree. A pair
        across a split then only needs to be found once, so the outer point skips the inner subtree.
        """
        node = np.zeros(len(points), np.int64)
        in_own_subtree = np.full(len(points), members)
        leaf_visits = [(points[:0], node[:0], in_own_subtree[:0])]
        while len(points):
            child = self.child[node]
            is_leaf = child < 0
            leaf_visits.append(
                (points[is_leaf], ~child[is_leaf], in_own_subtree[is_leaf])
            )
            margin = hamming_distance(points, self.vantage[node]) - self.radius[node]
            visit_inner = ~is_leaf & (margin <= np.where(in_own_subtree, 0, reach))
            visit_outer = ~is_leaf & (margin > -reach)
            points = np.concatenate([points[visit_inner], points[visit_outer]])
            node = np.concatenate([child[visit_inner], child[visit_outer] + 1])
            in_own_subtree = np.concatenate(
                [
                    in_own_subtree[visit_inner],
                    (in_own_subtree & (margin > 0))[visit_outer],
                ]
            )
        return tuple(map(np.concatenate, zip(*leaf_visits)))


class HammingIndex:
    """Index for Hamming-distance range queries over a set of distinct fingerprints."""

    def __init__(self, points: np.ndarray, leaf_size: int = 96):
        self._tree, leaves = VantageTree.fit(points, leaf_size)
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._leaves = np.stack([np.resize(leaf, leaf_size) for leaf in leaves])

    def pairs(
        self, queries: np.ndarray, reach: int, members: bool
    ) -> Iterator[np.ndarray]:
        """Yield (query, neighbour) pairs in batches of bounded size, regardless of point density.

        If `members` is true, the queries are in the index and each pair is emitted only once.
        """
        visits = self._tree.visits(queries, reach, members)
        for start in range(0, len(visits[0]), _VISITS_PER_BATCH):
            batch_queries, leaf, is_own_leaf = (
                column[start : start + _VISITS_PER_BATCH] for column in visits
            )
            visit, slot = np.nonzero(
                hamming_distance(batch_queries[:, None], self._leaves[leaf]) <= reach
            )
            query = batch_queries[visit]
            point = self._leaves[leaf[visit], slot]
            is_valid = (slot < self._sizes[leaf[visit]]) & (
                ~is_own_leaf[visit] | (query < point)
            )
            yield np.column_stack([query[is_valid], point[is_valid]])
