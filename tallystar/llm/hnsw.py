"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2018) in flat arrays.

Vectors must be L2-normalized and randomly ordered, so each layer can simply hold the first
1 / `links` of the nodes in the layer below. Each layer is an adjacency array with one row of
neighbours per node. Searches and insertions are vectorized over batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallystar.llm.arrays import run_bounds

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
# Each search candidate is packed into an int64 that sorts nearest first: distance, then node id,
# then a bit that is set once it has been expanded. This sentinel marks an empty slot.
_EMPTY_CANDIDATE = np.int64(np.float32(np.inf).view(np.int32)) << 32 | 0xFFFFFFFF


def _layer_shapes(num_nodes: int, links: int) -> list[tuple[int, int]]:
    """Return the node count and maximum degree of each layer, from the top down."""
    shapes = [(num_nodes, 2 * links)]
    while (num_nodes := num_nodes // links) > 1:
        shapes.insert(0, (num_nodes, links))
    return shapes


@dataclass(frozen=True)
class HnswGraph:
    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, breadth: int) -> HnswGraph:
        """Build a graph, picking `links` diverse neighbours per node from `breadth` candidates."""
        graph = cls(vectors, [])
        for shape in _layer_shapes(len(vectors), links):
            layer = np.full(shape, NO_NODE, np.int32)
            for start in range(0, len(layer), _INSERT_BATCH_SIZE):
                batch = np.arange(
                    start, min(start + _INSERT_BATCH_SIZE, len(layer)), dtype=np.int32
                )
                graph._insert(layer, batch, links, breadth)
            graph.layers.append(layer)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, links: int
    ) -> HnswGraph:
        shapes = _layer_shapes(len(vectors), links)
        chunks = np.split(
            neighbours,
            np.cumsum([num_nodes * max_degree for num_nodes, max_degree in shapes])[
                :-1
            ],
        )
        return cls(
            vectors, [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return the `breadth` nearest nodes found per query, best first, padded with `NO_NODE`."""
        entry_points = self._descend(self.layers[:-1], queries)
        return self._beam(self.layers[-1], queries, entry_points, breadth)[0]

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in layers:
            entry_points = self._beam(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _finds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = np.maximum(
            1 - np.einsum("ij,ij->i", self.vectors.take(nodes, 0), queries), 0
        )
        return np.left_shift(distances.view(np.int32), 32, dtype=np.int64) | nodes << 1

    def _beam(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        breadth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search until each query's `breadth` best nodes have all been expanded."""
        expansions = min(_EXPANSIONS_PER_STEP, breadth)
        max_degree = layer.shape[1]
        results = np.empty((len(queries), breadth), np.int64)
        active = np.arange(len(queries))
        pool = np.full(
            (len(queries), breadth + expansions * max_degree), _EMPTY_CANDIDATE
        )
        pool[:, 0] = self._finds(queries, entry_points)
        # Each query has one flag per node, preceded by a sentinel flag for `NO_NODE`.
        unvisited = np.tile(np.arange(len(layer) + 1) > 0, len(queries))
        flag_offsets = active * (len(layer) + 1) + 1
        unvisited[flag_offsets + entry_points] = False
        while len(active):
            unexpanded = pool[:, :breadth] & 1 == 0
            rows = np.arange(len(active))
            still_active = unexpanded.any(axis=1)
            for expansion in range(expansions):
                best = unexpanded.argmax(axis=1)[rows]
                can_expand = unexpanded[rows, best]
                rows, best = rows[can_expand], best[can_expand]
                neighbours = layer.take(pool[rows, best].astype(np.int32) >> 1, 0)
                pool[rows, best] |= 1
                unexpanded[rows, best] = False
                flag_indices = (flag_offsets[active[rows], None] + neighbours).ravel()
                new_indices = np.flatnonzero(unvisited[flag_indices])
                unvisited[flag_indices[new_indices]] = False
                row = rows[new_indices // max_degree]
                candidates = self._finds(
                    queries.take(active[row], 0), neighbours.ravel()[new_indices]
                )
                pool[
                    row, breadth + expansion * max_degree + new_indices % max_degree
                ] = candidates
            pool.sort(axis=1)
            pool[:, breadth:] = _EMPTY_CANDIDATE
            if not still_active.all():
                results[active[~still_active]] = pool[~still_active, :breadth]
                pool = pool[still_active]
                active = active[still_active]
        return results.astype(np.int32) >> 1, 1 - (results >> 32).astype(np.int32).view(
            np.float32
        )

    def _insert(
        self, layer: np.ndarray, batch: np.ndarray, links: int, breadth: int
    ) -> None:
        """Link a batch of new nodes to the existing nodes and to each other."""
        queries = self.vectors[batch]
        nodes = np.tile(batch, (len(batch), 1))
        scores = np.einsum("id,jd->ij", queries, queries)
        np.fill_diagonal(scores, -np.inf)
        if batch[0]:
            entry_points = self._descend(self.layers, queries)
            nearest = self._beam(
                layer,
                queries,
                np.where(entry_points < batch[0], entry_points, 0),
                breadth,
            )
            nodes = np.hstack([nodes, nearest[0]])
            scores = np.hstack([scores, nearest[1]])
        layer[batch, :links] = selected = self._diverse(nodes, scores, links, breadth)
        sources = np.repeat(batch, links)
        targets = selected.ravel()
        needs_backlink = (targets != NO_NODE) & (
            layer[targets] != sources[:, None]
        ).all(axis=1)
        self._link_back(layer, sources[needs_backlink], targets[needs_backlink])

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add each source to its target's neighbours and prune lists over the maximum degree."""
        max_degree = layer.shape[1]
        order = np.argsort(targets, kind="stable")
        bounds = run_bounds(targets[order])
        unique_targets = targets[order[bounds[:-1]]]
        added_counts = np.diff(bounds)
        degrees = (layer[unique_targets] != NO_NODE).sum(axis=1)
        adjacency = np.pad(
            layer[unique_targets],
            ((0, 0), (0, added_counts.max(initial=0))),
            constant_values=NO_NODE,
        )
        row = np.repeat(np.arange(len(unique_targets)), added_counts)
        adjacency[row, degrees[row] + np.arange(len(row)) - bounds[row]] = sources[
            order
        ]
        layer[unique_targets] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(degrees + added_counts > max_degree)
        for start in range(0, len(overflow_rows), _INSERT_BATCH_SIZE):
            batch = overflow_rows[start : start + _INSERT_BATCH_SIZE]
            scores = np.einsum(
                "ijk,ik->ij",
                self.vectors[adjacency[batch]],
                self.vectors[unique_targets[batch]],
            )
            scores[adjacency[batch] == NO_NODE] = -np.inf
            layer[unique_targets[batch]] = self._diverse(
                adjacency[batch], scores, max_degree, 2 * max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, scores: np.ndarray, count: int, pool_size: int
    ) -> np.ndarray:
        """Select neighbours best first, skipping any closer to a selected one than to the node."""
        pool_size = min(pool_size, np.isfinite(scores).sum(axis=1).max())
        order = np.argsort(-scores, axis=1)[:, :pool_size]
        nodes, scores = (
            np.take_along_axis(array, order, axis=1) for array in (nodes, scores)
        )
        vectors = self.vectors[nodes]
        eligible = np.isfinite(scores)
        selected = np.full((len(nodes), count), NO_NODE, np.int32)
        pairwise_scores = vectors @ vectors.transpose(0, 2, 1)
        for slot in range(count):
            rows = np.flatnonzero(eligible.any(axis=1))
            if not len(rows):
                break
            best = eligible[rows].argmax(axis=1)
            selected[rows, slot] = nodes[rows, best]
            eligible[rows] &= pairwise_scores[rows, best] <= scores[rows]
            eligible[rows, best] = False
        return selected
