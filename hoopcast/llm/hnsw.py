"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Queries and insertions run in batches, with each step vectorized across the batch in NumPy. Nodes are numbered by
descending level, so each layer holds a prefix of the nodes and node 0 is the entry point.
"""

from __future__ import annotations

import numpy as np

from hoopcast.llm.arrays import concatenated_ranges

_NO_NODE = -1
_BATCH_SIZE = 512
# Sentinel for an unused beam slot: no node, infinite distance.
_EMPTY_BEAM_ENTRY = np.int64(np.float32(np.inf).view(np.int32)) << 32


class Hnsw:
    """An HNSW index. `layers[level][node]` lists a node's neighbours, padded with -1. Level 0 contains every node."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Hnsw:
        """Index vectors, which must be in random order. Each layer has `1 / degree` of the nodes of the one below."""
        layers = [np.full((len(vectors), 2 * degree), _NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), _NO_NODE, np.int32)
            )
        graph, n_inserted = cls(vectors, layers), 1
        edge_weights_by_layer = [
            np.full(layer.shape, -np.inf, np.float32) for layer in layers
        ]
        while n_inserted < len(vectors):
            nodes = np.arange(
                n_inserted, min(2 * n_inserted, n_inserted + _BATCH_SIZE, len(vectors))
            )
            graph._insert(nodes, beam, edge_weights_by_layer)
            n_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam` approximate nearest neighbours (padded with -1) and similarities, best first."""
        results = []
        for batch in np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE)):
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points, _ = self._search_layer(layer, batch, entry_points, 1)
            results.append(
                self._search_layer(self.layers[0], batch, entry_points, beam)
            )
        return np.vstack([nodes for nodes, _ in results]), np.vstack(
            [scores for _, scores in results]
        )

    def similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query to its row of `nodes`, with -inf for padding."""
        scores = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        scores[nodes == _NO_NODE] = -np.inf
        return scores

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search. Evicted nodes score too low to re-enter the beam, so no visited set is needed."""
        beams = np.full((len(queries), beam), _EMPTY_BEAM_ENTRY)
        beams[:, :1] = _pack_beam_entries(
            self.similarities(queries, entry_points[:, :1]), entry_points[:, :1]
        )
        active_rows = np.arange(len(queries))
        active_beams = beams
        while len(active_rows):
            best_unvisited = np.arange(len(active_rows)), (
                active_beams.astype(np.uint8) & 1
            ).argmax(axis=1)
            active_beams[best_unvisited] -= 1
            neighbours = layer.take(_unpack_nodes(active_beams[best_unvisited]), axis=0)
            candidates = _pack_beam_entries(
                self.similarities(queries, neighbours), neighbours
            )
            closer_indices = np.flatnonzero(candidates < active_beams[:, -1:])
            is_duplicate = (
                _unpack_nodes(active_beams)[closer_indices // layer.shape[1]]
                == neighbours.take(closer_indices)[:, None]
            ).any(axis=1)
            candidates.put(closer_indices[is_duplicate], _EMPTY_BEAM_ENTRY)
            active_beams = np.sort(np.hstack([active_beams, candidates]), axis=1)[
                :, :beam
            ]

            has_unvisited = np.bitwise_or.reduce(active_beams, axis=1) & 1 > 0
            if not has_unvisited.all():
                beams[active_rows[~has_unvisited]] = active_beams[~has_unvisited]
                active_rows = active_rows[has_unvisited]
                active_beams = active_beams[has_unvisited]
                queries = queries[has_unvisited]
        return _unpack_nodes(beams), 2 - (beams >> 32).astype(np.int32).view(np.float32)

    def _insert(
        self, nodes: np.ndarray, beam: int, edge_weights_by_layer: list[np.ndarray]
    ) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for layer, edge_weights in zip(self.layers[::-1], edge_weights_by_layer[::-1]):
            in_layer = nodes < len(layer)
            entry_points[~in_layer] = self._search_layer(
                layer, self.vectors[nodes[~in_layer]], entry_points[~in_layer], 1
            )[0]
            if in_layer.any():
                layer_nodes = nodes[in_layer]
                vectors = self.vectors[nodes[in_layer]]
                neighbours, scores = self._search_layer(
                    layer, vectors, entry_points[in_layer], beam
                )
                entry_points[in_layer] = neighbours[:, :1]
                # Nodes in this batch are not reachable through the graph yet, so compare them directly.
                batch_scores = vectors @ vectors.T
                np.fill_diagonal(batch_scores, -np.inf)
                candidates = np.hstack(
                    [neighbours, np.broadcast_to(layer_nodes, batch_scores.shape)]
                )
                self._connect(
                    layer,
                    edge_weights,
                    layer_nodes,
                    *_select_top_k(candidates, np.hstack([scores, batch_scores]), beam),
                )

    def _connect(
        self,
        layer: np.ndarray,
        edge_weights: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Add bidirectional edges for new nodes. Candidates closer to a better candidate than to the node rank last."""
        vectors = self.vectors.take(candidates, axis=0)
        is_closer = np.matmul(vectors, vectors.transpose(0, 2, 1)) > scores[:, None, :]
        is_occluded = np.zeros(candidates.shape, bool)
        for column in range(candidates.shape[1] - 1):
            is_occluded[:, column + 1 :] |= (
                is_closer[:, column, column + 1 :] & ~is_occluded[:, column, None]
            )
        max_degree = layer.shape[1]
        neighbours, weights = _select_top_k(
            candidates, scores - np.float32(2) * is_occluded, max_degree
        )
        (
            layer[nodes, : neighbours.shape[1]],
            edge_weights[nodes, : neighbours.shape[1]],
        ) = (neighbours, weights)

        # Skip existing reverse edges: two nodes in the same batch may already have selected each other.
        row, column = np.nonzero(
            (neighbours != _NO_NODE)
            & (layer[neighbours] != nodes[:, None, None]).all(axis=2)
        )
        if not len(row):
            return
        order = np.lexsort((-weights[row, column], neighbours[row, column]))
        row, column = row[order], column[order]
        targets, target_indices, counts = np.unique(
            neighbours[row, column], return_inverse=True, return_counts=True
        )
        ranks = concatenated_ranges(np.zeros_like(counts), counts)
        within_limit = ranks < max_degree
        reverse_edges = np.full(
            (len(targets), min(max_degree, counts.max())), _NO_NODE, np.int32
        )
        reverse_weights = np.full(reverse_edges.shape, -np.inf, np.float32)
        (
            reverse_edges[target_indices[within_limit], ranks[within_limit]],
            reverse_weights[target_indices[within_limit], ranks[within_limit]],
        ) = (nodes[row[within_limit]], weights[row, column][within_limit])
        merged = np.hstack([layer[targets], reverse_edges]), np.hstack(
            [edge_weights[targets], reverse_weights]
        )
        layer[targets], edge_weights[targets] = _select_top_k(*merged, max_degree)


def _pack_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack beam entries into int64s that sort best first: a positive distance, the node ID and an unvisited bit."""
    return (2 - scores).view(np.int32).astype(np.int64) << 32 | (2 * nodes + 3)


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.int32) >> 1) - 1


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    scores = np.take_along_axis(scores, order, axis=1)
    return (
        np.where(scores > -np.inf, np.take_along_axis(nodes, order, axis=1), _NO_NODE),
        scores,
    )
