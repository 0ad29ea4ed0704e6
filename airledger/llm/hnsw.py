"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using hierarchical navigable
small world graphs" (2018). Inserts and searches are batched, so that every step is a single array operation.
"""

from math import ceil

import numpy as np

from airledger.llm.arrays import offsets_from_segment_ids, concat_ranges, run_offsets

BATCH_SIZE = 512

_DESCENT_BEAM = 4
_PAIRS_PER_STEP = 4096


class HnswGraph:
    """An HNSW index. Vectors must be in random order, because each layer holds a prefix of the layer below.

    Each layer is a matrix with one row of neighbours per node, padded with the sentinel ``self.nobody``.
    """

    def __init__(self, vectors: np.ndarray, degree: int, build_beam: int) -> None:
        self.nobody, self.degree = len(vectors), degree
        self.vectors = np.vstack(
            [vectors, np.zeros(vectors.shape[1])], dtype=np.float32
        )
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(ceil(layer_sizes[-1] / degree))
        self.layers = [np.full((1, degree), self.nobody)]
        for size in reversed(layer_sizes[:-1]):
            self.layers.append(
                self._layer_below(
                    size, 2 * degree if size == len(vectors) else degree, build_beam
                )
            )

        nodes, slots = np.nonzero(self.layers[-1] != self.nobody)
        neighbours = self.layers[-1][nodes, slots]
        symmetric_edges = np.unique(
            np.append(nodes << 32 | neighbours, neighbours << 32 | nodes)
        )
        self._adjacent, self._adjacent_bounds = (
            symmetric_edges & 0xFFFFFFFF,
            offsets_from_segment_ids(symmetric_edges >> 32, self.nobody),
        )

    def within(self, queries: np.ndarray, min_cosine: float, beam: int) -> np.ndarray:
        """Return a query-by-node mask of the matches found with cosine similarity of at least ``min_cosine``.

        Beam search finds the nearest nodes. The search then follows edges in both directions for as long as nodes
        meet the threshold, so the number of results is not limited by the beam width.
        """
        queries = queries.astype(np.float32)
        nodes, cosines = self._walk(
            self.layers[-1], queries, self._descend(self.layers[:-1], queries), beam
        )
        visited, matches = np.zeros((2, len(queries), self.nobody), bool)
        query_idx, slots = np.nonzero(cosines >= min_cosine)
        frontier = [(query_idx, nodes[query_idx, slots])]
        visited[frontier[0]] = True
        while frontier:
            query_idx, node_idx = frontier.pop()
            if len(query_idx) > _PAIRS_PER_STEP:
                frontier.extend(
                    zip(np.array_split(query_idx, 2), np.array_split(node_idx, 2))
                )
            elif len(query_idx):
                matches[query_idx, node_idx] = True
                frontier.append(
                    self._spread(queries, query_idx, node_idx, visited, min_cosine)
                )
        return matches

    def _spread(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        node_idx: np.ndarray,
        visited: np.ndarray,
        min_cosine: float,
    ):
        starts = self._adjacent_bounds[node_idx]
        counts = self._adjacent_bounds[node_idx + 1] - starts
        flat_idx = (
            np.repeat(query_idx * self.nobody, counts)
            + self._adjacent[concat_ranges(starts, counts)]
        )
        query_idx, node_idx = np.divmod(
            np.unique(flat_idx[~visited.ravel()[flat_idx]]), self.nobody
        )
        visited[query_idx, node_idx] = True
        is_match = (
            np.einsum("ij,ij->i", queries[query_idx], self.vectors[node_idx])
            >= min_cosine
        )
        return query_idx[is_match], node_idx[is_match]

    def _layer_below(self, size: int, max_degree: int, beam: int) -> np.ndarray:
        upper_layer = self.layers[-1]
        layer = np.full((size, max_degree), self.nobody)
        layer[: len(upper_layer), : upper_layer.shape[1]] = upper_layer
        num_inserted = len(upper_layer)
        while num_inserted < size:
            new_nodes = np.arange(
                num_inserted,
                min(
                    size,
                    num_inserted + min(BATCH_SIZE, max(self.degree, num_inserted // 2)),
                ),
            )
            vectors = self.vectors[new_nodes]
            candidates, _ = self._walk(
                layer, vectors, self._descend(self.layers, vectors), beam
            )
            # Nodes in the same batch are not in the graph yet, so compare them directly.
            batch_neighbours = new_nodes[
                np.argsort(-vectors @ vectors.T, axis=1)[:, : self.degree + 1]
            ]
            batch_neighbours[batch_neighbours == new_nodes[:, None]] = self.nobody
            layer[new_nodes, : self.degree] = self._diverse(
                new_nodes, np.hstack([candidates, batch_neighbours]), self.degree
            )
            self._link_back(layer, new_nodes)
            num_inserted += len(new_nodes)
        return layer

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        rows, slots = np.nonzero(layer[new_nodes] != self.nobody)
        sources = new_nodes[rows]
        targets = layer[new_nodes[rows], slots]
        order = np.lexsort(
            [
                -np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets]),
                targets,
            ]
        )
        sources = sources[order]
        runs = run_offsets(targets[order])
        unique_targets = targets[order][runs[:-1]]
        nearest_idx = runs[:-1, None] + np.arange(self.degree)
        candidates = np.where(
            nearest_idx < runs[1:, None],
            sources[np.minimum(nearest_idx, len(sources) - 1)],
            self.nobody,
        )

        merged = np.sort(np.hstack([layer[unique_targets], candidates]), axis=1)
        merged[:, 1:][merged[:, 1:] == merged[:, :-1]] = self.nobody
        merged.sort(axis=1)
        max_degree = layer.shape[1]
        layer[unique_targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != self.nobody)
        for batch in np.split(
            overflow_rows, range(BATCH_SIZE, len(overflow_rows), BATCH_SIZE)
        ):
            layer[unique_targets[batch]] = self._diverse(
                unique_targets[batch], merged[batch], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any neighbour already selected, then backfill by similarity."""
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates == self.nobody
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], 1
        )

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in layers[1:]:
            entry_points, _ = self._walk(layer, queries, entry_points, _DESCENT_BEAM)
        return entry_points

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ):
        """Run beam search: keep each query's top ``beam`` nodes and expand them best-first until all are expanded."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, max(0, beam - entry_points.shape[1]))),
            constant_values=self.nobody,
        )
        cosines = self._cosines(queries, nodes)
        unexpanded = cosines.copy()
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), self.nobody + 1), bool)
        visited[active[:, None], nodes] = True
        while len(active := active[unexpanded[active].max(axis=1) > -np.inf]):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = -np.inf
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = self.nobody
            visited[active[:, None], neighbours] = True
            neighbour_cosines = self._cosines(queries[active], neighbours)
            candidate_cosines = np.hstack([cosines[active], neighbour_cosines])
            top_idx = np.argpartition(candidate_cosines, neighbours.shape[1], axis=1)[
                :, neighbours.shape[1] :
            ]
            top_idx += candidate_cosines.shape[1] * np.arange(len(active))[:, None]
            for state, new_values in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (unexpanded, neighbour_cosines),
            ):
                state[active] = np.hstack([state[active], new_values]).take(top_idx)
        return nodes, cosines

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == self.nobody] = -np.inf
        return cosines
