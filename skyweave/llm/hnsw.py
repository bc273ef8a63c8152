"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for inner-product search.

Nodes are numbered in descending order of their level, so layer ``l`` holds the nodes ``0 .. layer_sizes[l] - 1``
and node 0 is the entry point. All layers are stored in one flat array, bottom layer first, with a fixed number of
slots per node and -1 in unused slots. Searches and insertions are batched so that they can be vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

from skyweave.llm.arrays import lengths_to_offsets, run_starts

_INSERTIONS_PER_BATCH = 256
_SEARCHES_PER_BATCH = 1024
_BEAM_SLOTS_PER_BATCH = 1 << 17
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class GraphSettings:
    """HNSW construction parameters.

    A node has ``degree`` links per upper layer and twice as many in the bottom layer, selected from ``build_beam``
    candidates.
    """

    degree: int = 16
    build_beam: int = 64


class Graph:
    """An HNSW index over a matrix of distinct vectors, whose rows should be in random order."""

    def __init__(
        self,
        vectors: np.ndarray,
        degree: int,
        layer_sizes: np.ndarray,
        neighbours: np.ndarray | None = None,
    ):
        # A single scale factor preserves the ranking of inner products and keeps them within float32 range.
        self._vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
        widths = np.array([2 * degree + 1] + [degree] * (len(layer_sizes) - 1))
        offsets = lengths_to_offsets(layer_sizes * widths)
        self.degree = degree
        self.layer_sizes = layer_sizes
        self.neighbours = (
            np.full(offsets[-1], -1, np.int32) if neighbours is None else neighbours
        )
        self._layers = [
            part.reshape(-1, width)
            for part, width in zip(np.split(self.neighbours, offsets[1:-1]), widths)
        ]

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        settings: GraphSettings = GraphSettings(),
        seed: int = 0,
    ) -> "Graph":
        """Build the graph. The last bottom-layer slot links each node to the next, so every node is reachable."""
        levels = (
            np.random.default_rng(seed).geometric(1 - 1 / settings.degree, len(vectors))
            - 1
        )
        graph = cls(
            vectors, settings.degree, np.cumsum(np.bincount(levels)[::-1])[::-1]
        )
        start = 1
        while start < len(vectors):
            stop = min(len(vectors), start + min(start, _INSERTIONS_PER_BATCH))
            graph._insert(np.arange(start, stop), settings.build_beam)
            start = stop
        graph._layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, keep: int | None = None
    ) -> np.ndarray:
        """Return the top ``keep`` nodes (default: all) of each query's final beam, best first, padded with -1."""
        batch_size = max(1, min(_SEARCHES_PER_BATCH, _BEAM_SLOTS_PER_BATCH // beam))
        results = []
        for batch in np.split(
            _scale_queries(queries), range(batch_size, len(queries), batch_size)
        ):
            nodes = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self._layers))):
                nodes = self._search_layer(
                    self._layers[level], batch, nodes[:, 0], 1 if level else beam
                )
            results.append(nodes[:, :keep].copy())
        return np.concatenate(results)

    def sufficient_beam(
        self, sample_queries: np.ndarray, k: int, beam: int, target_recall: float
    ) -> int:
        """Double ``beam`` until recall@k on the sample queries reaches ``target_recall``.

        Mean recall must exceed the target by two standard errors. Doubling also stops once the beam is as wide as the
        graph, since the search then visits every node.
        """
        scores = _scale_queries(sample_queries) @ self._vectors.T
        k = min(k, len(self._vectors))
        is_top_k = scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        while beam < len(self._vectors):
            results = self.search(sample_queries, beam)
            recalls = np.minimum(
                (np.take_along_axis(is_top_k, results, axis=1) & (results >= 0)).sum(
                    axis=1
                )
                / k,
                1,
            )
            if (
                recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls))
                >= target_recall
            ):
                break
            beam *= 2
        return beam

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search from each query's entry point until every node in its beam has been expanded."""
        active = np.arange(len(queries))
        results = np.empty((len(queries), beam), np.int64)
        nodes = np.full((len(queries), beam), -1)
        scores = np.full((len(queries), beam), -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
            "ij,ij->i", self._vectors[entry_points], queries
        )
        is_open = nodes >= 0
        # The extra last column is a sentinel, indexed by the -1 in unused slots.
        unvisited = np.ones((len(queries), len(layer) + 1), bool)
        unvisited[active, entry_points] = unvisited[:, -1] = False
        while len(active):
            rows, candidates = np.arange(len(active)), []
            for _ in range(min(beam, _EXPANSIONS_PER_STEP)):
                best = is_open.argmax(axis=1)
                is_open[rows, best] = False
                neighbours = np.sort(layer[nodes[rows, best]])
                is_new = unvisited[active[:, None], neighbours]
                is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
                unvisited[active[:, None], neighbours] = False
                candidates.append(np.where(is_new, neighbours, -1))
            candidates = np.hstack(candidates)
            scores = np.hstack([scores, self._scores(queries[active], candidates)])
            top_indices = rows[:, None], np.argsort(-scores, axis=1)[:, :beam]
            nodes = np.hstack([nodes, candidates])[top_indices]
            scores = scores[top_indices]
            is_open = np.hstack([is_open, candidates >= 0])[top_indices]
            has_open = is_open.any(axis=1)
            results[active[~has_open]] = nodes[~has_open]
            active = active[has_open]
            nodes = nodes[has_open]
            scores = scores[has_open]
            is_open = is_open[has_open]
        return results

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with the corresponding row of ``nodes``."""
        products = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, products, -np.inf)

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(new_nodes), np.int64)
        for level, layer in reversed(list(enumerate(self._layers))):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            beam_results = self._search_layer(
                layer,
                self._vectors[layer_nodes],
                entry_points[: len(layer_nodes)],
                beam,
            )
            greedy_results = self._search_layer(
                layer,
                self._vectors[new_nodes[len(layer_nodes) :]],
                entry_points[len(layer_nodes) :],
                1,
            )
            entry_points = np.concatenate([beam_results[:, 0], greedy_results[:, 0]])
            if len(layer_nodes):
                # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
                products = self._vectors[layer_nodes] @ self._vectors[layer_nodes].T
                peers = layer_nodes[np.argsort(-products, axis=1)[:, : self.degree]]
                candidates = np.hstack(
                    [beam_results, np.where(peers < layer_nodes[:, None], peers, -1)]
                )
                layer[layer_nodes, : self.degree] = self._select(
                    layer_nodes, candidates, self.degree
                )
                self._link_back(layer if level else layer[:, :-1], layer_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links to the new nodes from their neighbours, pruning any neighbour list that overflows."""
        sources, slots = np.nonzero(layer[new_nodes] >= 0)
        targets = layer[new_nodes[sources], slots]
        order = np.argsort(targets, kind="stable")
        sources = new_nodes[sources[order]]
        targets = targets[order]
        is_run_start = run_starts(targets)
        ranks = (
            np.arange(len(targets))
            - np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        )
        # Add links in small batches so that a hub node does not widen the candidate rows of all other nodes.
        batch_size = max(1, self.degree // 2)
        for batch_index in np.unique(ranks // batch_size):
            in_batch = ranks // batch_size == batch_index
            nodes, rows = np.unique(targets[in_batch], return_inverse=True)
            new_links = np.full((len(nodes), batch_size), -1)
            new_links[rows, ranks[in_batch] % batch_size] = sources[in_batch]
            candidates = -np.sort(-np.hstack([layer[nodes], new_links]))
            overflows = candidates[:, layer.shape[1]] >= 0
            layer[nodes] = candidates[:, : layer.shape[1]]
            layer[nodes[overflows]] = self._select(
                nodes[overflows], candidates[overflows], layer.shape[1]
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic: a candidate that is closer to a selected neighbour
        than to the node itself is used only to fill remaining slots."""
        scores = self._scores(self._vectors[nodes], candidates)
        by_score = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1)
        candidates = candidates[by_score]
        scores = scores[by_score]
        vectors = self._vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :max_links],
            axis=1,
        )


def _scale_queries(queries: np.ndarray) -> np.ndarray:
    """Max-abs scale each query and cast to float32. Per-query scaling preserves the ranking of its inner products."""
    scales = np.abs(queries).max(axis=1, keepdims=True)
    return (queries / np.where(scales > 0, scales, 1)).astype(np.float32)
