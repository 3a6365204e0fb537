"""Random-projection forest for approximate nearest-neighbour search within one index segment.

Each node picks two of its vectors at random and splits at the median projection onto the line
between them. A search keeps the unvisited branches of all trees in one priority queue, so it always
visits the leaf closest to the query next, regardless of which tree contains it.
"""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from eventquay.llm.support.arrays import lengths_to_bounds, concat_ranges

LEAF_SIZE = 48
# Number of vectors sampled from the segment as queries to tune the search effort.
TUNING_QUERIES = 64


@dataclass(frozen=True)
class Forest:
    """Complete binary trees over distinct `vectors`, in which node n has children 2n and 2n + 1.

    `ids[id_bounds[v]:id_bounds[v + 1]]` holds the ids that share vector v, in ascending order. Each
    row of `orders` lists vector indices in leaf order. A search visits at least `effort` leaves.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray
    normals: np.ndarray
    offsets: np.ndarray
    orders: np.ndarray
    effort: int

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, k: int, recall: float
    ) -> "Forest":
        """Build a forest tuned for the target `recall` at `k`. `ids` must be in ascending order."""
        vector_bytes = (
            np.ascontiguousarray(vectors + 0.0).view(f"V{vectors[0].nbytes}").ravel()
        )
        _, unique_indices, inverse = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        vectors, rng = vectors[unique_indices], np.random.default_rng(0)
        tree_arrays = zip(*(_build_tree(vectors, rng) for _ in range(trees)))
        ids = ids[np.argsort(inverse, kind="stable")]
        id_bounds = lengths_to_bounds(np.bincount(inverse))
        forest = cls(vectors, ids, id_bounds, *map(np.stack, tree_arrays), effort=1)
        query_indices = rng.permutation(len(vectors))[:TUNING_QUERIES]
        efforts = [
            effort for index in query_indices for effort in forest._efforts(index, k)
        ]
        return replace(
            forest, effort=int(np.quantile(efforts or [1], recall, method="higher"))
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Forest":
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(**arrays | {"effort": int(arrays["effort"])})

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact distances of the `k` nearest candidates, lowest id first on ties."""
        is_candidate = np.zeros(len(self.vectors), dtype=bool)
        for n_visited, leaf in enumerate(self.leaves(query), start=1):
            is_candidate[leaf] = True
            if n_visited >= self.effort and np.count_nonzero(is_candidate) >= k:
                break
        candidates = np.flatnonzero(is_candidate)
        distances = _euclidean_distances(self.vectors[candidates], query)
        in_top_k = (
            distances <= np.partition(distances, min(k, len(distances)) - 1)[:k].max()
        )
        starts = self.id_bounds[candidates[in_top_k]]
        id_counts = np.minimum(self.id_bounds[candidates[in_top_k] + 1] - starts, k)
        ids = self.ids[concat_ranges(starts, id_counts)]
        distances = np.repeat(distances[in_top_k], id_counts)
        top_k = np.lexsort([ids, distances])[:k]
        return ids[top_k], distances[top_k]

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all leaves, ordered by the query's total squared distance to the planes crossed."""
        trees, first_leaf = self.offsets.shape
        size = len(self.vectors)
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(
                    self.normals[tree, node].dot(query) - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - first_leaf
            yield self.orders[
                tree, size * leaf // first_leaf : size * (leaf + 1) // first_leaf
            ]

    def _efforts(self, query_index: int, k: int) -> Iterator[int]:
        """Yield the number of leaves visited to find each of a vector's `k` true neighbours."""
        query = self.vectors[query_index]
        remaining = set(
            islice(
                np.argsort(_euclidean_distances(self.vectors, query)).tolist(), 1, k + 1
            )
        )
        for n_visited, leaf in enumerate(self.leaves(query), start=1):
            found = remaining.intersection(leaf.tolist())
            yield from [n_visited] * len(found)
            remaining -= found
            if not remaining:
                return


def _build_tree(
    vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a tree and return its hyperplane normals, offsets and vector indices in leaf order."""
    size = len(vectors)
    depth = max(math.ceil(math.log2(size / LEAF_SIZE)), 0)
    normals = np.zeros((1 << depth, vectors.shape[1]))
    offsets = np.zeros(1 << depth)
    order = np.arange(size, dtype=np.int32)
    for n_nodes in (1 << level for level in range(depth)):
        bounds = size * np.arange(n_nodes + 1) // n_nodes
        starts, sizes = bounds[:-1], np.diff(bounds)
        pivot_a = rng.integers(sizes)
        pivot_b = (pivot_a + rng.integers(1, sizes)) % sizes
        directions = vectors[order[starts + pivot_a]] - vectors[order[starts + pivot_b]]
        directions /= np.abs(directions).max(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)

        node_indices = np.repeat(np.arange(n_nodes), sizes)
        projections = np.einsum("ij,ij->i", vectors[order], directions[node_indices])
        sort_indices = np.lexsort([projections, node_indices])
        order = order[sort_indices]
        projections = projections[sort_indices]
        midpoints = size * np.arange(1, 2 * n_nodes, 2) // (2 * n_nodes)
        normals[n_nodes : 2 * n_nodes] = directions
        offsets[n_nodes : 2 * n_nodes] = (
            projections[midpoints - 1] + projections[midpoints]
        ) / 2
    return normals, offsets, order


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))
