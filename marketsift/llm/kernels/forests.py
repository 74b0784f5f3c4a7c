"""A forest of random-projection trees (Dasgupta and Freund, 2008) with best-first search.

Each tree has one random direction per level, and each node splits its rows at their median
projection. A leaf id is the tree index followed by one bit per level, so a subtree covers a
contiguous range of ids.

All trees share one priority queue. A node's cost is the sum of the query's distances to the splits
that separate it from the node, so the leaves most likely to contain a neighbour are visited first,
regardless of tree.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketsift.llm.kernels.arrays import lengths_to_offsets

_MIN_ROWS_PER_MEDIAN = 16


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _random_directions(depth: int, dimension: int, seed: int) -> np.ndarray:
    """Generate random unit vectors, orthogonal within each block of ``dimension`` vectors."""
    directions = np.random.default_rng(seed).normal(size=(depth, dimension))
    for start in range(0, depth, dimension):
        block = directions[start : start + dimension]
        block[:] = np.linalg.qr(block.T).Q.T
    return directions


def _medians(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the median of each group. Empty groups fall back to values of adjacent groups."""
    sorted_values = values[np.lexsort((values, groups))]
    offsets = lengths_to_offsets(np.bincount(groups, minlength=n_groups))
    mid_indices = (offsets[:-1] + offsets[1:] - [[1], [0]]) // 2
    return sorted_values.take(mid_indices, mode="clip").mean(axis=0)


@dataclass(frozen=True)
class RandomProjectionForest:
    """Projection ``directions`` by (tree, level) and split ``medians`` by (tree, level, node).

    Beyond ``n_fitted`` levels there are too few samples per node, so deeper nodes use the samples
    of their ancestor at that level. Model size therefore scales with depth, not leaf count.
    """

    directions: np.ndarray
    medians: np.ndarray
    n_fitted: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, depth: int) -> Self:
        """Fit independent trees, using the sample's medians as split thresholds."""
        n_fitted = max(len(sample) // _MIN_ROWS_PER_MEDIAN, 1).bit_length() - 1
        directions = np.stack(
            [_random_directions(depth, sample.shape[1], n) for n in range(n_trees)]
        )
        medians = np.zeros((n_trees, depth, 2**n_fitted))
        for tree in range(n_trees):
            nodes = np.zeros(len(sample), np.int64)
            for level, projections in enumerate(directions[tree] @ sample.T):
                medians[tree, level] = _medians(projections, nodes, 2**n_fitted)
                if level < n_fitted:
                    nodes = 2 * nodes + (projections > medians[tree, level, nodes])
        return cls(directions, medians, n_fitted)

    @property
    def depth(self) -> int:
        """The number of splits on the path from the root to a leaf."""
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree."""
        trees = np.arange(len(self.directions))
        nodes = np.zeros((len(vectors), len(trees)), np.int64)
        for level in range(self.depth):
            thresholds = self.medians[
                trees, level, nodes >> max(level - self.n_fitted, 0)
            ]
            nodes = 2 * nodes + (vectors @ self.directions[:, level].T > thresholds)
        return trees << self.depth | nodes

    def best_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in order of increasing cost for the query."""
        projections = (self.directions @ query).tolist()
        depth = self.depth
        queue = [(0.0, tree, 0, 0) for tree in range(len(projections))]
        while queue:
            cost, tree, start_level, node = heapq.heappop(queue)
            for level in range(start_level, depth):
                threshold = self.medians.item(
                    tree, level, node >> max(level - self.n_fitted, 0)
                )
                margin = projections[tree][level] - threshold
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, level + 1, node ^ 1))
            yield tree << depth | node

    def leaves_needed(
        self, ground_truth: list[tuple[np.ndarray, np.ndarray]], recall: float
    ) -> int:
        """Return how many leaves to probe per query to reach ``recall`` over the ground truth."""
        leaf_iters = []
        neighbours_by_leaf = {}
        n_neighbours = 0
        for query_index, (query, neighbours) in enumerate(ground_truth):
            leaf_iters.append(self.best_leaves(query))
            for n_neighbours, leaves in enumerate(
                self.leaves(neighbours).tolist(), n_neighbours + 1
            ):
                for leaf in leaves:
                    neighbours_by_leaf.setdefault((query_index, leaf), []).append(
                        n_neighbours
                    )
        found, n_leaves = set(), 0
        while len(found) < recall * n_neighbours:
            found.update(
                *(
                    neighbours_by_leaf.get(key, ())
                    for key in enumerate(map(next, leaf_iters))
                )
            )
            n_leaves += 1
        return n_leaves


def rerank(
    table: pa.Table, queries: pa.Table, candidates: Iterable[np.ndarray], k: int
) -> pa.Table:
    """Return each query's ``k`` nearest candidates by exact distance, excluding its own id."""
    ids = table["vec_id"].to_numpy()
    vectors = as_matrix(table["embedding"])

    def find_top_k(
        query_id: int, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        rows = rows[ids[rows] != query_id]
        diffs = vectors.take(rows, axis=0)
        diffs -= query
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        cutoff = np.partition(distances, k)[k] if len(rows) > k else math.inf
        shortlist = np.flatnonzero(distances <= cutoff)
        top_k = shortlist[np.lexsort((ids[rows[shortlist]], distances[shortlist]))[:k]]
        return np.full(len(top_k), query_id), rows[top_k], distances[top_k]

    hits = map(
        find_top_k,
        queries["vec_id"].to_numpy(),
        as_matrix(queries["embedding"]),
        candidates,
    )
    query_ids, rows, distances = map(np.concatenate, zip(*hits, strict=True))
    neighbours = {name: table[name].take(rows) for name in ("vec_id", "embedding")}
    return pa.table({"query_id": query_ids} | neighbours | {"score": distances})
