"""Executor-side components of an inverted multi-index: two codebooks and the cell traversal order for a query.

Based on Babenko and Lempitsky (2012). A cell is a pair of centroids, one for each half of a vector. The distance from a
query to a centroid is their negated inner product, so the distance to a cell is the sum over the two halves.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from ackledger.llm.arrays import index_in_run

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized sets of centroids for the ``first`` and ``second`` halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *[
                _fit_kmeans(half, num_centroids)
                for half in np.split(sample, [sample.shape[1] // 2], axis=1)
            ]
        )

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.split(vectors, [self.first.shape[1]], axis=1)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of summed distance.

        Each half's centroids are sorted by distance. The heap holds the next pair for every first-half centroid
        reached so far.
        """
        rows, columns = (
            sorted(zip(half.tolist(), range(len(half))))
            for half in self._distances(query)
        )
        heap = [(rows[0][0] + columns[0][0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row][1] * len(columns) + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (rows[row + 1][0] + columns[0][0], row + 1, 0))

    def probe(
        self, query: np.ndarray, cell_sizes: Sequence[int], budget: int
    ) -> list[int]:
        """Return the nearest non-empty cells, stopping once they contain at least ``budget`` entries."""
        cells = []
        for cell in self.traverse(query):
            if cell_sizes[cell]:
                cells.append(cell)
                budget -= cell_sizes[cell]
                if budget <= 0:
                    break
        return cells

    def budgets_to_reach(
        self, query: np.ndarray, cell_sizes: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return the minimum budget for `probe` to reach each given non-empty cell under worst-case tie-breaking."""
        distances = np.add.outer(*self._distances(query)).ravel()
        thresholds, threshold_idx = np.unique(distances[cells], return_inverse=True)
        cumulative_sizes = np.cumsum(
            np.bincount(np.searchsorted(thresholds, distances), cell_sizes)
        ).astype(np.int64)
        return cumulative_sizes[threshold_idx] - cell_sizes[cells] + 1

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = np.split(query, [self.first.shape[1]])
        return -(self.first @ first), -(self.second @ second)


def rerank(
    approx_scores: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` as query indices, vector indices and scores, breaking ties by lowest ID.

    ``approx_scores`` is the matrix product, with ``-inf`` for non-candidate pairs. Its rounding error depends on a
    vector's position in the matrix, so all pairs near the top are rescored in a position-independent way.
    """
    kth_score = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if approx_scores.shape[1] > k
        else np.full(len(approx_scores), -np.inf)
    )
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, entry_idx = np.nonzero(
        (approx_scores >= (kth_score - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    scores = (queries[query_idx] * vectors[entry_idx]).sum(axis=1)
    order = np.lexsort((ids[entry_idx], -scores, query_idx))
    top_k = order[index_in_run(query_idx[order]) < k]
    return query_idx[top_k], entry_idx[top_k], scores[top_k]


def top_k_candidate_mask(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of entries that can be in a query's top ``k``: the ``k`` + 1 lowest IDs per unique vector."""
    group_ids = np.unique(
        np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
    )[1]
    order = np.lexsort((ids, group_ids))
    return np.sort(order[index_in_run(group_ids[order]) <= k])


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _fit_kmeans(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = vectors[np.arange(num_centroids) % len(vectors)]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.add.at(sums, assignments, vectors)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
