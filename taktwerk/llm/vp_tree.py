"""An array-backed vantage-point tree with batched nearest neighbor search.

Each node spans the rows ``[low, high)``: the vantage point first, then the nearer half of the
remaining points, then the farther half. The split distance is stored as the vantage row's radius.
Leaf rows have no radius (Yianilos, "Data structures and algorithms for nearest neighbor search in
general metric spaces", 1993).
"""

from collections.abc import Iterator

import numpy as np

# Relative tolerance, so that rounding errors in a bound never prune a tie.
_EPSILON = 1e-9


def build_vp_tree(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in tree order and the radius at each position (NaN in leaves)."""
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low <= max(2, leaf_size):
            continue
        node_points = points[order[low:high]]
        # A point far from the centroid gives a wider spread of distances than a central one.
        vantage = np.argmax(euclidean_distances(node_points, node_points.mean(axis=0)))
        distances = euclidean_distances(node_points, node_points[vantage])
        distances[vantage] = -1
        nearest_first = np.argsort(distances, kind="stable")
        order[low:high] = order[low:high][nearest_first]
        middle = _split_index(low, high)
        radii[low] = distances[nearest_first[middle - low]]
        stack += [(low + 1, middle), (middle, high)]
    return order, radii


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Euclidean distances directly from the coordinate differences."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2


class TreeSearch:
    """Batched k-nearest-neighbor search over one tree, with ties broken by the smaller id.

    By the triangle inequality, a query's distance to a split boundary is a lower bound for every
    point on the other side. That subtree is pruned if the bound, times ``relaxation``, exceeds the
    current k-th best distance.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self._ids = ids
        self._points = points
        self._radii = radii
        self._k, self._relaxation = k, relaxation
        self.n_compared = 0

    def nearest(
        self, queries: np.ndarray, query_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, neighbor ids and distances. ``query_ids`` excludes self-matches."""
        top_k = _Best(queries, query_ids, self._k)
        home_leaf = np.empty(len(queries), np.int64)
        # Search the leaf containing each query first, to get a tight bound for the full traversal.
        for low, high, active in self._home_leaves(queries):
            home_leaf[active] = low
            self._compare(top_k, active, low, high)

        stack = [(0, len(self._ids), np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            low, high, active, bounds = stack.pop()
            should_visit = ~(bounds * self._relaxation > top_k.scores[active, -1])
            active = active[should_visit]
            bounds = bounds[should_visit]
            if not len(active):
                continue
            if np.isnan(radius := self._radii[low]):
                self._compare(top_k, active[home_leaf[active] != low], low, high)
                continue
            self._compare(top_k, active, low, low + 1)
            distances = euclidean_distances(queries[active], self._points[low])
            margin = distances - radius
            tolerance = _EPSILON * (distances + radius)
            middle = _split_index(low, high)
            stack.append(
                (middle, high, active, np.maximum(bounds, -margin - tolerance))
            )
            stack.append(
                (low + 1, middle, active, np.maximum(bounds, margin - tolerance))
            )

        query_indices, ranks = np.nonzero(np.isfinite(top_k.scores))
        return (
            query_indices,
            top_k.ids[query_indices, ranks],
            top_k.scores[query_indices, ranks],
        )

    def _home_leaves(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        stack = [(0, len(self._ids), np.arange(len(queries)))]
        while stack:
            low, high, active = stack.pop()
            if not len(active):
                continue
            if np.isnan(self._radii[low]):
                yield low, high, active
                continue
            inside = (
                euclidean_distances(queries[active], self._points[low])
                <= self._radii[low]
            )
            middle = _split_index(low, high)
            stack += [
                (low + 1, middle, active[inside]),
                (middle, high, active[~inside]),
            ]

    def _compare(self, top_k: "_Best", active: np.ndarray, low: int, high: int) -> None:
        self.n_compared += len(active) * (high - low)
        top_k.offer(active, self._ids[low:high], self._points[low:high])


class _Best:
    """The running top-k neighbors of each query, sorted by ascending distance."""

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray | None, k: int
    ) -> None:
        self._queries, self._own_ids = queries, query_ids
        self._squares = np.square(queries).sum(axis=1)
        self.scores = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def offer(self, active: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Prefilter points with one matrix product, then update the top k by exact distance."""
        squared_norm_sums = self._squares[active, None] + np.square(points).sum(axis=1)
        lower_bounds = squared_norm_sums * (1 - _EPSILON) - 2 * (
            self._queries[active] @ points.T
        )
        is_candidate = ~(lower_bounds > np.square(self.scores[active, -1:]))
        if self._own_ids is not None:
            is_candidate &= self._own_ids[active, None] != ids
        has_candidates = is_candidate.any(axis=1)
        active = active[has_candidates]
        is_candidate = is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        distances = np.full(is_candidate.shape, np.inf)
        distances[rows, columns] = euclidean_distances(
            self._queries[active[rows]], points[columns]
        )
        all_scores = np.hstack([self.scores[active], distances])
        all_ids = np.hstack(
            [self.ids[active], np.broadcast_to(ids, is_candidate.shape)]
        )
        top_indices = np.lexsort((all_ids, all_scores))[:, : self.scores.shape[1]]
        self.scores[active] = np.take_along_axis(all_scores, top_indices, axis=1)
        self.ids[active] = np.take_along_axis(all_ids, top_indices, axis=1)
