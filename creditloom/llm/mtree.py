"""An M-tree index over one shard of vectors, with best-first maximum inner product search.

The inner product is not a metric, so the shard's vectors are augmented with an extra coordinate
that places them on a sphere. There, a higher inner product with a query corresponds to a smaller
Euclidean distance from it.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Distances have rounding error, so prune only when a bound is exceeded by this relative tolerance.
_ROUNDING_TOLERANCE = 1e-6
_EXACT_DOUBLE_LIMIT = 2.0**52


class Page(NamedTuple):
    """An M-tree node. Each entry is a vector: a row of the shard, or the centre of a child page.

    ``targets`` holds each entry's row id or child page index, ``radii`` its covering radius, and
    ``parent_distances`` its distance to this page's centre.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Neighbours(NamedTuple):
    """Search results as parallel arrays, plus the number of inner products computed."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    products: int


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, capacity: int
) -> tuple[list[Page], float]:
    """Return pages of at most ``capacity`` entries, root first, and the maximum squared norm."""
    squared_norms = _squared_norms(vectors)
    max_squared_norm = float(squared_norms.max())
    augmented = np.column_stack([vectors, np.sqrt(max_squared_norm - squared_norms)])
    pages = []
    nodes = [(np.arange(len(ids)), np.zeros(len(ids)))]
    for members, distances in nodes:
        if len(members) <= capacity:
            radii = np.zeros(len(members))
            pages.append(Page(True, ids[members], vectors[members], radii, distances))
            continue
        points = augmented[members]
        centres, groups = _partition_points(
            points, min(capacity, -(-2 * len(members) // capacity))
        )
        group_distances = [
            np.sqrt(_squared_norms(points[g] - points[c]))
            for c, g in zip(centres, groups)
        ]
        children = len(nodes) + np.arange(len(groups))
        radii = np.array([dists.max() for dists in group_distances])
        pages.append(
            Page(False, children, vectors[members[centres]], radii, distances[centres])
        )
        nodes.extend(
            (members[group], dists) for group, dists in zip(groups, group_distances)
        )
    return pages, max_squared_norm


def search(
    pages: Sequence[Page],
    max_squared_norm: float,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Neighbours:
    """Return each query's top ``k`` rows, excluding its own id and breaking ties by smaller id.

    The queries traverse the tree as one batch. The priority queue yields the page with the smallest
    lower bound on distance, along with the queries for which that page has not been pruned.
    """
    squared_norm_sums = _squared_norms(queries) + max_squared_norm
    tolerance = _ROUNDING_TOLERANCE * np.sqrt(squared_norm_sums)
    # Multiplying in float64 is much faster, and is exact for integers below this limit.
    query_matrix = (
        queries.astype(np.float64)
        if squared_norm_sums.max() < _EXACT_DOUBLE_LIMIT
        else queries
    )
    top_k = _TopKBuffer(len(queries), k, queries.dtype)
    search_radii = np.full(len(queries), np.inf)
    queue = [(0.0, 0, np.inf, np.arange(len(queries)), np.zeros(len(queries)))]
    num_products = 0
    while queue:
        _, page_index, radius, active, centre_distances = heapq.heappop(queue)
        page = pages[page_index]
        in_range = centre_distances - radius <= search_radii[active]
        active = active[in_range]
        centre_distances = centre_distances[in_range]
        triangle_bounds = (
            np.abs(centre_distances[:, None] - page.parent_distances) - page.radii
        )
        is_candidate = triangle_bounds <= search_radii[active, None]
        active = active[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        scores = (
            query_matrix[active] @ page.vectors[entries].astype(query_matrix.dtype).T
        )
        num_products += scores.size
        if page.is_leaf:
            ids = page.targets[entries]
            updated = top_k.offer(active, ids, scores, ids != query_ids[active, None])
            search_radii[updated] = (
                _scores_to_distances(
                    squared_norm_sums[updated], top_k.scores[updated, -1]
                )
                + tolerance[updated]
            )
            continue
        for entry, distances in zip(
            entries, _scores_to_distances(squared_norm_sums[active], scores.T)
        ):
            lower_bounds = distances - page.radii[entry]
            should_visit = lower_bounds <= search_radii[active]
            if should_visit.any():
                child = (
                    page.targets[entry],
                    page.radii[entry],
                    active[should_visit],
                    distances[should_visit],
                )
                heapq.heappush(queue, (lower_bounds[should_visit].min(), *child))
    is_filled = ~top_k.is_free
    return Neighbours(
        np.nonzero(is_filled)[0],
        top_k.ids[is_filled],
        top_k.scores[is_filled],
        num_products,
    )


class _TopKBuffer:
    """Each query's top ``k`` results in rank order, followed by any empty slots."""

    def __init__(self, num_queries: int, k: int, score_dtype: np.dtype) -> None:
        self.scores = np.zeros((num_queries, k), score_dtype)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.is_free = np.ones((num_queries, k), bool)

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> np.ndarray:
        """Merge a block of scores and return the updated queries that now hold ``k`` results."""
        scores = scores.astype(self.scores.dtype)
        last_score = self.scores[query_indices, -1:]
        last_id = self.ids[query_indices, -1:]
        outranks_last = (scores > last_score) | (
            (scores == last_score) & (ids < last_id)
        )
        is_accepted = is_eligible & (outranks_last | self.is_free[query_indices, -1:])
        changed = is_accepted.any(axis=1)
        query_indices = query_indices[changed]
        is_accepted = is_accepted[changed]
        all_scores = np.hstack(
            [self.scores[query_indices], scores[changed] * is_accepted]
        )
        all_ids = np.hstack([self.ids[query_indices], ids * is_accepted])
        all_free = np.hstack([self.is_free[query_indices], ~is_accepted])
        order = np.lexsort((all_ids, -all_scores, all_free))[:, : self.ids.shape[1]]
        self.scores[query_indices] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[query_indices] = np.take_along_axis(all_ids, order, axis=1)
        self.is_free[query_indices] = np.take_along_axis(all_free, order, axis=1)
        return query_indices[~self.is_free[query_indices, -1]]


def _partition_points(
    points: np.ndarray, num_centres: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group points by their nearest random centre, or split evenly if one group exceeds 90%."""
    centres = np.random.default_rng(len(points)).choice(
        len(points), num_centres, replace=False
    )
    nearest = np.argmax(points @ points[centres].T, axis=1)
    used_centres, group_sizes = np.unique(nearest, return_counts=True)
    if group_sizes.max() <= 0.9 * len(points):
        return centres[used_centres], [
            np.flatnonzero(nearest == centre) for centre in used_centres
        ]
    groups = np.array_split(np.argsort(points @ points[centres[0]]), num_centres)
    return np.array([group[0] for group in groups]), groups


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _scores_to_distances(
    squared_norm_sums: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(squared_norm_sums - 2.0 * scores, 0.0))
