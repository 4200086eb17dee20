"""Cover trees and dual-tree maximum inner product search over a block of queries and a block of data.

The search follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). Node pairs are
processed in batches so that the work is vectorized in NumPy.
"""

from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import (
    changes,
    parent_indices,
    positions_in_runs,
    concat_ranges,
)

# The covering radius shrinks by this factor at each level.
BASE = 1.3

_PAIRS_PER_BATCH = 1 << 14
# Relative tolerance added to the floating-point bounds, so that rounding never prunes a valid result.
_TOLERANCE = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """Cover tree stored in breadth-first order. Each node has a ``centre`` point and a ``radius`` covering its points.

    A node's first child has the same centre. The children's centres are more than ``radius / BASE``
    apart, and every point is within that distance of its child's centre. A leaf holds one point.
    The points of a node are ``order[begin:end]``.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points = ids, points
        self._coordinates = points.astype(np.float64)
        self.norms = np.linalg.norm(self._coordinates, axis=1)
        self.order = np.arange(len(points))
        nodes, node_metadata = [(0, 0, len(points))], []
        for centre, begin, end in nodes:
            radius, children = (
                self._divide(centre, begin, end) if end - begin > 1 else (0.0, [])
            )
            node_metadata.append((radius, len(nodes), len(children)))
            nodes.extend(children)
        self.centre, self.begin, self.end = map(np.array, zip(*nodes))
        self.radius, self.first_child, self.children = map(
            np.array, zip(*node_metadata)
        )

    def _divide(
        self, centre: int, begin: int, end: int
    ) -> tuple[float, list[tuple[int, int, int]]]:
        """Split a node by farthest-first traversal until all points are covered at the next level's radius."""
        members = self.order[begin:end].copy()
        coordinates = self._coordinates[members]
        distances = _distances(coordinates, self._coordinates[centre])
        radius = distances.max()
        centres = [centre]
        assignments = np.zeros(len(members), np.int64)
        if radius == 0:
            duplicates = np.flatnonzero(members != centre)
            centres, assignments[duplicates] = [
                centre,
                *members[duplicates],
            ], np.arange(1, len(members))
        while distances[farthest := distances.argmax()] > radius / BASE:
            new_distances = _distances(coordinates, coordinates[farthest])
            assignments[new_distances < distances] = len(centres)
            distances = np.minimum(distances, new_distances)
            centres.append(members[farthest])
        self.order[begin:end] = members[np.argsort(assignments, kind="stable")]
        ends = (begin + np.cumsum(np.bincount(assignments))).tolist()
        return radius, list(zip(centres, [begin, *ends], ends))


class _Pairs(NamedTuple):
    """Pairs of a query node and a data node, with an upper bound on all scores between their points."""

    query: np.ndarray
    data: np.ndarray
    bound: np.ndarray

    def at(self, indices: np.ndarray | slice) -> "_Pairs":
        return _Pairs(*(column[indices] for column in self))


class DualTreeSearch:
    """Top-``k`` inner product search per query, excluding data points with the same id. Ties go to the smaller id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, data ids and scores of all results."""
        root = np.zeros(1, np.int64)
        stack = [self._visit(root, root, np.ones(1, bool))]
        while stack:
            pairs = self._promising(stack.pop())
            if not len(pairs.bound):
                continue
            split_query, fanout = self._splits(pairs)
            batch_size = int(np.searchsorted(np.cumsum(fanout), _PAIRS_PER_BATCH)) + 1
            stack.append(pairs.at(slice(batch_size, None)))
            stack.append(
                self._descend(
                    pairs.at(slice(batch_size)),
                    split_query[:batch_size],
                    fanout[:batch_size],
                )
            )
        query, rank = np.nonzero(self._scores != _NO_SCORE)
        return (
            self._queries.ids[query],
            self._ids[query, rank],
            self._scores[query, rank],
        )

    def _promising(self, pairs: _Pairs) -> _Pairs:
        """Prune pairs whose upper bound is below the minimum k-th score among the queries in their query node."""
        kth_scores = np.append(self._scores[self._queries.order, -1], 0)
        thresholds = np.minimum.reduceat(
            kth_scores,
            np.column_stack([self._queries.begin, self._queries.end]).ravel(),
        )[::2]
        return pairs.at(np.flatnonzero(pairs.bound >= thresholds[pairs.query]))

    def _splits(self, pairs: _Pairs) -> tuple[np.ndarray, np.ndarray]:
        """Choose the larger-radius node of each pair to split. Return whether it is the query node, and its fanout."""
        query_children = self._queries.children[pairs.query]
        data_children = self._data.children[pairs.data]
        split_query = (data_children == 0) | (
            self._queries.radius[pairs.query] > self._data.radius[pairs.data]
        )
        return split_query, np.where(split_query, query_children, data_children)

    def _descend(
        self, pairs: _Pairs, split_query: np.ndarray, fanout: np.ndarray
    ) -> _Pairs:
        parent = parent_indices(fanout)
        child = concat_ranges(0, fanout)
        query = pairs.query[parent]
        data = pairs.data[parent]
        split_query = split_query[parent]
        return self._visit(
            np.where(split_query, self._queries.first_child[query] + child, query),
            np.where(split_query, data, self._data.first_child[data] + child),
            child > 0,
        )

    def _visit(
        self, query: np.ndarray, data: np.ndarray, has_new_centre: np.ndarray
    ) -> _Pairs:
        """Score the centres of node pairs. Return the pairs that can be split further, highest score first."""
        query_centres = self._queries.centre[query]
        data_centres = self._data.centre[data]
        scores = np.einsum(
            "ij,ij->i",
            self._queries.points.take(query_centres, 0),
            self._data.points.take(data_centres, 0),
        )
        self.scored_pairs += len(scores)
        ids_differ = self._queries.ids[query_centres] != self._data.ids[data_centres]
        candidates = np.flatnonzero(
            has_new_centre & ids_differ & (scores >= self._scores[query_centres, -1])
        )
        self._keep_best(
            query_centres[candidates],
            self._data.ids[data_centres[candidates]],
            scores[candidates],
        )

        splittable = np.flatnonzero(
            self._queries.children[query] + self._data.children[data]
        )
        query, data = query[splittable], data[splittable]
        query_norm = self._queries.norms[query_centres[splittable]]
        data_norm = self._data.norms[data_centres[splittable]]
        max_norm_product = (query_norm + self._queries.radius[query]) * (
            data_norm + self._data.radius[data]
        )
        pairs = _Pairs(
            query,
            data,
            scores[splittable]
            + max_norm_product * (1 + _TOLERANCE)
            - query_norm * data_norm,
        )
        return pairs.at(np.argsort(-scores[splittable]))

    def _keep_best(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [np.repeat(unique_queries, self._k), query_indices]
        )
        ids = np.concatenate([self._ids[unique_queries].ravel(), ids])
        scores = np.concatenate([self._scores[unique_queries].ravel(), scores])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            positions_in_runs(changes(query_indices[order])) < self._k
        ].reshape(-1, self._k)
        self._ids[unique_queries], self._scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
