"""Exact maximum inner product search between two blocks of integer vectors, using cover trees.

For a query node with centre q and radius a, and a data node with centre x and radius b, no score
between them exceeds ``q.x + a|x| + b|q| + ab`` (Curtin and Ram, "Dual-tree Fast Exact Max-Kernel
Search", 2014). A node pair is pruned when this upper bound is below the lowest k-th best score of
those queries.
"""

import math

import numpy as np

from forecourt.llm.arrays import concat_ranges

# Ratio between the covering radii of consecutive levels. In high dimensions distances are nearly
# equal, so the textbook ratio of 2 would make every point a child of the root.
BASE = 1.2
LEAF_SIZE = 64
# Number of data points scored in one matrix product before the bounds are tightened.
SCORING_BATCH_SIZE = 2048

_INT64_MIN = np.iinfo(np.int64).min
_INT64_MAX = np.iinfo(np.int64).max


class CoverTree:
    """Array-backed cover tree in which node ``n`` holds ``order[start[n]:start[n] + size[n]]``.

    A node's points lie within ``radius[n]`` of its centre. Its children form an epsilon-net at the
    next power of ``BASE`` below that radius: their centres are more than epsilon apart and cover
    all its points. The first child inherits the parent's centre.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_SIZE):
        self.points = points.astype(np.float64)
        self.norms = np.linalg.norm(self.points, axis=1)
        self.order = np.arange(len(points))
        distances = np.linalg.norm(self.points - self.points[0], axis=1)
        nodes = [(0, 0, len(points))]
        radii = []
        children = []
        for centre, start, size in nodes:
            members = self.order[start : start + size]
            radii.append(distances[members].max())
            first_child = len(nodes)
            if size > leaf_points and radii[-1] > 0:
                centres, labels = self._net(centre, members, distances[members])
                offsets = self.points[members] - self.points[centres[labels]]
                distances[members] = np.linalg.norm(offsets, axis=1)
                sizes = np.bincount(labels)
                members[:] = members[np.argsort(labels, kind="stable")]
                nodes.extend(zip(centres, start + np.cumsum(sizes) - sizes, sizes))
            children.append((first_child, len(nodes) - first_child))
        self.centre, self.start, self.size = np.array(nodes).T
        self.first_child, self.n_children = np.array(children).T
        self.radius = np.array(radii)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def _net(
        self, centre: int, members: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build an epsilon-net by farthest-first traversal; return centres and assignments."""
        cover_radius = BASE ** (math.ceil(math.log(distances.max(), BASE) - 1e-6) - 1)
        offsets = self.points[members] - self.points[centre]
        sq_dist = distances**2
        centres = [centre]
        labels = np.zeros(len(members), np.int64)
        min_sq_dist = sq_dist.copy()
        while min_sq_dist[farthest := min_sq_dist.argmax()] > cover_radius**2:
            new_sq_dist = (
                sq_dist - 2 * (offsets @ offsets[farthest]) + sq_dist[farthest]
            )
            new_sq_dist[farthest] = -np.inf
            labels[new_sq_dist < min_sq_dist] = len(centres)
            np.minimum(min_sq_dist, new_sq_dist, out=min_sq_dist)
            centres.append(members[farthest])
        return np.array(centres), labels


class DualTreeSearch:
    """Find the top ``k`` data rows for each query, excluding the row with the query's own id.

    Scores are exact, except that they saturate on 64-bit overflow.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.ids = ids
        self.data = data
        self.k = k
        self.query_tree = CoverTree(queries)
        self.data_tree = CoverTree(data)
        self.largest_score = self.query_tree.norms.max() * self.data_tree.norms.max()
        # Bounds are computed in floating point, so pruning needs a tolerance for rounding error.
        self.margin = 1e-9 * self.largest_score
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, data ids and scores, breaking ties by the smaller data id."""
        results = []
        stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64), -np.inf)]
        while stack:
            query_node, nodes, threshold = stack.pop()
            nodes, bounds, threshold = self._descend(query_node[0], nodes, threshold)
            if self.query_tree.n_children[query_node[0]]:
                children = self.query_tree.children(query_node)
                stack.extend((child, nodes, threshold) for child in children[:, None])
            else:
                # Only a leaf of identical queries can span more than one chunk.
                rows = self.query_tree.members(query_node)
                chunks = np.array_split(rows, math.ceil(len(rows) / LEAF_SIZE))
                results.extend(self._scan(chunk, nodes, bounds) for chunk in chunks)
        return tuple(np.concatenate(column) for column in zip(*results))

    def _descend(
        self, query_node: int, nodes: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Prune data nodes against a query node and expand those with a larger radius."""
        queries, data = self.query_tree, self.data_tree
        centre = queries.centre[query_node]
        radius = queries.radius[query_node]
        while True:
            norms = data.norms[data.centre[nodes]]
            centre_scores = data.points[data.centre[nodes]] @ queries.points[centre]
            if len(nodes) > self.k:
                # Each query scores at least this against k centres, even excluding a self-match.
                lower_bound = np.partition(centre_scores - radius * norms, -self.k - 1)[
                    -self.k - 1
                ]
                threshold = max(threshold, lower_bound)
            bounds = (
                centre_scores
                + radius * norms
                + data.radius[nodes] * (queries.norms[centre] + radius)
            )
            is_candidate = bounds + self.margin >= threshold
            nodes = nodes[is_candidate]
            bounds = bounds[is_candidate]
            too_coarse = (data.radius[nodes] > radius) | (
                queries.n_children[query_node] == 0
            )
            should_expand = too_coarse & (data.n_children[nodes] > 0)
            if not should_expand.any():
                return nodes, bounds, threshold
            nodes = np.concatenate(
                [nodes[~should_expand], data.children(nodes[should_expand])]
            )

    def _scan(
        self, rows: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score data leaves by descending upper bound, stopping once none can enter the top k."""
        leaf_order = np.argsort(-bounds)
        candidates = self.data_tree.members(leaves[leaf_order])
        upper_bounds = np.repeat(
            bounds[leaf_order], self.data_tree.size[leaves[leaf_order]]
        )
        top_scores = np.full((len(rows), self.k), _INT64_MIN)
        top_ids = np.zeros_like(top_scores)
        for start in range(0, len(candidates), SCORING_BATCH_SIZE):
            threshold = top_scores[:, -1].min()
            if (
                threshold > _INT64_MIN + 1
                and upper_bounds[start] + self.margin < threshold
            ):
                break
            columns = candidates[start : start + SCORING_BATCH_SIZE]
            scores = self._scores(rows, columns)
            self.pairs_scored += scores.size
            scores[self.query_ids[rows, None] == self.ids[columns]] = _INT64_MIN
            ids = np.broadcast_to(self.ids[columns], scores.shape)
            top_scores, top_ids = _select_top_k(
                np.hstack([top_scores, scores]), np.hstack([top_ids, ids]), self.k
            )
        valid = top_scores > _INT64_MIN
        return (
            np.repeat(self.query_ids[rows], valid.sum(axis=1)),
            top_ids[valid],
            top_scores[valid],
        )

    def _scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        float_scores = self.query_tree.points[rows] @ self.data_tree.points[columns].T
        if self.largest_score < 2.0**52:
            return float_scores.astype(np.int64)
        int_scores = np.maximum(self.queries[rows] @ self.data[columns].T, -_INT64_MAX)
        saturated = np.where(float_scores > 0, _INT64_MAX, -_INT64_MAX)
        return np.where(np.abs(float_scores) < 2.0**63, int_scores, saturated)


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` scores and ids, best first, breaking ties by the smaller id."""
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    scores = scores[row, column]
    ids = ids[row, column]
    order = np.lexsort((ids, ~scores, row))
    top_idx = order[
        np.searchsorted(row, np.arange(row[-1] + 1))[:, None] + np.arange(k)
    ]
    return scores[top_idx], ids[top_idx]
