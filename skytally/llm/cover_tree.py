"""Exact top-k maximum inner product search between two blocks of integer vectors.

This is a dual-tree search with a cover tree for each block. For nodes with centres q and r and
covering radii a and b, ``q.r + a|r| + b|q| + ab`` is an upper bound on the score of any pair of
their points (Curtin and Ram, 2014). A pair of nodes is pruned if that bound is below the lowest
k-th score in the query node. In a query leaf, the same test is applied per query, with a = 0.
"""

from dataclasses import dataclass, field

import numpy as np

# Covering radii shrink by this factor per level, as in Beygelzimer, Kakade and Langford (2006).
_BASE = 1.3
_MAX_CHILDREN = 16
# Relative tolerance added to the bounds, much larger than their floating-point rounding error.
_EPSILON = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass
class Node:
    """A cover tree node. All ``members`` lie within ``radius`` of the first, its centre."""

    members: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


def _split_node(points: np.ndarray, node: Node) -> list[Node]:
    """Split a node into children whose centres are farther apart than their covering scale.

    Centres are chosen by farthest-first traversal, starting from the parent's centre. In high
    dimensions nearly every point would become its own child, so the scale shrinks only as far as
    ``_MAX_CHILDREN`` children can cover.
    """
    node_points = points[node.members]
    min_distances, assignments = _distances(node_points, node_points[0]), np.zeros(
        len(node_points), int
    )
    for child_idx in range(1, _MAX_CHILDREN):
        if min_distances.max() <= node.radius / _BASE:
            break
        distances = _distances(node_points, node_points[min_distances.argmax()])
        assignments[distances < min_distances] = child_idx
        min_distances = np.minimum(min_distances, distances)
    clusters = np.split(
        np.lexsort((min_distances, assignments)),
        np.cumsum(np.bincount(assignments))[:-1],
    )
    return [
        Node(node.members[cluster], min_distances[cluster[-1]]) for cluster in clusters
    ]


def build_cover_tree(points: np.ndarray, leaf_size: int) -> Node:
    """Build a cover tree whose leaves hold at most ``leaf_size`` points, or only identical ones."""
    root = Node(np.arange(len(points)), _distances(points, points[0]).max())
    stack = [root]
    while stack:
        node = stack.pop()
        if len(node.members) > leaf_size and node.radius > 0:
            node.children = _split_node(points, node)
            stack += node.children
    return root


class VectorBlock:
    """A block of vectors and their ids, indexed by a cover tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 256):
        self.ids = ids
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.points, axis=1)
        self.root = build_cover_tree(self.points, leaf_size)


class DualTreeSearch:
    """Compute the top-``k`` ``scores`` and ``ids`` per query. ``found`` marks the valid entries.

    Ties go to the smaller id, and a query never matches a reference vector with the same id.
    """

    def __init__(self, queries: VectorBlock, references: VectorBlock, k: int):
        self._queries = queries
        self._rows = references
        self._k = k
        self.scores = np.full((len(queries.ids), k), _LOWEST)
        self.ids = np.full((len(queries.ids), k), _HIGHEST)
        self._is_also_query = np.isin(references.ids, queries.ids)
        self.pairs_scored = 0
        stack = [(queries.root, [references.root])]
        while stack:
            stack += self._visit(*stack.pop())

    @property
    def found(self) -> np.ndarray:
        return self.scores > _LOWEST

    def _visit(
        self, query_node: Node, ref_nodes: list[Node]
    ) -> list[tuple[Node, list[Node]]]:
        """Prune ``ref_nodes`` for a query node. Return the next visits, highest bound last."""
        bounds = self._bounds(query_node.members[:1], query_node.radius, ref_nodes)[0]
        threshold = float(self.scores[query_node.members, -1].min())
        ref_nodes = [ref_nodes[i] for i in np.argsort(bounds) if bounds[i] >= threshold]
        internal_nodes = [node for node in ref_nodes if node.children]
        if (
            ref_nodes
            and query_node.children
            and all(node.radius <= query_node.radius for node in internal_nodes)
        ):
            return [(child, ref_nodes) for child in query_node.children]
        if leaves := [node for node in ref_nodes if not node.children]:
            query_bounds = self._bounds(query_node.members, 0.0, leaves).max(axis=1)
            active_queries = query_node.members[
                query_bounds >= self.scores[query_node.members, -1]
            ]
            if len(active_queries):
                self._score(
                    active_queries,
                    np.concatenate([self._rivals(leaf) for leaf in leaves]),
                )
        return [(query_node, node.children) for node in internal_nodes]

    def _bounds(
        self, queries: np.ndarray, radius: float, ref_nodes: list[Node]
    ) -> np.ndarray:
        """Return score upper bounds per query and node, for points within ``radius`` of a query."""
        centres = [node.members[0] for node in ref_nodes]
        radii = np.array([node.radius for node in ref_nodes])
        query_norms = self._queries.norms[queries, None]
        ref_norms = self._rows.norms[centres]
        slack = (query_norms + radius) * (ref_norms + radii) * (
            1 + _EPSILON
        ) - query_norms * ref_norms
        centre_scores = self._queries.points[queries] @ self._rows.points[centres].T
        return np.maximum(centre_scores + slack, _LOWEST)

    def _rivals(self, leaf: Node) -> np.ndarray:
        """Return the candidate rows of a leaf.

        Identical vectors only need their k + 1 smallest ids, since one may be the query's own.
        """
        if leaf.radius > 0 or self._rows.norms[leaf.members[0]] >= _EXACT_DOUBLE_LIMIT:
            return leaf.members
        ids = self._rows.ids[leaf.members]
        return leaf.members[ids <= np.unique(ids)[: self._k + 1][-1]]

    def _products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute inner products in doubles if every partial sum is exact, else in big integers."""
        if (
            self._queries.norms[queries].max() * self._rows.norms[rows].max()
            < _EXACT_DOUBLE_LIMIT
        ):
            return (self._queries.points[queries] @ self._rows.points[rows].T).astype(
                np.int64
            )
        products = (
            self._queries.vectors[queries].astype(object) @ self._rows.vectors[rows].T
        )
        return products.clip(-_HIGHEST, _HIGHEST).astype(np.int64)

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score queries against rows and update the top k, in chunks of about a million pairs."""
        self.pairs_scored += len(queries) * len(rows)
        for chunk in np.array_split(
            rows, min(1 + len(queries) * len(rows) // 2**20, len(rows))
        ):
            products = self._products(queries, chunk)
            ids = self._rows.ids[chunk]
            shared_id_cols = np.flatnonzero(self._is_also_query[chunk])
            query_idx, col_idx = np.nonzero(
                self._queries.ids[queries, None] == ids[shared_id_cols]
            )
            products[query_idx, shared_id_cols[col_idx]] = _LOWEST
            thresholds = self.scores[queries, -1:]
            if thresholds.min() == _LOWEST and len(chunk) > self._k:
                thresholds = np.maximum(
                    thresholds, np.partition(products, -self._k, axis=1)[:, [-self._k]]
                )
            query_idx, col_idx = np.divmod(
                np.flatnonzero(products >= thresholds), len(chunk)
            )
            self._merge(queries[query_idx], products[query_idx, col_idx], ids[col_idx])

    def _merge(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate matches into each query's top-k results."""
        unique_queries = np.unique(queries)
        queries = np.concatenate([queries, unique_queries.repeat(self._k)])
        scores = np.append(scores, self.scores[unique_queries])
        ids = np.append(ids, self.ids[unique_queries])
        order = np.lexsort((ids, ~scores, queries))
        top_k = order[
            queries[order].searchsorted(unique_queries)[:, None] + np.arange(self._k)
        ]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_k],
            ids[top_k],
        )
