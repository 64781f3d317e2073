"""Batched, exact maximum inner product search (MIPS) over one shard of integer vectors."""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
# Relative padding for radii, so that rounding error never pushes an upper bound below a true score.
_ROUNDING_TOLERANCE = 1e-9


class BallNode(NamedTuple):
    """Ball tree node. Internal nodes have children; leaves have ids and vectors."""

    centre: np.ndarray
    radius: float
    children: tuple[BallNode, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> BallNode:
    """Build a ball tree with at most ``leaf_size`` rows per leaf.

    Each node is split at the median along the axis between two distant points.
    """
    points = vectors.astype(np.float64)
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    radius = distances.max() + _ROUNDING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(ids) <= leaf_size:
        return BallNode(centre, radius, ids=ids, vectors=vectors)
    pivot_a = points[distances.argmax()]
    pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
    splits = np.array_split(np.lexsort((ids, points @ (pivot_a - pivot_b))), 2)
    return BallNode(
        centre,
        radius,
        tuple(build_tree(ids[split], vectors[split], leaf_size) for split in splits),
    )


def outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


class TopKBuffer:
    """Running top-k results per query, best first. Initialized with k copies of each query's threshold score and id."""

    def __init__(self, k: int, scores: np.ndarray, ids: np.ndarray):
        self.scores = np.repeat(scores[:, None], k, axis=1)
        self.ids = np.repeat(ids[:, None], k, axis=1)
        self.rows_scored = 0

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k. ``scores`` has shape ``(len(query_indices), len(ids))``."""
        self.rows_scored += scores.size
        rows, columns = np.nonzero(
            outranks(
                scores,
                ids,
                self.scores[query_indices, -1:],
                self.ids[query_indices, -1:],
            )
        )
        updated_queries = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        all_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


def search(
    root: BallNode, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKBuffer
) -> None:
    """Update ``top_k`` with every row that could beat a query's kth score, excluding self-matches.

    Uses branch and bound: scores within a node are at most ``dot(query, centre) + norm(query) * radius``. Nodes are
    visited in descending order of mean bound, and are pruned for queries whose current kth score exceeds the bound.
    """
    float_queries = queries.astype(np.float64)
    norms = np.linalg.norm(float_queries, axis=1)
    # Floating-point products are much faster, and are exact as long as every partial sum fits in 53 bits.
    fits_float64 = norms.max() * (np.linalg.norm(root.centre) + root.radius) < 2.0**52
    query_matrix = float_queries if fits_float64 else queries
    tie_breaker = count()
    heap = [
        (
            0.0,
            next(tie_breaker),
            root,
            np.arange(len(queries)),
            np.full(len(queries), np.inf),
        )
    ]
    while heap:
        _, _, node, active_indices, bounds = heapq.heappop(heap)
        active_indices = active_indices[bounds >= top_k.scores[active_indices, -1]]
        if not len(active_indices):
            continue
        active_queries = query_matrix[active_indices]
        for child in node.children:
            bounds = (
                active_queries @ child.centre + norms[active_indices] * child.radius
            )
            heapq.heappush(
                heap, (-bounds.mean(), next(tie_breaker), child, active_indices, bounds)
            )
        if not node.children:
            scores = (
                active_queries @ node.vectors.T.astype(active_queries.dtype)
            ).astype(np.int64)
            scores[query_ids[active_indices, None] == node.ids] = NO_SCORE
            top_k.offer(active_indices, scores, node.ids)
