"""Block-max pruning over the vectors held by a single task (Mallia, Suel and Tonellotto, 2024).

Each block of consecutive rows stores a forward index and per-term maxima, where a term is a signed
dimension. A query visits blocks in descending order of upper bound and stops once the bound falls below
its k-th best score. Queries are batched, so each step scores a block once for all queries that need it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starfit.llm.best_lists import TopKAccumulator

# Query batches are sized to hold about this many (query, block) upper bounds.
MAX_BATCH_BOUNDS = 2**19

# Each step multiplies the total number of blocks a query has visited by this factor.
STEP_GROWTH = 4


def compute_block_maxima(vectors: np.ndarray, block_rows: int) -> np.ndarray:
    """Return each block's maximum per dimension, followed by its maximum per negated dimension."""
    block_starts = np.arange(0, len(vectors), block_rows)
    return np.hstack(
        [
            np.maximum.reduceat(vectors, block_starts),
            -np.minimum.reduceat(vectors, block_starts),
        ]
    )


def compute_block_upper_bounds(queries: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    """Return an upper bound on the row scores for each (query, block) pair."""
    return np.maximum(np.hstack([queries, -queries]), 0) @ maxima.T


def select_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Return the fastest dtype that computes dot products of these integer vectors without rounding or overflow."""
    magnitudes = (
        np.maximum(matrix.max(axis=0), -matrix.min(axis=0)).astype(float) + 1
        for matrix in (vectors, queries)
    )
    score_bound = np.dot(*magnitudes)
    return (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )


class BlockMaxIndex:
    """Block-max index over integer vectors. Their dtype must be exact for the queries; see :func:`select_exact_dtype`."""

    def __init__(self, vectors: np.ndarray, block_rows: int):
        self._block_rows = block_rows
        self.n_blocks_scored = 0
        self._forward = [
            vectors[start : start + block_rows].T
            for start in range(0, len(vectors), block_rows)
        ]
        self._maxima = compute_block_maxima(vectors, block_rows)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: pa.Array | pa.ChunkedArray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row indices and scores of each query's top ``k``, sorted with ties broken by lowest row.

        A non-null entry in ``min_scores`` restricts that query's results to scores at or above it.
        """
        min_scores = (
            pa.nulls(len(queries), pa.int64()) if min_scores is None else min_scores
        )
        results = []
        batch_size = max(1, MAX_BATCH_BOUNDS // len(self._forward))
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            query_ids, *rows_and_scores = self._search(
                queries[batch].astype(self._maxima.dtype), k, min_scores[batch]
            )
            results.append((query_ids + start, *rows_and_scores))
        return tuple(map(np.concatenate, zip(*results)))

    def _search(
        self, queries: np.ndarray, k: int, min_scores: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        int_dtype = object if queries.dtype == object else np.int64
        lower_bounds = -compute_block_upper_bounds(
            -queries, self._maxima.max(axis=0)
        ).astype(int_dtype)
        top_k = TopKAccumulator(
            np.where(
                np.asarray(min_scores.is_null()),
                lower_bounds,
                min_scores.fill_null(0).to_numpy(),
            ),
            k,
        )
        upper_bounds = compute_block_upper_bounds(queries, self._maxima)
        order = np.argsort(-upper_bounds, axis=1)
        active = np.arange(len(queries))
        n_visited = 0
        while len(active) and n_visited < len(self._forward):
            blocks = order[active, n_visited : n_visited * STEP_GROWTH or 1]
            thresholds = top_k.floors.astype(queries.dtype)
            should_score = (
                upper_bounds[active[:, None], blocks] >= thresholds[active, None]
            )
            visit_mask = np.zeros(upper_bounds.shape[::-1], bool)
            visit_mask[blocks, active[:, None]] = should_score
            for block in np.flatnonzero(visit_mask.any(axis=1)):
                query_ids = np.flatnonzero(visit_mask[block])
                scores = queries.take(query_ids, axis=0) @ self._forward[block]
                cutoffs = thresholds[query_ids, None]
                if n_visited == 0 and scores.shape[1] > k:
                    cutoffs = np.maximum(cutoffs, np.sort(scores, axis=1)[:, -k, None])
                hits = np.flatnonzero(scores >= cutoffs)
                hit_queries, hit_rows = np.divmod(hits, scores.shape[1])
                top_k.offer(
                    query_ids[hit_queries],
                    block * self._block_rows + hit_rows,
                    scores.take(hits),
                )
            top_k.settle()
            self.n_blocks_scored += should_score.sum()
            active = active[should_score[:, -1]]
            n_visited = n_visited + blocks.shape[1]
        return top_k.settle()
