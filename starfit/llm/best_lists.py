"""Running top-k results for the queries processed by a single task."""

from __future__ import annotations

import numpy as np

from starfit.llm.arrays import lengths_to_offsets

# Buffered candidates are pruned to each query's top k once their count exceeds this limit.
MAX_PENDING_CANDIDATES = 2**18


class TopKAccumulator:
    """Track the top ``k`` candidates per query, ordered by score descending and then key ascending.

    ``floors`` holds each query's minimum score for new candidates. These thresholds never decrease.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self._k = floors.copy(), k
        self._held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), floors[:0])]
        self._n_waiting = 0

    def offer(
        self, query_ids: np.ndarray, keys: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add candidates to the buffer. The caller must not add the same candidate twice."""
        self._held.append((query_ids, keys, scores.astype(self.floors.dtype)))
        self._n_waiting += len(keys)
        if self._n_waiting > MAX_PENDING_CANDIDATES:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top k per query, update ``floors``, and return the sorted query ids, keys and scores."""
        if self._n_waiting:
            query_ids, keys, scores = map(np.concatenate, zip(*self._held))
            order = _argsort_candidates(query_ids, keys, scores)
            counts = np.bincount(query_ids)
            ranks = np.arange(len(order)) - np.repeat(
                lengths_to_offsets(counts)[:-1], counts
            )
            kth = order[ranks == self._k - 1]
            top_k = order[ranks < self._k]
            self.floors[query_ids[kth]] = np.maximum(
                self.floors[query_ids[kth]], scores[kth]
            )
            self._held, self._n_waiting = [
                (query_ids[top_k], keys[top_k], scores[top_k])
            ], 0
        return self._held[0]


def _argsort_candidates(
    query_ids: np.ndarray, keys: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the indices that sort candidates by query id, score descending, then key.

    Uses a packed integer sort key when it fits in int64, which is several times faster than a three-column sort.
    """
    key_range, score_range = (
        int(column.max()) - int(column.min()) + 1 for column in (keys, scores)
    )
    if (int(query_ids.max()) + 1) * score_range * key_range >= 2**63:
        return np.lexsort((keys, -scores, query_ids))
    return np.argsort(
        (query_ids * score_range + (scores.max() - scores)) * key_range
        + (keys - keys.min())
    )
