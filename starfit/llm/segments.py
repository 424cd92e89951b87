"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

import numpy as np


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``first, last, total`` for each maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and right.
    Only segments with a positive total are returned, and none has a prefix or suffix that sums to zero.
    """
    positive_indices = np.flatnonzero(scores > 0)
    prefix_sums = np.append(0.0, np.cumsum(scores))
    # Each entry: first, last, start sum, end sum, and the index of the nearest earlier entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        first, lower_idx = last, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            first, _, start_sum, _, prev_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = prev_idx
        stack.append((first, last, start_sum, end_sum, lower_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]
