"""Jaccard distances, Voronoi cells and their boundary windows, for sets that fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from starfit.llm.arrays import is_run_start

N_PIVOTS = 8
LEAF_PROBES = 16

# Partition a region by pivots only if at most this fraction of its comparisons remains.
MAX_REMAINING_WORK_RATIO = 0.75

# Widen windows by this amount so that floating-point rounding cannot drop a pair.
ROUNDING_TOLERANCE = 1e-9

MAX_MATRIX_CELLS = 2**22

Sets = Sequence[np.ndarray]


def compute_overlap_sizes(
    sets: Sets, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the sets indexed by ``left`` and ``right``."""
    set_ids, inverse = np.unique(np.append(left, right), return_inverse=True)
    left, right = inverse[: len(left)], inverse[len(left) :]
    sizes = np.array([len(sets[set_id]) for set_id in set_ids])
    values = np.concatenate([sets[set_id] for set_id in set_ids])
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = np.repeat(np.arange(len(set_ids)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)), np.int64)
    chunk_width = max(1, MAX_MATRIX_CELLS // len(set_ids))
    for first_column in range(0, columns.max(initial=-1) + 1, chunk_width):
        start, end = np.searchsorted(
            columns, [first_column, first_column + chunk_width]
        )
        matrix = np.zeros(
            (len(set_ids), columns[end - 1] + 1 - first_column), np.float32
        )
        matrix[rows[start:end], columns[start:end] - first_column] = 1
        intersections += (matrix[left] @ matrix[right].T).astype(np.int64)
    intersections = np.where(left[:, None] == right, sizes[right], intersections)
    return intersections, sizes[left, None] + sizes[right] - intersections


def are_similar(
    sets: Sets, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether each pair's Jaccard similarity is at least ``threshold``, using exact integer arithmetic."""
    intersections, unions = compute_overlap_sizes(sets, left, right)
    return intersections * threshold.denominator >= unions * threshold.numerator


def cells(
    sets: Sets, members: np.ndarray, pivots: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's nearest pivot, and a mask of the pivots whose cell or window contains the member.

    If ``x`` is nearest to ``p`` and within ``r`` of ``y``, then for any pivot ``q`` the triangle
    inequality gives ``d(y, p) <= d(x, p) + r <= d(x, q) + r <= d(y, q) + 2r``.
    """
    intersections, unions = compute_overlap_sizes(sets, members, pivots)
    distances = 1 - intersections / unions
    max_distance = (
        distances.min(axis=1, keepdims=True)
        + 2 * float(1 - threshold)
        + ROUNDING_TOLERANCE
    )
    return distances.argmin(axis=1), distances <= max_distance


def find_similar_pairs(
    sets: Sets, probes: np.ndarray, targets: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the probes, targets and similarity mask of each leaf partition. Every similar pair is in exactly one leaf."""
    if not len(probes) or not len(targets):
        return
    if len(probes) > LEAF_PROBES:
        pivots = probes[np.arange(N_PIVOTS) * len(probes) // N_PIVOTS]
        nearest, windows = cells(sets, np.append(probes, targets), pivots, threshold)
        nearest, windows = nearest[: len(probes)], windows[len(probes) :]
        regions = [
            (probes[nearest == pivot], targets[windows[:, pivot]])
            for pivot in range(N_PIVOTS)
        ]
        if sum(
            len(cell) * len(candidates) for cell, candidates in regions
        ) <= MAX_REMAINING_WORK_RATIO * len(probes) * len(targets):
            for cell, candidates in regions:
                yield from find_similar_pairs(sets, cell, candidates, threshold)
            return
    yield probes, targets, are_similar(sets, probes, targets, threshold)


def connected_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component, given edges ``src[i], dst[i]``."""
    roots = np.arange(n_vertices)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
