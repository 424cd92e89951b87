"""Exact top-k inner product search over sparse vectors, using dual trees (Ram and Gray, 2012).

Items and documents each form a tree whose nodes store the per-term maximum of their subtree. The inner
product of two nodes is an upper bound on every score between them. If it is below the lowest k-th score
among the node's items, the node pair is pruned. For two leaves, the bound is the exact score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starfit.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
)
from starfit.llm.best_lists import TopKAccumulator

FAN_OUT = 4

# Item maxima loosen the bound faster than document maxima, so the item tree reaches its leaves this many levels earlier.
ITEM_LEAD = 2

# Maximum number of cells in a document tree's leaves, and approximate number of cells read per traversal step.
TREE_CELLS = 2**22
STEP_CELLS = 2**18

Scores = tuple[np.ndarray, np.ndarray, np.ndarray]  # item, key, score


class SparseRows(NamedTuple):
    """A CSR matrix of positive values. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``values``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select the given rows, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.terms[indices], self.values[indices]
        )

    def alike_together(self) -> np.ndarray:
        """Return non-empty row indices, sorted by each row's most common term (a proxy for language), then by size."""
        sizes = np.diff(self.offsets)
        rows = np.flatnonzero(sizes)
        top_terms = np.maximum.reduceat(
            np.bincount(self.terms)[self.terms] << 32 | self.terms, self.offsets[rows]
        )
        return rows[np.lexsort((sizes[rows], top_terms))]

    def parents(self) -> SparseRows:
        """Build the parent level: one row of per-term maxima for every ``FAN_OUT`` rows."""
        nodes = offsets_to_row_indices(self.offsets) // FAN_OUT
        order = np.lexsort((self.terms, nodes))
        run_starts = np.flatnonzero(is_run_start(nodes, self.terms[order]))
        maxima = np.maximum.reduceat(self.values[order], run_starts)
        return SparseRows(
            lengths_to_offsets(np.bincount(nodes[run_starts])),
            self.terms[order[run_starts]],
            maxima,
        )


class DocumentTree:
    """Dense per-term maxima by level, leaves first. ``columns`` maps terms to columns; unused terms share column 0."""

    def __init__(self, documents: SparseRows, keys: np.ndarray, is_used: np.ndarray):
        self.keys = keys
        self.columns = np.cumsum(is_used) * is_used
        self.levels = [np.zeros((len(keys), is_used.sum() + 1), documents.values.dtype)]
        self.levels[0][
            offsets_to_row_indices(documents.offsets), self.columns[documents.terms]
        ] = documents.values
        while len(children := self.levels[-1]) > 1:
            maxima = children[::FAN_OUT].copy()
            for siblings in (children[offset::FAN_OUT] for offset in range(1, FAN_OUT)):
                np.maximum(
                    maxima[: len(siblings)], siblings, out=maxima[: len(siblings)]
                )
            self.levels.append(maxima)


class DualTreeSearch:
    """Track the top ``k`` documents per item across all searched batches, breaking ties by the lower key.

    ``floors`` holds each item's minimum qualifying score. ``n_scored`` counts the leaf pairs evaluated.
    """

    def __init__(self, items: SparseRows, n_terms: int, floors: np.ndarray, k: int):
        self._order = items.alike_together()
        self._n_terms = n_terms
        self.n_scored = 0
        self._best, self._levels = TopKAccumulator(floors[self._order], k), [
            items.take(self._order)
        ]
        while len(self._levels[-1].offsets) > 2:
            self._levels.append(self._levels[-1].parents())

    def search(self, documents: SparseRows, keys: np.ndarray) -> None:
        """Update the top-k lists with a batch of documents."""
        for scores in self._leaf_pairs(documents, keys):
            self._best.offer(*scores)

    def reaching(
        self, documents: SparseRows, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield item rows and document keys of pairs that meet the item's threshold, without updating the top-k lists."""
        for items, matched_keys, _ in self._leaf_pairs(documents, keys):
            yield self._order[items], matched_keys

    def results(self) -> Scores:
        """Return the item row, document key and score of every top-k entry."""
        items, keys, scores = self._best.settle()
        return self._order[items], keys, scores

    def _leaf_pairs(self, documents: SparseRows, keys: np.ndarray) -> Iterator[Scores]:
        """Lazily yield pairs that meet their thresholds, so that thresholds raised between steps prune later pairs."""
        pending = [documents.alike_together()]
        while pending:
            rows = pending.pop()
            batch = documents.take(rows)
            is_used = np.bincount(batch.terms, minlength=self._n_terms) > 0
            if len(rows) > 1 and len(rows) * is_used.sum() > TREE_CELLS:
                pending += np.array_split(rows, 2)
            elif len(rows) and len(self._order):
                tree = DocumentTree(batch, keys[rows], is_used)
                root = np.zeros(1, np.int64)
                yield from self._descend(
                    tree, len(self._levels) - 1, len(tree.levels) - 1, root, root
                )

    def _descend(
        self,
        tree: DocumentTree,
        item_level: int,
        doc_level: int,
        item_nodes: np.ndarray,
        doc_nodes: np.ndarray,
    ) -> Iterator[Scores]:
        """Traverse the subtrees of (item node, document node) pairs, largest margin over the threshold first."""
        weights = self._levels[item_level].take(item_nodes)
        maxima = tree.levels[doc_level]
        sizes = np.diff(weights.offsets)
        flat_indices = (
            np.repeat(doc_nodes * maxima.shape[1], sizes) + tree.columns[weights.terms]
        )
        bounds = np.add.reduceat(
            weights.values * maxima.take(flat_indices), weights.offsets[:-1]
        )
        thresholds = self._weakest(item_level)[item_nodes]
        candidates = np.flatnonzero(bounds >= thresholds)
        if item_level == doc_level == 0:
            self.n_scored += len(item_nodes)
            yield item_nodes[candidates], tree.keys[doc_nodes[candidates]], bounds[
                candidates
            ]
            return

        candidates = candidates[np.argsort(thresholds[candidates] - bounds[candidates])]
        for chunk in iter_bounded_slices(FAN_OUT * sizes[candidates], STEP_CELLS):
            pairs = np.sort(candidates[chunk])
            pairs = pairs[bounds[pairs] >= self._weakest(item_level)[item_nodes[pairs]]]
            if not len(pairs):
                continue
            if item_level > max(doc_level - ITEM_LEAD - 1, 0):
                n_children = len(self._levels[item_level - 1].offsets) - 1
                children, paired_nodes = _expand_children(
                    item_nodes[pairs], doc_nodes[pairs], n_children
                )
                yield from self._descend(
                    tree, item_level - 1, doc_level, children, paired_nodes
                )
            else:
                children, paired_nodes = _expand_children(
                    doc_nodes[pairs], item_nodes[pairs], len(tree.levels[doc_level - 1])
                )
                yield from self._descend(
                    tree, item_level, doc_level - 1, paired_nodes, children
                )

    def _weakest(self, item_level: int) -> np.ndarray:
        """Return the pruning threshold of each item node at a level: the lowest k-th score in its subtree."""
        self._best.settle()
        return np.minimum.reduceat(
            self._best.floors, np.arange(0, len(self._order), FAN_OUT**item_level)
        )


def _expand_children(
    parents: np.ndarray, paired_nodes: np.ndarray, n_children: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.minimum(FAN_OUT, n_children - parents * FAN_OUT)
    return concat_ranges(parents * FAN_OUT, sizes), np.repeat(paired_nodes, sizes)
