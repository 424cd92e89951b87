"""Find strings at edit distance 1 using dynamic programming over a sorted list.

Adjacent strings in a sorted list share a prefix, so they also share the leading rows of their edit
distance matrices against a query. Each row is computed once per range of strings whose longest common
prefixes (LCPs) reach its depth, and a range is pruned once its row exceeds one edit. Matches have the
query's length or one more character, so the band is only two cells wide. Queries are processed in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starfit.llm.arrays import iter_bounded_slices, concat_ranges
from starfit.llm.characters import decode_utf8

# Padding sentinel. Code points are stored incremented by one, so it sorts before all of them.
END = 0

# Approximate number of matrix rows computed per step.
ROWS_PER_STEP = 2**16


class SortedList:
    """Bucketed strings, which must be sorted by bucket and then by code point, and unique within each bucket."""

    def __init__(self, buckets: np.ndarray, strings: pa.Array):
        chars = decode_utf8(strings)
        self.lengths = np.diff(chars.text_offsets)
        self.n_rows_computed = 0
        padded = np.full((len(strings), self.lengths.max(initial=0) + 1), END, np.int32)
        padded[np.arange(padded.shape[1]) < self.lengths[:, None]] = (
            chars.code_points + 1
        )
        lcps = np.append(
            -1,
            np.where(
                buckets[1:] == buckets[:-1],
                (padded[1:] != padded[:-1]).argmax(axis=1),
                -1,
            ),
        )
        self._columns = np.ascontiguousarray(padded.T)
        # Per depth: the start of each range sharing a prefix of that length, and the index of its first subrange.
        self._starts = [
            np.flatnonzero(np.append(lcps < depth, True))
            for depth in range(padded.shape[1] + 1)
        ]
        self._subranges = [
            np.searchsorted(inner, outer)
            for outer, inner in zip(self._starts, self._starts[1:])
        ]

    def near(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield index pairs of a query and a string in its bucket that differs by one substitution or insertion.

        The third array flags the pairs in which the query is a prefix of the match.
        """
        buckets = np.searchsorted(self._starts[0], queries, "right") - 1
        return self._scan(
            0,
            queries,
            buckets,
            np.zeros(len(queries), np.int8),
            np.full(len(queries), 2, np.int8),
        )

    def _scan(
        self,
        depth: int,
        queries: np.ndarray,
        ranges: np.ndarray,
        diag: np.ndarray,
        subdiag: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Extend each range's prefix by one character, yield any matches and recurse.

        ``diag`` is the edit distance from the range's prefix to the query prefix of the same length, and
        ``subdiag`` is the distance to the query prefix one character shorter.
        """
        first_subranges = self._subranges[depth][ranges]
        n_subranges = self._subranges[depth][ranges + 1] - first_subranges
        for chunk in iter_bounded_slices(n_subranges, ROWS_PER_STEP):
            query, prev_diag, prev_subdiag = (
                np.repeat(arr[chunk], n_subranges[chunk])
                for arr in (queries, diag, subdiag)
            )
            subranges = concat_ranges(first_subranges[chunk], n_subranges[chunk])
            candidate = self._starts[depth + 1][subranges]
            character = self._columns[depth][candidate]
            next_diag = prev_diag + (character != self._columns[depth][query])
            next_subdiag = np.minimum(
                prev_subdiag + (character != self._columns[depth - 1][query]),
                prev_diag + 1,
            )
            self.n_rows_computed += len(subranges)

            is_query_end = self.lengths[query] == depth
            matches = np.flatnonzero(
                is_query_end
                & (np.where(character == END, prev_diag, next_subdiag) == 1)
            )
            yield query[matches], candidate[matches], prev_diag[matches] == 0
            active = np.flatnonzero(
                ~is_query_end & (np.minimum(next_diag, next_subdiag) <= 1)
            )
            if len(active):
                yield from self._scan(
                    depth + 1,
                    query[active],
                    subranges[active],
                    next_diag[active],
                    next_subdiag[active],
                )
