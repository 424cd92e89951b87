"""Vectorized BPE merging over flat arrays, for pieces of any length in bounded memory.

A token sequence is the encoding of its bytes if and only if every adjacent token pair is the encoding
of its own bytes (Berglund and van der Merwe, 2023). A long piece can therefore be split anywhere and its
chunks merged independently. Each chunk boundary is then validated against this condition, and only the
chunks around an invalid boundary are merged again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
    iter_text_slices,
    unpack_bytes,
)
from starfit.llm.piece_cache import ID_TYPE, unpack_ids

NO_MERGE = 2**31 - 1

# Sentinel token that terminates every piece and never merges.
END = 2**31 - 2

# Vectorized merging is quadratic in piece length, so pieces are split into chunks of about this many bytes.
CHUNK_BYTES = 24

# Window size in bytes for each merge call, and the number of preceding tokens that a window overlaps.
STRETCH_BYTES = 2**17
OVERLAP_TOKENS = 8

MergeFn = Callable[[pa.BinaryArray], pa.BinaryArray]


def merge_in_chunks(
    merge_fn: MergeFn, token_sizes: np.ndarray, pieces: pa.BinaryArray
) -> pa.BinaryArray:
    """Return the same result as ``merge_fn(pieces)``, limiting each call to roughly ``STRETCH_BYTES`` of input."""
    merged = []
    for rows in iter_text_slices(pieces, STRETCH_BYTES):
        data, _ = unpack_bytes(pieces[rows])
        merged.append(
            _merge_long_piece(merge_fn, token_sizes, data)
            if len(data) > STRETCH_BYTES
            else merge_fn(pieces[rows])
        )
    return merged[0] if len(merged) == 1 else pa.concat_arrays([pieces[:0], *merged])


def _merge_long_piece(
    merge_fn: MergeFn, token_sizes: np.ndarray, data: np.ndarray
) -> pa.BinaryArray:
    """Merge one piece in overlapping windows, doubling the overlap until its first token is unchanged."""
    ids, n_ids = np.empty(len(data), ID_TYPE), 0
    for start in range(0, len(data), STRETCH_BYTES):
        for overlap_start in (
            max(0, n_ids - OVERLAP_TOKENS * 2**attempt) for attempt in count()
        ):
            window = data[
                start
                - token_sizes[ids[overlap_start:n_ids]].sum() : start
                + STRETCH_BYTES
            ]
            window_ids, _ = unpack_ids(
                merge_fn(pack_bytes(window, np.array([0, len(window)])))
            )
            if overlap_start == 0 or window_ids[0] == ids[overlap_start]:
                break
        n_ids = overlap_start + len(window_ids)
        ids[overlap_start:n_ids] = window_ids
    return pack_bytes(ids, np.array([0, n_ids]))


class PairMerger:
    """Repeatedly merges the lowest-ranked adjacent pair, leftmost first on ties, until no pair has a rank."""

    def __init__(self, ranks: Mapping[bytes, int], tokens: pa.BinaryArray):
        self._tokens = tokens
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), NO_MERGE])

        # Lowest rank of any token containing each byte bigram. A higher rank makes a token boundary there more likely.
        data, offsets = unpack_bytes(tokens.fill_null(b""))
        token_ids = offsets_to_row_indices(offsets)
        bigram_ends = np.flatnonzero(~is_run_start(token_ids))
        self._first_to_span = np.full((256, 256), NO_MERGE, np.int32)
        np.minimum.at(
            self._first_to_span,
            (data[bigram_ends - 1], data[bigram_ends]),
            token_ids[bigram_ends],
        )

    def __call__(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each non-empty piece as a binary value of packed ``ID_TYPE`` token ids."""
        data, offsets = unpack_bytes(pieces)
        n_splits = np.maximum(np.diff(offsets) // CHUNK_BYTES - 1, 0)
        if not n_splits.any():
            return self._in_lockstep(pieces)
        search_starts = (
            np.repeat(offsets[:-1], n_splits)
            + CHUNK_BYTES * concat_ranges(0 * n_splits, n_splits)
            + CHUNK_BYTES // 2
        )
        candidates = search_starts[:, None] + np.arange(CHUNK_BYTES)
        chunk_offsets = np.sort(
            np.append(
                offsets,
                search_starts
                + self._first_to_span[data[candidates - 1], data[candidates]].argmax(
                    axis=1
                ),
            )
        )
        chunks = self._in_lockstep(pack_bytes(data, chunk_offsets))
        is_split = ~np.isin(chunk_offsets, offsets)

        # In periodic text one invalid split misaligns all later ones, so each retry removes splits in a wider radius.
        for radius in (2**attempt // 2 for attempt in count()):
            (ids, id_offsets), is_invalid = unpack_ids(chunks), is_split.copy()
            is_invalid[is_split] = ~self._stay_apart(
                ids[id_offsets[is_split] - 1], ids[id_offsets[is_split]]
            )
            if not is_invalid.any():
                return pack_bytes(ids, id_offsets[~is_split])
            cum_invalid = lengths_to_offsets(is_invalid)
            indices = np.arange(len(chunk_offsets))
            is_near_invalid = cum_invalid.take(
                indices + radius + 1, mode="clip"
            ) > cum_invalid.take(indices - radius, mode="clip")
            keep_mask = ~(is_split & is_near_invalid)
            chunk_offsets = chunk_offsets[keep_mask]
            is_split = is_split[keep_mask]
            needs_remerge = ~keep_mask[1:][keep_mask[:-1]]
            remerged = self._in_lockstep(
                pack_bytes(data, chunk_offsets).filter(needs_remerge)
            )
            chunks = pc.replace_with_mask(
                chunks.filter(keep_mask[:-1]), needs_remerge, remerged
            )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        concatenated = pc.binary_join_element_wise(
            self._tokens.take(left), self._tokens.take(right), b""
        )
        ids, id_offsets = unpack_ids(self._in_lockstep(concatenated))
        return ids[id_offsets[:-1]] == left

    def _in_lockstep(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Merge the lowest-ranked pairs of all pieces in each pass, dropping finished pieces from the working arrays."""
        data, offsets = unpack_bytes(pieces)
        ids = np.insert(self._byte_ids[data], offsets[1:], END)
        ranks = self._rank_of(ids, np.roll(ids, -1))
        positions = np.arange(len(ids))
        final_ids = np.full(len(ids), -1)
        while len(ids):
            piece_ends = np.flatnonzero(ids == END)
            piece_sizes = np.diff(piece_ends, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, piece_ends - piece_sizes + 1), piece_sizes
            )
            is_active = min_ranks < NO_MERGE
            final_ids[positions[~is_active]] = ids[~is_active]
            to_merge = self._due(
                ids, ranks, np.flatnonzero(is_active & (ranks == min_ranks)), piece_ends
            )
            ids[to_merge], is_active[to_merge + 1] = ranks[to_merge], False
            active = np.flatnonzero(is_active)
            ids = ids[active]
            ranks = ranks[active]
            positions = positions[active]
            to_merge = np.searchsorted(active, to_merge)
            changed = np.append(to_merge, to_merge - 1)
            ranks[changed] = self._rank_of(ids[changed], ids[changed + 1])
        ids = final_ids[final_ids >= 0]
        id_offsets = np.append(0, np.flatnonzero(ids == END) - np.arange(len(pieces)))
        return pack_bytes(ids[ids != END].astype(ID_TYPE), id_offsets)

    def _due(
        self,
        ids: np.ndarray,
        ranks: np.ndarray,
        candidates: np.ndarray,
        piece_ends: np.ndarray,
    ) -> np.ndarray:
        """Select the occurrences of each piece's lowest-ranked pair that sequential BPE would merge consecutively.

        Takes every other occurrence in an overlapping run, and stops after the first merge whose new
        token forms an even lower-ranked pair.
        """
        indices = np.arange(len(candidates))
        candidates = candidates[
            (
                indices
                - np.maximum.accumulate(indices * is_run_start(candidates - indices))
            )
            % 2
            == 0
        ]
        is_first = is_run_start(np.searchsorted(piece_ends, candidates))
        non_last = np.flatnonzero(~is_first[1:])
        positions = candidates[non_last]
        left_ids = np.where(
            candidates[non_last - 1] == positions - 2,
            ranks[positions],
            ids[positions - 1],
        )
        new_pair_ranks = np.minimum(
            self._rank_of(left_ids, ranks[positions]),
            self._rank_of(ranks[positions], ids[positions + 2]),
        )
        cum_conflicts = np.cumsum(
            np.bincount(
                non_last[new_pair_ranks < ranks[positions]] + 1,
                minlength=len(candidates),
            )
        )
        return candidates[
            cum_conflicts == np.maximum.accumulate(cum_conflicts * is_first)
        ]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]
