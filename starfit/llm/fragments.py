"""Split texts into overlapping fragments so that identical byte windows are shuffled to the same partition.

A window's anchor is its fixed-width substring with the lowest hash (a minimizer; Roberts et al.,
2004). A fragment is a run of windows with the same anchor, and is partitioned by that anchor's hash. To
limit skew, windows with a hot anchor are split again using a wider anchor, up to the full window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from starfit.llm.arrays import (
    GRAM_BYTES,
    byte_ngrams,
    mix_bits,
    lengths_to_offsets,
    pack_bytes,
    unpack_bytes,
)

# One occurrence of a fragment. ``is_new`` is false if it reuses the bytes of the previous occurrence.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("anchor", "<i2"),
        ("width", "<i2"),
        ("is_new", "?"),
    ]
)

COMPRESSION_LEVEL = 2
MAX_WINDOW = 2**14

# Anchors are computed for this many windows at a time, with their positions packed into the low bits of their hashes.
STRIDE = 2**16
POSITION_BITS = 17
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Fragment occurrences (``places``) and the bytes of each occurrence flagged ``is_new`` (``texts``)."""

    places: np.ndarray
    texts: pa.BinaryArray

    @classmethod
    def concatenate(cls, parts: Sequence[Fragments]) -> Fragments:
        """Concatenate several batches of fragments."""
        occurrences = np.frombuffer(
            b"".join(part.places.tobytes() for part in parts), OCCURRENCE_DTYPE
        )
        return cls(occurrences, pa.concat_arrays([part.texts for part in parts]))

    @classmethod
    def unpack(cls, occurrences: bytes, texts: bytes) -> Fragments:
        """Deserialize the output of :func:`serialize_occurrences` and :func:`compress`."""
        occurrences = unpack_places(occurrences)
        data = np.frombuffer(zstandard.decompress(texts), np.uint8)
        return cls(
            occurrences,
            pack_bytes(
                data, lengths_to_offsets(occurrences["size"][occurrences["is_new"]])
            ),
        )

    def distinct(self) -> tuple[Fragments, np.ndarray]:
        """Return the deduplicated fragments, each with its minimum key, and every occurrence's index into them."""
        encoded = self.texts.dictionary_encode()
        ids = encoded.indices.to_numpy()[np.cumsum(self.places["is_new"]) - 1]
        rows = np.zeros(len(encoded.dictionary), np.int64)
        rows[ids] = np.arange(len(ids))
        representatives = self.places.take(rows)
        min_keys = self.places["key"][rows]
        np.minimum.at(min_keys, ids, np.ascontiguousarray(self.places["key"]))
        representatives["key"], representatives["is_new"] = min_keys, True
        return Fragments(representatives, encoded.dictionary), ids

    def routes(self) -> np.ndarray:
        """Return each anchor's non-negative hash, used as the partition key. All occurrences must have ``is_new`` set."""
        data, offsets = unpack_bytes(self.texts)
        ngrams = byte_ngrams(data)
        hashes = np.zeros(len(self.places), np.uint64)
        for width in np.unique(self.places["width"]).tolist():
            rows = np.flatnonzero(self.places["width"] == width)
            hashes[rows] = hash_substrings(
                ngrams, offsets[rows] + self.places["anchor"][rows], width
            )
        return (mix_bits(hashes) >> 1).view(np.int64)


def anchor_widths(window: int) -> list[int]:
    """Return the increasing anchor widths to try while an anchor remains hot."""
    return sorted({max(1, window // 3), max(1, 2 * (window // 3)), window})


def hash_substrings(
    ngrams: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    """Hash the ``width`` bytes at each start position, given the :func:`byte_ngrams` of the data."""
    hashes = np.uint64(width)
    for offset in range(0, width, GRAM_BYTES):
        ngram = ngrams[offset:][starts]
        n_excess_bytes = offset + GRAM_BYTES - width
        if n_excess_bytes > 0:
            ngram = ngram & ((2**64 - 1) >> 8 * n_excess_bytes)
        hashes = (hashes ^ (hashes >> 32) ^ ngram) * HASH_MULTIPLIER
    return hashes


def split_into_fragments(
    keys: np.ndarray, texts: pa.Array, window: int, hot_hashes: np.ndarray
) -> Iterator[Fragments]:
    """Yield fragments covering every window exactly once. ``hot_hashes`` is a sorted array of anchor hashes to avoid."""

    def split_recursively(
        keys: np.ndarray, starts: np.ndarray, texts: pa.Array, widths: list[int]
    ) -> Iterator[Fragments]:
        for fragments in _split_at_anchors(keys, starts, texts, window, widths[0]):
            if len(hot_hashes) and len(widths) > 1:
                anchor_hashes = fragments.routes()
                is_hot = (
                    hot_hashes.take(
                        np.searchsorted(hot_hashes, anchor_hashes), mode="clip"
                    )
                    == anchor_hashes
                )
                hot_rows = fragments.places[is_hot]
                yield from split_recursively(
                    hot_rows["key"],
                    hot_rows["start"],
                    fragments.texts.filter(is_hot),
                    widths[1:],
                )
                fragments = Fragments(
                    fragments.places.compress(~is_hot), fragments.texts.filter(~is_hot)
                )
            yield fragments

    return split_recursively(
        keys, np.zeros(len(keys), np.int64), texts, anchor_widths(window)
    )


def compress(data: np.ndarray) -> bytes:
    """Compress an array with Zstandard for network transfer."""
    return zstandard.compress(np.ascontiguousarray(data).reshape(-1), COMPRESSION_LEVEL)


def serialize_occurrences(occurrences: np.ndarray) -> bytes:
    """Serialize occurrences, delta-encoding the keys and transposing records into byte planes to improve compression."""
    occurrences = occurrences.copy()
    occurrences["key"] = np.diff(occurrences["key"], prepend=0)
    return compress(occurrences.view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize).T)


def unpack_places(packed: bytes) -> np.ndarray:
    """Deserialize the output of :func:`serialize_occurrences`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        OCCURRENCE_DTYPE.itemsize, -1
    )
    occurrences = byte_planes.T.copy().view(OCCURRENCE_DTYPE).reshape(-1)
    occurrences["key"] = np.cumsum(occurrences["key"])
    return occurrences


def _split_at_anchors(
    keys: np.ndarray,
    source_offsets: np.ndarray,
    texts: pa.Array,
    window: int,
    width: int,
) -> Iterator[Fragments]:
    data, offsets = unpack_bytes(texts)
    for base in range(0, len(data) - window + 1, STRIDE):
        chunk = data[base : base + STRIDE + window - 1]
        anchors = _find_anchors(chunk, window, width)
        is_split = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        text_boundaries = (
            offsets[slice(*np.searchsorted(offsets, [base, base + len(chunk)]))] - base
        )
        is_split[
            np.clip([text_boundaries - window + 1, text_boundaries], 0, len(anchors))
        ] = True
        splits = np.flatnonzero(is_split)
        text_indices = np.searchsorted(offsets, base + splits[:-1], "right") - 1
        in_bounds = base + splits[:-1] + window <= offsets[text_indices + 1]
        starts = splits[:-1][in_bounds]
        sizes = np.diff(splits)[in_bounds] + window - 1
        text_indices = text_indices[in_bounds]

        records = np.empty(len(starts), OCCURRENCE_DTYPE)
        records["key"], records["start"] = (
            keys[text_indices],
            source_offsets[text_indices] + base + starts - offsets[text_indices],
        )
        records["size"], records["anchor"] = sizes, anchors[starts] - starts
        records["width"], records["is_new"] = width, True
        # Copying fixed-length rows is fast. Each row is a fragment followed by padding, which is skipped.
        max_size = 2 * window - width
        rows = sliding_window_view(
            np.append(chunk, np.zeros(max_size, np.uint8)), max_size
        )[starts]
        bounds = np.repeat(np.arange(len(starts) + 1) * max_size, 2)[:-1]
        bounds[1::2] += sizes
        yield Fragments(
            records,
            pack_bytes(rows.reshape(-1), bounds).take(2 * np.arange(len(starts))),
        )


def _find_anchors(data: np.ndarray, window: int, width: int) -> np.ndarray:
    """Return the start position of each window's anchor. Hash ties go to the leftmost substring."""
    n_substrings = len(data) - width + 1
    n_candidates = window - width + 1
    hashes = hash_substrings(byte_ngrams(data), slice(n_substrings), width)
    min_hashes = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        n_substrings, dtype=np.uint64
    )
    n_covered = 1
    while n_covered < n_candidates:
        shift = min(n_covered, n_candidates - n_covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        n_covered = n_covered + shift
    return (min_hashes & (2**POSITION_BITS - 1)).view(np.int64)
