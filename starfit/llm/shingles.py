"""Word shingle sets, and signatures that similar sets are guaranteed to share."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.arrays import hash_strings, mix_bits, lengths_to_offsets

# One extra signature is emitted for every this many parts of the hash range.
PARTS_PER_EXTRA_SIGNATURE = 8


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``width`` words.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``width`` words has a single shingle, and a text without words has none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ].tolist()
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    shingles = _hash_shingles(word_hashes, width)
    for start, end in zip(offsets, offsets[1:]):
        is_short = end - start < width
        yield (
            _hash_shingles(word_hashes[start:end], end - start)
            if is_short
            else _sorted_unique(shingles[start : end - width + 1])
        )


def signatures(
    shingles: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n_extra, signatures)`` pairs for a shingle set.

    Two sets with similarity of at least ``threshold`` share more than ``n_extra`` signatures of some pair.

    The hash range is split into equal parts, and each signature summarizes the set's shingles in one part.
    Sets that differ in ``d`` shingles differ in at most ``d`` parts (Arasu, Ganti and Kaushik, 2006),
    so the ``d + 1 + n_extra`` largest parts are enough. Two sets are compared using the larger set's partitioning.
    """
    if not len(shingles):
        return
    max_difference = _max_set_difference(len(shingles), threshold)
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
    min_bits, max_bits = (
        _part_bits(size, threshold)
        for size in (len(shingles), len(shingles) + max_difference)
    )
    for bits in range(min_bits, max_bits + 1):
        n_extra = 2**bits // PARTS_PER_EXTRA_SIGNATURE
        sizes = np.bincount((shingles >> (64 - bits)).view(np.int64), minlength=2**bits)
        parts = np.argsort(-sizes, kind="stable")[: max_difference + 1 + n_extra]
        ends = np.cumsum(sizes)[parts]
        yield n_extra, (prefix_sums[ends] - prefix_sums[ends - sizes[parts]]).view(
            np.int64
        ) + (parts + 2**bits)


def _max_set_difference(size: int, threshold: Fraction) -> int:
    return size * threshold.denominator // threshold.numerator - size


def _part_bits(size: int, threshold: Fraction) -> int:
    """Return the bit count giving at least 1.5 times as many parts as may differ, so the smallest are never needed."""
    return max(
        PARTS_PER_EXTRA_SIGNATURE - 1,
        3 * (_max_set_difference(size, threshold) + 1) // 2,
    ).bit_length()


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = mix_bits(word_hashes)
    for shift in range(1, width):
        hashes = mix_bits(hashes[:-1] + word_hashes[shift:])
    return hashes


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
