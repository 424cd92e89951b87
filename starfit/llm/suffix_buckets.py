"""Depth-limited suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from starfit.llm.arrays import GRAM_BYTES, byte_ngrams, is_run_start


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes of ``data`` sorted by their first ``depth`` bytes, and each suffix's bucket pointer.

    A pointer is the first slot of the suffix's bucket, so two suffixes of at least ``depth`` bytes have
    the same pointer if and only if their first ``depth`` bytes match. Suffixes are initially bucketed by
    their leading q-gram. Each bucket with multiple suffixes is then sorted by the pointers at a later
    offset. Those were refined in the previous step, so each step doubles the prefix length compared.
    """
    prefix_length = min(GRAM_BYTES, depth)
    keys = byte_ngrams(data, ">").astype(np.uint64) >> 8 * (GRAM_BYTES - prefix_length)
    suffixes = np.arange(len(data))
    slots = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)
    while len(slots):
        order = np.argsort(keys)
        active_suffixes = suffixes[slots][order]
        is_first = is_run_start(keys[order])
        suffixes[slots] = active_suffixes
        pointers[active_suffixes] = np.maximum.accumulate(slots * is_first)
        if prefix_length == depth:
            break
        is_tied = ~(is_first & np.roll(is_first, -1))
        slots = slots[is_tied]
        active_suffixes = active_suffixes[is_tied]
        offset = min(prefix_length, depth - prefix_length)
        keys = pointers[active_suffixes] << 32 | pointers[active_suffixes + offset]
        prefix_length += offset
    return suffixes, pointers[: len(data)]
