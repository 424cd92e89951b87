"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes that advance in lockstep, one id per step, so each step is a few vectorized
operations. Every lane has its own range coder, and all lanes update one shared model, which is reset for
each block. The output depends only on integer arithmetic, so decoding is identical on every platform.
"""

from __future__ import annotations

import numpy as np

from starfit.llm.arrays import lengths_to_offsets

# Approximate minimum ids per lane, since each lane adds eight bytes. Exceeding MAX_LANES gives no speedup.
IDS_PER_LANE = 512
MAX_LANES = 8000

# An id's probability is a multiple of 2 ** -(FREQUENCY_BITS + WEIGHT_BITS).
FREQUENCY_BITS = 20
WEIGHT_BITS = 8
MAX_VOCABULARY = 2 ** (FREQUENCY_BITS - 1)

ORDER_2_BITS = 17
GOLDEN_RATIO_32 = 0x9E3779B1

# A context table entry packs the predicted id in the high bits and a confidence counter in this many low bits.
CONFIDENCE_BITS = 3
MAX_CONFIDENCE = 2**CONFIDENCE_BITS - 1

# An event combines a mixer state (both confidences, and whether the predictions agree) with the outcome of
# each prediction: whether the actual id was less than, equal to or greater than it.
EVENTS = np.indices((MAX_CONFIDENCE + 1, MAX_CONFIDENCE + 1, 2, 3, 3)).reshape(5, -1, 9)
CONFIDENCES = EVENTS[:2]
IS_HIT = EVENTS[3:] == 1
IS_ABOVE = EVENTS[3:] == 2

# Frequencies and weights are recomputed whenever the step count has grown by 50%, or by this many steps.
REFRESH_STEPS = 256

# After SETTLED_IDS ids the frequencies and weights barely change, so only every SETTLED_STRIDE-th step is counted.
SETTLED_IDS, SETTLED_STRIDE = 2**18, 4

WORD_BITS = 32
WORD_TYPE = np.dtype("<u4")


class ContextMixer:
    """Predicts each lane's next id as a weighted mix of three models.

    Order 0 uses the frequency of each id so far. Orders 1 and 2 predict the id that has usually
    followed the previous one or two ids. Each order is weighted by its hit rate in the same mixer state.
    """

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self._id_counts = np.zeros(vocabulary_size, np.int64)
        self._event_counts = np.where(IS_HIT.any(axis=0), 0, 2)
        # The table stores the order-1 entries first, then order 2. Two-row arrays have one row per order.
        self._table = np.zeros(vocabulary_size + 2**ORDER_2_BITS, np.int32)
        self._contexts = np.repeat([[0], [vocabulary_size]], n_lanes, axis=1)
        self._last = np.zeros(n_lanes, np.int32)
        # A hit increments the confidence and a miss decrements it. A miss at zero confidence replaces the entry.
        deltas = np.where(
            IS_HIT,
            CONFIDENCES < MAX_CONFIDENCE,
            np.where(CONFIDENCES > 0, -1, -(2**30)),
        )
        self._changes = deltas.reshape(2, -1).astype(np.int32)
        self._n_steps = self._refreshed_at = 0
        self._refresh()

    def predict(self) -> None:
        """Look up the predictions and mixer states for the next step."""
        self._entries = _take_unchecked(self._table, self._contexts)
        self._guesses, confidences = (
            self._entries >> CONFIDENCE_BITS,
            self._entries & MAX_CONFIDENCE,
        )
        states = (confidences[0] << CONFIDENCE_BITS | confidences[1]) << 1
        states |= self._guesses[0] == self._guesses[1]
        self._situations = states

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracts the probability mass of the two predictions, then looks up the remainder in the order-0 table.
        """
        weights = (
            _take_unchecked(self._weights, self._situations)
            .view(np.uint8)
            .reshape(-1, 4)
            .T[:3]
            .astype(np.int32, order="C")
        )
        masses = weights[1:] << FREQUENCY_BITS
        weight_0 = weights[0] + 1
        offsets = targets - _take_unchecked(self._starts, self._guesses) * weight_0
        second_is_lower = (self._guesses[1] - self._guesses[0]) >> 31
        offsets[0] -= masses[1] & second_is_lower
        offsets[1] -= masses[0] & ~second_is_lower
        skipped = np.minimum(np.maximum(offsets, 0, out=offsets), masses, out=offsets)
        if self._id_at is None:
            all_ids = np.arange(
                len(self._id_counts), dtype=np.min_scalar_type(len(self._id_counts))
            )
            self._id_at = np.repeat(all_ids, np.diff(self._starts))
        return _take_unchecked(
            self._id_at, (targets - skipped[0] - skipped[1]) // weight_0
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval in the mixed distribution, and update the model."""
        signs = np.sign(ids - self._guesses)
        events = ((self._situations * 3 + signs[0]) * 3 + signs[1] + 4).astype(np.intp)
        entries = self._entries + self._changes.take(events, axis=1, mode="wrap")
        entries += (entries >> 31) & ((ids << CONFIDENCE_BITS) - entries)
        self._table[self._contexts.reshape(-1)] = entries.reshape(-1)

        bigram_hashes = ((self._last << 16) + ids).view(np.uint32) * np.uint32(
            GOLDEN_RATIO_32
        )
        self._contexts[0], self._last = ids, ids
        self._contexts[1] = (bigram_hashes >> (32 - ORDER_2_BITS)) + len(
            self._id_counts
        )
        intervals = _take_unchecked(self._intervals, self._contexts[0])
        intervals *= _take_unchecked(self._scales, events)
        intervals += _take_unchecked(self._shifts, events)
        self._count(self._contexts[0], events)
        return intervals >> 32, intervals & 0xFFFFFFFF

    def _count(self, ids: np.ndarray, events: np.ndarray) -> None:
        if (
            self._n_steps * len(ids) < SETTLED_IDS
            or self._n_steps % SETTLED_STRIDE == 0
        ):
            np.add.at(self._id_counts, ids, 1)
            np.add.at(self._event_counts.reshape(-1), events, 1)
        self._n_steps += 1
        if self._n_steps - self._refreshed_at >= min(
            self._refreshed_at // 2, REFRESH_STEPS
        ):
            self._refresh()

    def _refresh(self) -> None:
        """Recompute the frequencies and mixing weights.

        Each interval is packed into one integer, with its start in the high 32 bits and its width in the low 32.
        """
        smoothed = 16 * self._id_counts + 1
        frequencies = (
            1 + smoothed * (2**FREQUENCY_BITS - len(smoothed)) // smoothed.sum()
        )
        starts = lengths_to_offsets(frequencies)
        self._starts, self._intervals = starts.astype(np.int32), (
            starts[:-1] << 32 | frequencies
        ).astype(np.uint64)
        self._id_at, self._refreshed_at = None, self._n_steps

        counts_as_hit = np.stack([IS_HIT[0] & ~IS_HIT[1], IS_HIT[1]])
        hit_counts = (self._event_counts * counts_as_hit).sum(axis=2, keepdims=True)
        weights = (
            hit_counts
            * (2**WEIGHT_BITS - 1)
            // self._event_counts.sum(axis=1, keepdims=True)
        )
        weight_0 = 2**WEIGHT_BITS - weights.sum(axis=0)
        mass_below, hit_mass = (
            (weights * flags).sum(axis=0) << FREQUENCY_BITS
            for flags in (IS_ABOVE, IS_HIT)
        )
        self._scales, self._shifts = np.repeat(weight_0, 9).astype(np.uint64), (
            mass_below << 32 | hit_mass
        ).astype(np.uint64)
        self._weights = (
            np.hstack([weight_0 - 1, *weights, 0 * weight_0])
            .astype(np.uint8)
            .view(np.uint32)
        )


def encode(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode ``ids`` as little-endian 32-bit words, with the lanes interleaved in the decoder's read order."""
    if (
        not 0
        <= ids.min(initial=0)
        <= ids.max(initial=0)
        < vocabulary_size
        <= MAX_VOCABULARY
    ):
        raise ValueError(
            f"Ids must lie below the vocabulary's size, which can be {MAX_VOCABULARY} at most."
        )
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    steps = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    )
    model = ContextMixer(vocabulary_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, 2**64 - 1, np.uint64)
    # The decoder reads two words ahead, so each lane reserves two output slots, linked to its earlier slots.
    words = np.zeros(steps.size + 2 * n_lanes, WORD_TYPE)
    prev_slot = np.zeros(steps.size + 2 * n_lanes, np.intp)
    last_slot = n_lanes + np.arange(n_lanes)
    n_words = 2 * n_lanes
    prev_slot[last_slot] = np.arange(n_lanes)

    for step_ids in steps:
        model.predict()
        start, width = model.advance(step_ids)
        range_size >>= FREQUENCY_BITS + WEIGHT_BITS
        start *= range_size
        low += start
        range_size *= width
        carries = prev_slot[last_slot.compress(low < start)]
        while len(carries):
            carries = prev_slot[carries]
            words[carries] += 1
            carries = carries[words[carries] == 0]
        to_renorm = np.flatnonzero(range_size < 2**WORD_BITS)
        reserved = last_slot[to_renorm]
        values = low[to_renorm]
        words[prev_slot[reserved]], low[to_renorm] = (
            values >> WORD_BITS,
            values << WORD_BITS,
        )
        range_size[to_renorm] <<= WORD_BITS
        prev_slot[n_words : n_words + len(to_renorm)], last_slot[to_renorm] = (
            reserved,
            np.arange(n_words, n_words + len(to_renorm)),
        )
        n_words += len(to_renorm)
    words[prev_slot[last_slot]], words[last_slot] = low >> WORD_BITS, low & 0xFFFFFFFF
    return words[:n_words].tobytes()


def decode(encoded: bytes, n_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode the output of :func:`encode`, returning the ids as little-endian unsigned 32-bit integers."""
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    words = np.frombuffer(encoded, WORD_TYPE)
    n_read = 2 * n_lanes
    model = ContextMixer(vocabulary_size, n_lanes)
    offset = words[:n_lanes].astype(np.uint64) << WORD_BITS | words[n_lanes:n_read]
    range_size = np.full(n_lanes, 2**64 - 1, np.uint64)
    steps = np.empty((n_steps, n_lanes), np.int32)

    for step_ids in steps:
        model.predict()
        range_size >>= FREQUENCY_BITS + WEIGHT_BITS
        step_ids[:] = model.find((offset // range_size).astype(np.int32))
        start, width = model.advance(step_ids)
        start *= range_size
        offset -= start
        range_size *= width
        to_renorm = np.flatnonzero(range_size < 2**WORD_BITS)
        offset[to_renorm] = (
            offset[to_renorm] << WORD_BITS | words[n_read : n_read + len(to_renorm)]
        )
        range_size[to_renorm] <<= WORD_BITS
        n_read += len(to_renorm)
    return steps.T.astype(WORD_TYPE, order="C").reshape(-1)[:n_ids]


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = min(MAX_LANES, 1 + n_ids // IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` using NumPy's fastest indexing mode. All indices must be in bounds."""
    return table.take(indices, mode="wrap")
