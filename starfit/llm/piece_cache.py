"""Cache token ids per piece so that repeated pieces are rarely re-encoded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfit.llm.arrays import (
    PART_BYTES,
    SLICE_BYTES,
    hash_to_slots,
    iter_text_slices,
    unpack_bytes,
)

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 48 * 2**20
SLOT_BITS = 22


def unpack_ids(encoded: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values of ``ID_TYPE`` ids into a flat id array and each value's offset into it."""
    data, offsets = unpack_bytes(encoded)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class PieceCache:
    """A size-bounded cache for ``encode_fn``, which maps pieces to binary values of packed ``ID_TYPE`` ids.

    The cache is direct-mapped: each piece hashes to one slot, and the first piece stored there is never
    replaced, since frequent pieces tend to appear early. Every hit is verified by comparing bytes. The
    cache is cleared when full. Long inputs are looked up in slices of ``PART_BYTES``, and a piece longer
    than one slice bypasses the cache.
    """

    def __init__(
        self,
        encode_fn: Callable[[pa.BinaryArray], pa.BinaryArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._clear()

    def encode(
        self, pieces: pa.BinaryArray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pieces, returning a flat id array and ``text_offsets`` converted from piece to id offsets."""
        if pieces.total_values_length <= SLICE_BYTES:
            return self._look_up(pieces, text_offsets)
        # A piece has at most one id per byte. Over-allocating is cheap because untouched pages are never committed.
        ids = np.empty(pieces.total_values_length, ID_TYPE)
        n_ids = 0
        id_offsets = np.zeros_like(text_offsets)
        for rows in iter_text_slices(pieces, PART_BYTES):
            slice_pieces = pieces[rows]
            slice_text_offsets = (text_offsets - rows.start).clip(
                0, rows.stop - rows.start
            )
            if slice_pieces.total_values_length > PART_BYTES:
                slice_ids, offsets = unpack_ids(self._encode(slice_pieces))
                offsets = offsets[slice_text_offsets]
            else:
                slice_ids, offsets = self._look_up(slice_pieces, slice_text_offsets)
            ids[n_ids : n_ids + len(slice_ids)] = slice_ids
            n_ids = n_ids + len(slice_ids)
            id_offsets = id_offsets + offsets
        return ids[:n_ids], id_offsets

    def _look_up(
        self, pieces: pa.BinaryArray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.n_bytes + self._ids.n_bytes > self._max_bytes:
            self._clear()
        slots = hash_to_slots(pieces, SLOT_BITS)
        entries = self._entries.take(slots)
        misses = (
            pc.indices_nonzero(pc.not_equal(self._pieces.take(entries), pieces))
            .to_numpy()
            .view(np.int64)
        )
        new_pieces = pieces.take(misses).dictionary_encode()
        empty_slot_misses = misses[entries[misses] == 0]
        entries[misses] = self._pieces.n_values + new_pieces.indices.to_numpy()
        self._entries[slots[empty_slot_misses]] = entries[empty_slot_misses]
        self._ids.extend(self._encode(new_pieces.dictionary))
        self._pieces.extend(new_pieces.dictionary)
        ids, offsets = unpack_bytes(self._ids.take(entries))
        return ids.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize

    def _clear(self) -> None:
        self._entries, self._pieces, self._ids = (
            np.zeros(2**SLOT_BITS, np.int32),
            _BinaryBuffer(),
            _BinaryBuffer(),
        )


class _BinaryBuffer:
    """An append-only buffer of binary values, initialized with an empty value at index 0."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int32))
        self.n_values = 1

    @property
    def n_bytes(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.BinaryArray) -> None:
        data, offsets = unpack_bytes(values)
        self._offsets += (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        self._data += data.tobytes()
        self.n_values += len(values)

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.n_values, buffers).take(indices)
