"""NumPy and Arrow helpers for ragged arrays, stored as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Tasks process texts in slices of about this many bytes to bound memory usage.
SLICE_BYTES = 2**21

# Per-character arrays use roughly 40x the memory of their text, so they are built for this many bytes at a time.
PART_BYTES = 2**19

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**23

GRAM_BYTES = 8

# The shifts and multipliers of SplitMix64's finalizer.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the maximum Arrow batch size to ``ARROW_BATCH_BYTES`` unless the session already configures one."""
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release unused pool memory to the OS, since Python worker memory counts toward the executor's limit."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_memory_release(batches: Iterator) -> Iterator:
    """Yield a task's batches, then call :func:`release_memory`, since the worker is reused across tasks."""
    yield from batches
    release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, multiplier in MIX_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string's bytes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_to_slots(strings: pa.Array, n_bits: int) -> np.ndarray:
    """Compute a fast ``n_bits``-bit hash of non-empty strings from their length and first and last eight bytes."""
    data, offsets = unpack_bytes(strings)
    ngrams = byte_ngrams(data)
    lengths = np.diff(offsets)
    (_, multiplier1), (_, multiplier2), _ = MIX_STEPS
    hashes = ngrams[offsets[:-1]] & (
        np.uint64(2**64 - 1)
        >> (8 * np.maximum(GRAM_BYTES - lengths, 0)).view(np.uint64)
    )
    long_rows = np.flatnonzero(lengths > GRAM_BYTES)
    hashes[long_rows] += (
        ngrams[offsets[long_rows + 1] - GRAM_BYTES] + lengths[long_rows].view(np.uint64)
    ) * multiplier2
    return (hashes * multiplier1 >> (64 - n_bits)).view(np.int64)


def byte_ngrams(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte n-gram starting at each position as an integer, zero-padded past the end."""
    padded = np.append(data, np.zeros(GRAM_BYTES, np.uint8))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array in which each element holds the raw bytes of one row's values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply :func:`iter_bounded_slices` to the byte lengths of the texts."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each ``text`` column holds at most ``limit`` bytes, or a single oversized text."""
    for batch in with_memory_release(batches):
        for row_slice in iter_text_slices(batch["text"], limit):
            yield batch[row_slice]


def iter_utf8_windows(
    data: np.ndarray, limit: int = PART_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for consecutive windows of about ``limit`` bytes, aligned to UTF-8 character boundaries."""
    start = 0
    while start < len(data):
        end = next_char_boundary(data, start + limit)
        yield start, end
        start = end


def next_char_boundary(data: np.ndarray, position: int) -> int:
    """Return the first UTF-8 character boundary at or after ``position``, capped at the end of the data."""
    while position < len(data) and data[position] & 0xC0 == 0x80:
        position += 1
    return min(position, len(data))


def concat_ragged_arrays(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``(values, offsets)`` pairs into a single ragged array."""
    values, offsets = zip(*parts)
    return np.concatenate(values), lengths_to_offsets(
        np.concatenate(list(map(np.diff, offsets)))
    )


def is_visible_ascii(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters, digits or punctuation."""
    return data - np.uint8(ord("!")) <= ord("~") - ord("!")
