"""Serialization of narrow rows into compressed Arrow blobs, which are much cheaper to shuffle and cache."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

# Approximate number of rows that a task buffers before serializing them.
CHUNK_ROWS = 2**19

# The modulus and multiplier of a Lehmer generator (Fishman and Moore, 1986).
MODULUS, MULTIPLIER = 2**31 - 1, 950_706_376


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(blobs: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more Arrow IPC blobs and concatenate them into a single table."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = (
        pa.ipc.open_stream(blob.as_buffer(), options=options).read_all()
        for blob in blobs
    )
    return pa.concat_tables(tables).combine_chunks()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``CHUNK_ROWS`` rows, preserving row order."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def hash_partition(ids: np.ndarray | Column, n_partitions: int) -> np.ndarray | Column:
    """Hash 64-bit ids evenly into ``n_partitions`` partitions, with identical results in Spark and NumPy."""
    return (ids % MODULUS + MODULUS) * MULTIPLIER % MODULUS % n_partitions


def stable_argsort(labels: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort labels in the range [0, 2^31).

    Sorting packed label and index values is several times faster than ``argsort``.
    """
    return np.sort(labels.astype(np.int64) << 32 | np.arange(len(labels))) & 0xFFFFFFFF


def group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct label to the indices where it occurs. Labels must be small non-negative integers."""
    groups = np.split(stable_argsort(labels), np.cumsum(np.bincount(labels)))
    return {label: indices for label, indices in enumerate(groups) if len(indices)}
