"""Read and write token ids as range-coded blocks that can be verified and decoded independently.

A token directory contains two Parquet tables, so that Spark can commit it safely on any file system:

``blocks``
    Files and rows are sorted by ascending document id. Each row is one block of whole documents:
    ``part`` (its file), ``offset`` (the number of preceding tokens in that part), ``doc_ids``,
    ``lengths``, ``vocabulary_size``, ``code`` (see :mod:`range_coder`), ``block_crc32`` (a checksum of
    all of these), and ``ids_crc32`` (a checksum of the decoded ids).
``parts``
    ``part, part_start, n_tokens``: the number of tokens before and within each part. This table is
    written last, so it also serves as the completion marker.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starfit.errors import IncompleteOutputError
from starfit.llm import range_coder
from starfit.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    split_batches,
    with_memory_release,
    configure_arrow_batch_size,
)
from starfit.llm.corpus import Corpus, valid_utf8_text
from starfit.llm.piece_cache import ID_TYPE
from starfit.llm.tokenizing import LibraryTokenizer
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_running_total
from starfit.operators.skew import NO_SKEW
from starfit.sources.files import require_input

BLOCK_TOKENS = 2**22
PART_BYTES = 2**28
TOKENIZER_BATCH_BYTES = 2**19

BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "vocabulary_size": pa.int32(),
        "code": pa.binary(),
        "block_crc32": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
TOKEN_COUNT_SQL = "aggregate(lengths, 0L, (total, length) -> total + length)"

# Blocks are large and incompressible, so store them uncompressed with only a few per row group.
BLOCK_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize ``doc_id, text``, append ``end_id`` to each document, and write a new token directory at ``path``.

    ``tokenizer_file`` is a local file in the ``tokenizers`` library's format; executors do not need a copy.
    A block is flushed after the document that brings it to ``block_tokens``, so a very long text produces
    an oversized block. A null or empty text encodes to just ``end_id``, and invalid UTF-8 is replaced with
    U+FFFD. Duplicate rows count as one document and null ids sort last (see :class:`Corpus`), other
    columns are ignored, and empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    corpus_df = Corpus.of(docs).select(F.col("doc_id").cast("long"), "text")
    n_bytes = corpus_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_cores = spark.sparkContext.defaultParallelism
    n_parts = n_cores * max(1, ceil(n_bytes / PART_BYTES / n_cores))
    sorted_docs = (
        corpus_df.repartitionByRange(n_parts, "key")
        .sortWithinPartitions("key")
        .withColumn("text", valid_utf8_text())
    )
    encoder = partial(
        _encode_partition, Path(tokenizer_file).read_text("utf-8"), end_id, block_tokens
    )
    sorted_docs.mapInArrow(encoder, from_arrow_schema(BLOCK_SCHEMA)).write.options(
        **BLOCK_WRITE_OPTIONS
    ).parquet(f"{path}/blocks")

    part_sizes = (
        _read_blocks(spark, path)
        .groupBy("part")
        .agg(F.expr(f"sum({TOKEN_COUNT_SQL}) AS n_tokens"))
    )
    part_ends = add_running_total(part_sizes, ["part"], "n_tokens", "end")
    part_ends.selectExpr(
        "part", "end - n_tokens AS part_start", "n_tokens"
    ).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` from a token directory.

    ``ids`` holds little-endian unsigned 32-bit integers, and ``start`` is the total number of tokens in
    all earlier documents. A missing or corrupt block raises an error.
    """
    blocks = _read_blocks(spark, path)
    parts = spark.read.schema("part int, part_start long, n_tokens long").parquet(
        require_input(spark, f"{path}/parts")
    )
    if (
        blocks.selectExpr(f"sum({TOKEN_COUNT_SQL})").first()[0]
        != parts.selectExpr("sum(n_tokens)").first()[0]
    ):
        raise IncompleteOutputError(f"{path} has lost some of its blocks.")
    blocks_with_starts = Lookup.measure(parts.drop("n_tokens"), "part").attach(
        blocks, "inner", NO_SKEW
    )
    return blocks_with_starts.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(
        require_input(spark, f"{path}/blocks")
    )


def _encode_partition(
    definition: str, end_id: int, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = LibraryTokenizer(definition)
    offset = 0
    vocabulary_size = max(tokenizer.vocabulary_size, end_id + 1)
    for doc_ids, lengths, ids in _tokenize_into_blocks(
        tokenizer, end_id, block_tokens, batches
    ):
        block = {
            "part": TaskContext.get().partitionId(),
            "offset": offset,
            "doc_ids": doc_ids,
            "lengths": lengths,
            "vocabulary_size": vocabulary_size,
            "code": range_coder.encode(ids, vocabulary_size),
            "ids_crc32": zlib.crc32(ids),
        }
        yield pa.RecordBatch.from_pylist(
            [block | {"block_crc32": _block_checksum(block)}], BLOCK_SCHEMA
        )
        offset += len(ids)


def _tokenize_into_blocks(
    tokenizer: LibraryTokenizer,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, list[int], np.ndarray]]:
    doc_ids = []
    lengths = []
    ids = bytearray()
    end_token = np.array(end_id, ID_TYPE).tobytes()
    for batch in split_batches(batches, TOKENIZER_BATCH_BYTES):
        encoded = pack_bytes(*tokenizer.encode(batch["text"]))
        for doc_id, doc_tokens in zip(batch["doc_id"].to_pylist(), encoded.to_pylist()):
            doc_ids.append(doc_id)
            lengths.append(len(doc_tokens) // ID_TYPE.itemsize + 1)
            ids += doc_tokens + end_token
            if len(ids) >= block_tokens * ID_TYPE.itemsize:
                yield doc_ids, lengths, np.frombuffer(ids, ID_TYPE)
                doc_ids, lengths, ids = [], [], bytearray()
    if lengths:
        yield doc_ids, lengths, np.frombuffer(ids, ID_TYPE)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in with_memory_release(batches):
        for block in batch.to_pylist():
            block_label = (
                f"The block at offset {block['offset']} of part {block['part']}"
            )
            if _block_checksum(block) != block["block_crc32"]:
                raise ValueError(f"{block_label} is damaged.")
            offsets = lengths_to_offsets(np.array(block["lengths"]))
            ids = range_coder.decode(
                block["code"], offsets[-1], block["vocabulary_size"]
            )
            if zlib.crc32(ids) != block["ids_crc32"]:
                raise ValueError(
                    f"{block_label} does not decode to the ids that were written."
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["part_start"] + block["offset"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_bytes(ids, offsets),
                }
            )


def _block_checksum(block: dict) -> int:
    header = json.dumps(
        [
            block[name]
            for name in ("part", "offset", "doc_ids", "lengths", "vocabulary_size")
        ]
    )
    return zlib.crc32(block["code"], zlib.crc32(header.encode()))
