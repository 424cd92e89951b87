"""Byte-level BPE encoding and decoding using a token ranks file. Requires no shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.llm.arrays import (
    PART_BYTES,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    iter_text_slices,
    with_memory_release,
    configure_arrow_batch_size,
)
from starfit.llm.corpus import valid_utf8_text
from starfit.llm.merging import PairMerger, merge_in_chunks
from starfit.llm.piece_cache import ID_TYPE, PieceCache
from starfit.llm.pretokenizer import Pretokenizer


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the ``text`` column and add the result as ``token_ids``.

    The ids match tiktoken's ordinary encoding with the :mod:`pretokenizer` pattern; on rank ties, the
    leftmost pair merges first. Null or empty text produces no tokens, and invalid UTF-8 bytes are
    treated as U+FFFD. Every row, including duplicates, is encoded independently and without truncation.
    An existing ``token_ids`` column is replaced and other columns are preserved. Empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "token_ids",
        encode_column(vocabulary, valid_utf8_text(), with_offsets=False)["ids"],
    )


def encode_column(
    vocabulary: Vocabulary, text: Column, with_offsets: bool = True
) -> Column:
    """Tokenize valid UTF-8 text into a struct of token ``ids`` and, optionally, their starting byte ``offsets``."""
    pretokenizer = Pretokenizer()
    field_names = ["ids", "offsets"] if with_offsets else ["ids"]

    def build_token_struct(ids: np.ndarray, row_offsets: np.ndarray) -> pa.StructArray:
        columns = [ids, vocabulary.offsets(ids, row_offsets)] if with_offsets else [ids]
        return pa.StructArray.from_arrays(
            [pack_lists(values.view(np.int32), row_offsets) for values in columns],
            field_names,
        )

    @F.arrow_udf(", ".join(f"{name} array<int>" for name in field_names))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, row_offsets in encode_batches(
            vocabulary, pretokenizer, with_memory_release(batches)
        ):
            yield build_token_struct(ids, row_offsets)

    return encode(text)


def encode_batches(
    vocabulary: Vocabulary, pretokenizer: Pretokenizer, batches: Iterable[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode a task's texts in slices, yielding the flat token ids and row offsets of each slice.

    Each slice covers at most ``PART_BYTES`` or a single oversized text, so memory does not grow with batch size.
    """
    cache = PieceCache(vocabulary.merge)
    for texts in batches:
        for row_slice in iter_text_slices(texts, PART_BYTES):
            yield cache.encode(*pretokenizer.split(texts[row_slice]))


def decode_column(
    vocabulary: Vocabulary, ids: Column | str, offsets: Column | str | None = None
) -> Column:
    """Apply :meth:`Vocabulary.decode` to a column of token ids."""

    @F.arrow_udf("binary")
    def decode(*columns: pa.Array) -> pa.Array:
        return vocabulary.decode(*columns)

    return decode(ids) if offsets is None else decode(ids, offsets)


def round_trip_digests(vocabulary: Vocabulary, text: Column) -> Column:
    """Encode and decode text for auditing, returning a struct of ``n_tokens, ids_sha256, decoded_sha256``.

    Spark runs both UDFs in one Python worker, which avoids serializing the ids to the JVM and back. ``text`` must
    be non-null, valid UTF-8, as returned by :func:`valid_utf8_text`. Empty text gives zero tokens and the digests of
    empty input. Rows are encoded independently and without truncation, with ties broken as in :func:`encode_texts`.
    """

    def hash_values(values: pa.BinaryArray) -> pa.Array:
        return pa.array(
            [sha256(value.as_buffer()).hexdigest() for value in values], pa.string()
        )

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def audit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in batches:
            ids, row_offsets = _flatten_lists(tokens.field("ids"))
            packed_ids = pack_bytes(ids.view(ID_TYPE), row_offsets)
            decoded = vocabulary.decode(*tokens.flatten())
            columns = {
                "n_tokens": np.diff(row_offsets),
                "ids_sha256": hash_values(packed_ids),
                "decoded_sha256": hash_values(decoded),
            }
            yield pa.record_batch(columns).to_struct_array()

    return audit(encode_column(vocabulary, text))


class Vocabulary:
    """A BPE vocabulary of ranked tokens. A token's rank is its id, and the lowest-ranked pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._sizes = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._merger = PairMerger(ranks, self._tokens)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a local file with one base64 token and its rank per line. The file is not needed on executors."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def offsets(self, ids: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return each token's byte offset within its text. ``row_offsets`` delimits each text's ids."""
        starts = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(self._sizes[ids], dtype=np.int32, out=starts[1:])
        starts[:-1] -= np.repeat(starts[row_offsets[:-1]], np.diff(row_offsets))
        return starts[:-1]

    def decode(
        self, ids: pa.ListArray, offsets: pa.ListArray | None = None
    ) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. A null list decodes to empty bytes.

        Raises an error on an unknown id. If the encoder's ``offsets`` are given, also raises when they
        differ from the recomputed offsets, which indicates a vocabulary mismatch.
        """
        flat_ids, row_offsets = _flatten_lists(ids)
        if offsets is not None and not np.array_equal(
            _flatten_lists(offsets)[0], self.offsets(flat_ids, row_offsets)
        ):
            raise ValueError(
                "These tokens do not lie at their offsets; were they made with another vocabulary?"
            )
        tokens = self._tokens.take(flat_ids)
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary.")
        return pc.binary_join(pack_lists(tokens, row_offsets), b"")

    def merge(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return each piece's token ids as packed ``ID_TYPE`` bytes. Pieces already in the vocabulary skip merging."""
        exact_match_ids = pc.index_in(pieces, self._tokens)
        merged = merge_in_chunks(
            self._merger, self._sizes, pieces.filter(exact_match_ids.is_null())
        )
        if len(merged) == len(pieces):
            return merged
        ids = pack_bytes(
            exact_match_ids.fill_null(0).to_numpy().astype(ID_TYPE),
            np.arange(len(pieces) + 1),
        )
        return pc.replace_with_mask(ids, exact_match_ids.is_null(), merged)


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
