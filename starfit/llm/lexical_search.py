"""Top-k lexical search with BM25, using integer scores so that floating-point rounding cannot affect the ranking.

Documents are scanned once to build a segmented forward index that omits nearly all terms absent from the query
items. Each batch of items then searches the segments that could improve its top-k results (see :mod:`segment_search`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.llm.arrays import (
    PART_BYTES,
    hash_to_slots,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    offsets_to_row_indices,
    is_run_start,
    split_batches,
    iter_text_slices,
    unpack_bytes,
    configure_arrow_batch_size,
)
from starfit.llm.corpus import Corpus, ticket, valid_utf8_text
from starfit.llm.dual_tree import SparseRows
from starfit.llm.segment_search import ForwardIndex, search_top_k
from starfit.operators.joins import Lookup
from starfit.runtime import materialize_with_aggregates

SEGMENT_BYTES = 2**22
BATCH_TERMS = 2**17

# Item terms are hashed into a bitmap of 2**FILTER_BITS bits. Only the bitmap is broadcast, not the terms.
FILTER_BITS = 22

IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

ITEM_TERM_SCHEMA = "item long, term string, count int, slot long"
SEGMENT_SCHEMA = (
    "keys array<long>, lengths array<long>, offsets array<long>, "
    "vocabulary array<string>, holders array<long>, terms array<int>, counts array<int>"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer for a corpus of ``n_documents`` non-empty documents with ``n_terms`` total term occurrences."""

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return F.floor(
            1000 * F.log(float(2 * self.n_documents + 2) / (2 * doc_freq + 1))
        )

    def impacts(
        self, term_freqs: np.ndarray, offsets: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequency of each posting, in millionths."""
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * self.n_documents)
            // max(self.n_terms, 1)
        )
        length_norms = np.repeat(
            self.k1_tenths * (100 - self.b_percent + relative_lengths.astype(np.int64)),
            np.diff(offsets),
        )
        term_freqs = term_freqs.astype(np.int64)
        return (10**9 * term_freqs // (1000 * term_freqs + length_norms)).astype(
            np.int32
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    segment_bytes: int = SEGMENT_BYTES,
    batch_terms: int = BATCH_TERMS,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for the top ``k`` documents (``doc_id, text``) per item (``item_id, text``).

    Texts are tokenized in full, regardless of length, into runs of ASCII letters, digits and non-ASCII characters.
    Only A-Z is lowercased. A score is the sum of :meth:`Bm25.weight` times :meth:`Bm25.impacts` over the item's
    terms, including repeats. Only positive scores are ranked, and ties go to the smaller ID.

    Texts that are null or have no terms never match. In both tables, duplicate rows count once, a null ID
    sorts last (see :class:`Corpus`) and other columns are ignored. Empty input gives empty output.
    ``segment_bytes`` and ``batch_terms`` bound per-task memory and do not change the result.
    """
    if (
        min(k, segment_bytes, batch_terms) < 1
        or k1_tenths < 0
        or not 0 <= b_percent <= 100
    ):
        raise ValueError(
            "k and the sizes must be positive, k1 cannot be negative, and b is a percentage."
        )
    configure_arrow_batch_size(docs.sparkSession)
    corpus = Corpus.of(docs)
    item_corpus = Corpus.of(items, "item_id")
    item_terms = item_corpus.select(valid_utf8_text().alias("text")).mapInArrow(
        _extract_item_terms, ITEM_TERM_SCHEMA
    )
    item_terms, (n_item_terms,) = materialize_with_aggregates(item_terms, ["count(1)"])
    build_index = partial(
        _build_segments, _build_slot_filter(item_terms), segment_bytes
    )
    size_exprs = (
        "size(array_remove(lengths, 0L))",
        "aggregate(lengths, 0L, (a, b) -> a + b)",
        "size(terms) + size(keys)",
    )
    segments, (n_segments, n_documents, n_terms, n_postings) = (
        materialize_with_aggregates(
            corpus.select(valid_utf8_text().alias("text")).mapInArrow(
                build_index, SEGMENT_SCHEMA
            ),
            [
                "count(1)",
                *(f"coalesce(sum({size_expr}), 0)" for size_expr in size_exprs),
            ],
        )
    )
    scorer = Bm25(n_documents, n_terms, k1_tenths, b_percent)
    weights = _weights(item_terms, segments, scorer)
    n_batches = ceil(n_item_terms / batch_terms) or 1
    forward_index = ForwardIndex(segments.drop("holders"), n_segments, n_postings)
    top_k = search_top_k(forward_index, scorer.impacts, weights, n_batches, k)
    ranked = corpus.with_ids(item_corpus.with_ids(top_k, item_id="item"), doc_id="key")
    return ranked.select("item_id", "rank", "doc_id", "score")


def _build_slot_filter(item_terms: DataFrame) -> np.ndarray:
    bitmap_words = (
        item_terms.groupBy(F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(2**FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap


def _weights(item_terms: DataFrame, segments: DataFrame, scorer: Bm25) -> DataFrame:
    """Return ``item, term, weight`` for the item terms that occur in the corpus and have a positive IDF."""
    doc_freqs = segments.selectExpr(
        "inline(arrays_zip(vocabulary, holders)) AS (term, holders)"
    )
    idf = (
        doc_freqs.groupBy("term")
        .agg(scorer.weight(F.sum("holders")).alias("rarity"))
        .where("rarity > 0")
    )
    weighted = Lookup.build(idf, "term").attach(item_terms, "inner")
    return weighted.selectExpr("item", "term", "count * rarity AS weight")


def _extract_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        vocabulary, counts = _count_terms(*_terms(batch["text"]))
        terms = vocabulary.take(counts.terms)
        items = batch["key"].take(offsets_to_row_indices(counts.offsets))
        slots = hash_to_slots(terms, FILTER_BITS)
        yield pa.record_batch(
            {"item": items, "term": terms, "count": counts.values, "slot": slots}
        )


def _build_segments(
    marks: np.ndarray, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment, filtering terms by the ``marks`` bitmap. False positives from hash collisions are harmless."""
    is_slot_set = np.unpackbits(
        marks.astype("<i8").view(np.uint8), bitorder="little"
    ).view(bool)
    for batch in split_batches(batches, segment_bytes):
        terms, offsets = _terms(batch["text"])
        passes_filter = np.zeros(len(terms), bool)
        for chunk in iter_text_slices(terms, PART_BYTES):
            passes_filter[chunk] = is_slot_set[hash_to_slots(terms[chunk], FILTER_BITS)]
        vocabulary, counts = _count_terms(
            terms.filter(passes_filter), lengths_to_offsets(passes_filter)[offsets]
        )
        columns = {
            "keys": batch["key"],
            "lengths": np.diff(offsets),
            "offsets": counts.offsets,
            "vocabulary": vocabulary,
            "holders": np.bincount(counts.terms),
            "terms": counts.terms,
            "counts": counts.values,
        }
        yield pa.record_batch(
            {
                name: pack_lists(values, np.array([0, len(values)]))
                for name, values in columns.items()
            }
        )


def _terms(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Tokenize texts into a flat array of terms and the offset of each text's first term."""
    data, offsets = unpack_bytes(pc.ascii_lower(texts))
    in_term = np.append(IS_TERM_BYTE[data], False)
    is_boundary = np.append(True, in_term[1:] != in_term[:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    is_term = in_term[boundaries[:-1]]
    return pack_bytes(data, boundaries).filter(is_term).view(
        pa.string()
    ), np.searchsorted(boundaries[:-1][is_term], offsets)


def _count_terms(
    terms: pa.StringArray, offsets: np.ndarray
) -> tuple[pa.StringArray, SparseRows]:
    """Return the vocabulary and a sparse matrix of term frequencies, with one row per text."""
    encoded = terms.dictionary_encode()
    postings, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    starts = np.searchsorted(postings, np.arange(len(offsets)) << 32)
    return encoded.dictionary, SparseRows(
        starts, postings.astype(np.int32), counts.astype(np.int32)
    )
