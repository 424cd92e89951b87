"""Tests that dual-tree search produces the same ranking as brute-force BM25 scoring."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm import dual_tree, segment_search
from starfit.llm.arrays import lengths_to_offsets
from starfit.llm.dual_tree import DualTreeSearch, SparseRows
from starfit.llm.lexical_search import rank_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def terms_of(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def brute_force_bm25(
    texts: list, items: list, k: int, k1: int = 8, b: int = 75
) -> list[tuple]:
    term_counts = list(map(terms_of, texts))
    n_documents = sum(map(bool, term_counts))
    n_terms = sum(doc_terms.total() for doc_terms in term_counts)
    doc_freqs = Counter(term for doc_terms in term_counts for term in doc_terms)
    ranked = []

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = k1 * (100 - b + b * doc_terms.total() * n_documents // n_terms)
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            n * idf[t] * (10**9 * doc_terms[t] // (1000 * doc_terms[t] + length_norm))
            for t, n in query_terms.items()
            if doc_terms[t]
        )

    for item_id, query_terms in enumerate(map(terms_of, items)):
        top_k = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in enumerate(term_counts)
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return ranked


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
    )


def assert_finds_top_k(items: np.ndarray, texts: np.ndarray, k: int) -> DualTreeSearch:
    searcher = DualTreeSearch(
        to_sparse_rows(items), items.shape[1], np.ones(len(items), np.int64), k
    )
    for keys in np.array_split(np.arange(len(texts))[::-1], 2):
        searcher.search(to_sparse_rows(texts[keys]), keys)
    scores = items @ texts.T
    expected = [
        (i, j, item_scores[j])
        for i, item_scores in enumerate(scores)
        for j in np.argsort(-item_scores, kind="stable")[:k]
        if item_scores[j]
    ]
    assert sorted(zip(*searcher.results())) == sorted(expected)
    return searcher


def test_handles_edge_case_and_long_texts_in_documents_and_items(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
        "x" * 100_000,
        "ÉTÉ été Summer SUMMER",
        "a_b a-b 0x1F",
        generate_text(2, 30),
    ]
    ranked_df = rank_documents(
        documents(spark, enumerate(texts)),
        documents(spark, enumerate(texts), ITEM_SCHEMA),
    )
    assert collect_sorted_rows(ranked_df) == brute_force_bm25(texts, texts, 10)


def test_handles_ties_and_skew_across_waves_partitions_and_batches(spark, as_if_large):
    texts = [
        generate_text(0 if i % 3 == 0 else i, 40 if i % 3 == 0 else 5 + i % 60)
        + " everywhere"
        for i in range(600)
    ]
    items = [*(generate_text(seed, 12) for seed in range(30)), "everywhere", "nowhere"]
    input_dfs = documents(spark, enumerate(texts)), documents(
        spark, enumerate(items), ITEM_SCHEMA
    )
    ranked_df = rank_documents(
        *input_dfs, k=4, k1_tenths=12, b_percent=40, segment_bytes=1500, batch_terms=120
    )
    assert collect_sorted_rows(ranked_df) == brute_force_bm25(texts, items, 4, 12, 40)


def test_items_are_not_shuffled_to_segments_of_other_topics(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_visit = segment_search._visit
    pair_fractions = []

    def generate_topic_text(topic: int, n_words: int) -> str:
        return " ".join(
            ["the", *(f"t{topic}w{word}" for word in rng.integers(10, 60, n_words))]
        )

    def visit_spy(segments, item_batches, *args):
        n_pairs = sum(
            len(batch.segments) * len(set(batch.item))
            for batch in item_batches.collect()
        )
        pair_fractions.append(n_pairs / (segments.count() * len(items)))
        return original_visit(segments, item_batches, *args)

    monkeypatch.setattr(segment_search, "_visit", visit_spy)
    monkeypatch.setattr(segment_search, "WAVE_GROWTH", 16)
    texts = [generate_topic_text(i // 160, 20) for i in range(1280)]
    items = [generate_topic_text(topic, 6) for topic in range(8)]
    input_dfs = documents(spark, enumerate(texts)).orderBy("doc_id"), documents(
        spark, enumerate(items), ITEM_SCHEMA
    )
    ranked_df = rank_documents(*input_dfs, k=3, segment_bytes=1230, batch_terms=4)
    assert collect_sorted_rows(ranked_df) == brute_force_bm25(texts, items, 3)
    assert len(pair_fractions) == 2 and sum(pair_fractions) < 1 / 4


@pytest.mark.parametrize("n_segments", [1, 32, 33, 40_000])
def test_each_segment_belongs_to_exactly_one_wave(spark, n_segments):
    wave_count_expr = " + ".join(
        f"int({is_in_wave})" for _, is_in_wave in segment_search._plan_waves(n_segments)
    )
    assert (
        spark.range(n_segments).toDF("place").where(f"{wave_count_expr} != 1").isEmpty()
    )


def test_each_cogroup_runs_in_a_separate_task(spark):
    def extract_group_key(left: pa.Table, _: pa.Table):
        yield left.select(["pile", "load"])[:1]

    df = spark.range(60).selectExpr("id % 5 AS pile", "id % 3 AS load")
    schema = pa.schema({"pile": pa.int64(), "load": pa.int64()})
    groups_df = segment_search._apply_cogrouped(
        df, df, {"pile": 5, "load": 3}, extract_group_key, schema
    )
    assert collect_sorted_rows(groups_df.selectExpr("spark_partition_id()", "*")) == [
        (task, *divmod(task, 3)) for task in range(15)
    ]


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(None, "tea"), (7, "tea"), (7, "tea"), (3, "milk"), (3, "tea")]
    )
    items = documents(spark, [(1, "Tea"), (1, "Tea"), (None, "milk")], ITEM_SCHEMA)
    assert collect_sorted_rows(rank_documents(docs, items).drop("score")) == [
        (None, 1, 3),
        (1, 1, 3),
        (1, 2, 7),
        (1, 3, None),
    ]


@pytest.mark.parametrize(
    "texts, items", [([], ["tea"]), (["tea"], []), ([None, "?"], ["tea"])]
)
def test_returns_no_rows_when_nothing_matches(spark, texts, items):
    assert (
        rank_documents(
            documents(spark, enumerate(texts)),
            documents(spark, enumerate(items), ITEM_SCHEMA),
        ).collect()
        == []
    )


@settings(deadline=None, max_examples=100)
@given(
    st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 120), st.integers(1, 6)
)
def test_top_k_is_exact_for_any_tree_shape(seed, n_items, n_texts, k):
    rng = np.random.default_rng(seed)
    items, texts = (
        rng.integers(1, 4, (n, 12)) * (rng.random((n, 12)) < 0.2)
        for n in (n_items, n_texts)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dual_tree, "TREE_CELLS", 300)
        patch.setattr(dual_tree, "STEP_CELLS", 200)
        assert_finds_top_k(items, texts, k)


@settings(deadline=None, max_examples=50)
@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 120))
def test_returns_exactly_the_pairs_meeting_min_score(seed, n_items, n_texts):
    rng = np.random.default_rng(seed)
    items, texts = (
        rng.integers(1, 4, (n, 12)) * (rng.random((n, 12)) < 0.3)
        for n in (n_items, n_texts)
    )
    min_scores = rng.integers(1, 12, n_items)
    batches = DualTreeSearch(to_sparse_rows(items), 12, min_scores, 1).reaching(
        to_sparse_rows(texts), np.arange(n_texts)
    )
    expected = list(zip(*np.nonzero(items @ texts.T >= min_scores[:, None])))
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_score_bounds_prune_most_pairs_when_topics_differ():
    rng = np.random.default_rng(0)
    items, texts = (
        np.kron(np.eye(20, dtype=np.int64), rng.integers(1, 99, (n, 8)))
        for n in (8, 200)
    )
    searcher = assert_finds_top_k(rng.permutation(items), rng.permutation(texts), 5)
    assert searcher.n_scored < len(items) * len(texts) / 15
