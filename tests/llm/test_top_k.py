"""Tests that top-k search with block-max pruning matches brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starfit.llm import top_k
from starfit.llm.block_max import BlockMaxIndex
from starfit.llm.top_k import find_nearest_vectors, quantize_vector
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    rows, results = [
        (i, vector) for i, vector in rows if vector is not None and None not in vector
    ], []
    for query_id, query in rows:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id
        )
        if query_id % query_stride == 0:
            results += [
                (query_id, rank, i, -score)
                for rank, (score, i) in enumerate(scores[:k], 1)
            ]
    return results


def test_handles_ties_and_duplicate_vectors_across_many_tiles(spark):
    rng = random.Random(0)
    rows = [
        (i, [1, -2, 2] if i % 3 == 0 else rng.choices(range(-2, 3), k=3))
        for i in range(-20, 400)
    ]
    vectors = documents(spark, rows, SCHEMA)
    is_query = F.col("vec_id") % 5 == 0
    neighbors_df = find_nearest_vectors(
        vectors, is_query, k=7, block_rows=4, segment_cells=300, batch_cells=90
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(rows, 5, 7)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    vectors = [
        [1, 2],
        None,
        [],
        [3],
        [None, 1],
        [-1, -1, 5],
        [0, 0],
        [2**31, 2**30 + 1],
        [2**31, 3],
        [1] * 5000,
    ]
    rows = list(enumerate(vectors))
    assert collect_sorted_rows(
        find_nearest_vectors(documents(spark, rows, SCHEMA), F.lit(True), 20)
    ) == brute_force_top_k(rows, 1, 20)


def test_handles_null_and_duplicate_ids(spark):
    vectors = documents(
        spark, [(1, [1]), (1, [1]), (None, [2]), (2, [2]), (2, [5])], SCHEMA
    )
    assert collect_sorted_rows(
        find_nearest_vectors(vectors, F.col("vec_id") == 1, 5)
    ) == [(1, 1, 2, 5), (1, 2, 2, 2), (1, 3, None, 2)]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_nearest_vectors(documents(spark, [], SCHEMA), F.lit(True), 3).collect()
        == []
    )


def test_quantize_vector_floors_values_and_returns_null_for_non_finite_input(spark):
    vectors = [[0.5, -0.001], None, [None], [float("nan")], [float("-inf")], []]
    df = documents(spark, enumerate(vectors), "vec_id long, embedding array<float>")
    quantized = [
        vector
        for _, vector in collect_sorted_rows(
            df.select("vec_id", quantize_vector("embedding", 64))
        )
    ]
    assert quantized == [[32, -1], *[None] * 4, []]


def test_upper_bounds_prune_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-50, 50, (100, 16)), 40, axis=0) + rng.integers(
        -2, 3, (4000, 16)
    )
    index = BlockMaxIndex(vectors, 8)
    *_, scores = index.search(vectors[::400], 10)
    assert np.array_equal(
        np.sort(scores.reshape(10, 10)), np.sort(vectors[::400] @ vectors.T)[:, -10:]
    )
    assert index.n_blocks_scored < 10 * 500 / 20


def test_min_score_excludes_lower_scores_but_keeps_ties():
    index = BlockMaxIndex(np.array([[5], [1], [3], [3], [4]]), 2)
    results = index.search(np.array([[1], [1], [1]]), 3, pa.array([4, None, 6]))
    assert list(zip(*results)) == [
        (0, 0, 5),
        (0, 4, 4),
        (1, 0, 5),
        (1, 4, 4),
        (1, 2, 3),
    ]


@pytest.fixture
def n_parcels(monkeypatch):
    """Record the number of (segment, query batch) pairs in each search pass."""
    counts = []
    original_visit = top_k._TopKSearch._visit

    def counting_visit(search, segments, segment_batches):
        counts.append(segment_batches.count())
        return original_visit(search, segments, segment_batches)

    monkeypatch.setattr(top_k._TopKSearch, "_visit", counting_visit)
    return counts


def test_clustered_queries_skip_most_segments(spark, as_if_large, n_parcels):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-50, 50, (70, 16)), 30, axis=0) + rng.integers(
        -2, 3, (2100, 16)
    )
    rows = list(enumerate(vectors.tolist()))
    is_query = F.col("vec_id") % 21 == 0
    neighbors_df = find_nearest_vectors(
        documents(spark, rows, SCHEMA),
        is_query,
        k=5,
        segment_cells=16 * 21,
        batch_cells=16 * 5,
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(rows, 21, 5)
    assert sum(n_parcels) < 100 * 20 / 3


def test_identical_vectors_search_only_the_first_segment(spark, n_parcels):
    rows = [(i, [200, -40_000]) for i in range(300)]
    neighbors_df = find_nearest_vectors(
        documents(spark, rows, SCHEMA), F.col("vec_id") % 7 == 0, k=3, segment_cells=40
    )
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(rows, 7, 3)
    assert n_parcels == [1, 0]
