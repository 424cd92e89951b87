"""Tests that iterative algorithms avoid reshuffling the ratings and clean up their shuffle files."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pytest
from starfit.operators.user_blocks import UserBlocks
from starfit.runtime import inline_table, materialize
from tests.support import collect_sorted_rows


def test_materialize_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    df = spark.range(1000).repartition(3)
    materialized_df = materialize(df)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert (
        collect_sorted_rows(materialized_df)
        == collect_sorted_rows(df)
        == [(i,) for i in range(1000)]
    )


def test_block_sums_match_dense_products_with_hot_user_and_rare_movies(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    matrix = (rng.random((100, 90)) < 0.06) * rng.normal(size=(100, 90))
    vectors = rng.normal(size=90)
    matrix[0], matrix[:, 0] = rng.normal(size=90), rng.normal(size=100)
    movie_ids = [(movie - 45) * 2**57 for movie in range(90)]
    nonzero_cells = [
        (int(user), movie_ids[movie], float(matrix[user, movie]))
        for user, movie in np.argwhere(matrix)
    ]
    cells_df = inline_table(
        spark, nonzero_cells, "user_id bigint, movie_id bigint, value double"
    )
    movies_df = inline_table(
        spark,
        zip(movie_ids, vectors[:, None].tolist()),
        "movie_id bigint, vector array<double>",
    )

    def compute_weighted_powers(entry, value):
        return (value * entry**power for power in range(5))

    with UserBlocks(cells_df) as blocks:
        result_df = blocks.there_and_back(
            movies_df,
            lambda entry, value: [entry * value],
            np.tanh,
            compute_weighted_powers,
            np.asarray,
        )
        result_ids, sums = zip(*collect_sorted_rows(result_df))
    assert (blocks.hot_users, list(result_ids)) == ([0], movie_ids)
    np.testing.assert_allclose(
        sums, matrix.T @ np.tanh(matrix @ vectors)[:, None] ** np.arange(5), atol=1e-12
    )
