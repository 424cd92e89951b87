"""Tests for nearest neighbours, connected components, joint effects and SVD against dense, single-node references."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from starfit.collaborative.components import connected_components, compute_merge_paths
from starfit.collaborative.joint_effects import fit_joint_effects
from starfit.collaborative.spectrum import compute_truncated_svd
from starfit.errors import ConvergenceError
from starfit.plans import similarity_sql
from starfit.runtime import inline_table
from starfit.sources.tables import SourceTables
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_sorted_rows,
    run_sql,
    sample_tables_dir,
    settings,
)

CELL_SCHEMA = "user_id bigint, movie_id bigint, value double"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark, awkward_dir):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}):
        yield (
            awkward_dir if request.param == "awkward" else sample_tables_dir("sf0.001")
        )


def matrix_to_cells(spark, matrix: np.ndarray):
    observed_indices = zip(*np.nonzero(~np.isnan(matrix)))
    return inline_table(
        spark,
        [
            (int(user), int(movie), float(matrix[user, movie]))
            for user, movie in observed_indices
        ],
        CELL_SCHEMA,
    )


def assert_leading_singular_vectors(result: pd.DataFrame, matrix: np.ndarray) -> None:
    vectors = result.pivot(
        index="movie_id", columns="component", values="loading"
    ).to_numpy()
    singular_values = result.groupby("component").singular_value.first().to_numpy()
    expected = np.concatenate([np.linalg.svd(matrix, compute_uv=False), np.zeros(3)])[
        : min(3, matrix.shape[1])
    ]
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-8)
    np.testing.assert_allclose(
        np.linalg.norm(matrix @ vectors, axis=0), singular_values, atol=1e-6
    )
    np.testing.assert_allclose(singular_values, expected, rtol=0.005, atol=1e-6)


def verify_and_compute_recall(neighbours: pd.DataFrame, data_dir: str) -> float:
    """Check the neighbours' metrics against the exact SQL reference and return recall@10 across all users."""
    reference = run_sql(data_dir, similarity_sql.USER_SIMILARITIES).to_pandas()
    joined = neighbours.merge(
        reference,
        "left",
        ["user_id", "neighbour_id"],
        suffixes=("", "_true"),
        validate="1:1",
    )
    np.testing.assert_allclose(
        joined[["n_common", "similarity"]],
        joined[["n_common_true", "similarity_true"]],
        atol=2e-9,
    )
    np.testing.assert_array_equal(
        joined.place, joined.groupby("user_id").place_true.rank()
    )
    assert joined.place.max() == 10
    assert (
        neighbours.similarity.sum()
        > 0.8 * reference.similarity[reference.place <= 10].sum()
    )
    return (joined.place_true <= 10).sum() / (reference.place <= 10).sum()


def test_connected_components_handles_long_chains(spark):
    shuffled = random.Random(1).sample(range(1000, 1500), 500)
    edges = [*zip(range(999), range(1, 1000)), *zip(shuffled, shuffled[1:])]
    labels = dict(
        collect_sorted_rows(
            connected_components(inline_table(spark, edges, "a bigint, b bigint"))
        )
    )
    assert labels == {vertex: labels[vertex // 1000 * 1000] for vertex in range(1500)}
    assert labels[0] < 1000 <= labels[1000]


def test_sorting_by_merge_path_preserves_chain_locality(spark, as_if_large):
    shuffled = random.Random(2).sample(range(200), 200)
    paths = dict(
        collect_sorted_rows(
            compute_merge_paths(
                inline_table(spark, zip(shuffled, shuffled[1:]), "a bigint, b bigint")
            )
        )
    )
    first_half = set(sorted(paths, key=paths.get)[:100])
    assert len(paths) == 200 and len({path[0] for path in paths.values()}) == 1
    assert (
        sum(
            (a in first_half) != (b in first_half)
            for a, b in zip(shuffled, shuffled[1:])
        )
        < 12
    )


def test_joint_effects_fit_raises_if_not_converged(spark, awkward_dir):
    with pytest.raises(ConvergenceError):
        fit_joint_effects(SourceTables(spark, awkward_dir).history, max_iterations=1)


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(2, 30)),
        np.random.default_rng(2).normal(size=(9, 2)),
        np.zeros((4, 12)),
        np.diag([300.0, 2, 1.5, 1, *[0.5] * 20]),
    ],
    ids=["two users", "two movies", "all zero", "one dominant pattern"],
)
def test_truncated_svd_handles_degenerate_matrices(spark, matrix):
    assert_leading_singular_vectors(
        compute_truncated_svd(matrix_to_cells(spark, matrix), 3).toPandas(), matrix
    )
