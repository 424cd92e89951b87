"""Truncated SVD of a sparse matrix: its leading singular values and right singular vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.collaborative.matrix import compute_gram_matrix
from starfit.errors import ConvergenceError
from starfit.functions.seeded import seeded_vector
from starfit.functions.sql_text import array_sql, double, weighted_sum_sql
from starfit.operators.user_blocks import UserBlocks
from starfit.runtime import inline_table, materialize

RESULT_SCHEMA = "component int, movie_id bigint, singular_value double, loading double"

# Iterating on a few extra vectors makes the requested ones converge much faster.
OVERSAMPLING_VECTORS = 5

# A squared singular value below this fraction of the largest is numerically zero.
ZERO_TOLERANCE = 1e-7


def compute_truncated_svd(
    cells: DataFrame,
    n_components: int,
    tolerance: float = 0.02,
    seed: int = 1,
    max_iterations: int = 300,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``component, movie_id, singular_value, loading`` by subspace iteration from a seeded random basis.

    The vectors remain in a DataFrame with one row per movie; only their small Gram matrix is collected
    to the driver (Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Iteration stops
    when each vector's relative residual is below ``tolerance``, which bounds the relative error of its
    singular value by ``tolerance / 2``. ``like`` is passed to :class:`UserBlocks`.
    """
    with UserBlocks(cells.select("user_id", "movie_id", "value"), like) as blocks:
        movies = materialize(
            blocks.movie_sizes().select("movie_id", F.sqrt("n_cells").alias("weight"))
        )
        n_vectors = min(n_components + OVERSAMPLING_VECTORS, movies.count())
        rank = min(n_components, n_vectors)
        if not n_vectors:
            return inline_table(cells.sparkSession, [], RESULT_SCHEMA)
        initial_basis = F.transform(
            seeded_vector("movie_id", n_vectors, seed),
            lambda value: value * F.col("weight"),
        )
        basis = movies.select("movie_id", initial_basis.alias("basis"))
        for _ in range(max_iterations):
            images = blocks.there_and_back(
                basis, _scale_by_value, np.asarray, _scale_by_value, np.asarray
            )
            images = images.join(basis.hint("merge"), "movie_id")
            stacked = materialize(
                images.selectExpr("movie_id", "concat(basis, vector) AS vector")
            )
            gram = compute_gram_matrix(stacked, "vector", 2 * n_vectors)
            eigenvalues, rotation, image_norms = _rayleigh_ritz(gram, n_vectors)
            is_zero = eigenvalues <= ZERO_TOLERANCE * eigenvalues[0]
            if (
                is_zero | (image_norms**2 <= (1 + tolerance**2) * eigenvalues**2)
            )[:rank].all():
                return _build_components_df(
                    stacked, np.sqrt(eigenvalues[:rank]), rotation[:, :rank]
                )
            coefficients = _compute_next_basis(gram, eigenvalues, rotation, is_zero)
            basis = stacked.selectExpr(
                "movie_id", f"{_matmul_sql(coefficients)} AS basis"
            )
    raise ConvergenceError(
        f"Singular vectors are not within {tolerance} after {max_iterations} iterations."
    )


def _scale_by_value(*columns: np.ndarray) -> Iterator[np.ndarray]:
    *vector, value = columns
    return (value * entry for entry in vector)


def _rayleigh_ritz(
    gram: np.ndarray, n_vectors: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared singular values (descending), the Ritz vectors in basis coordinates, and their image norms."""
    whitening = _compute_whitening_matrix(gram[:n_vectors, :n_vectors])
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening.T @ gram[:n_vectors, n_vectors:] @ whitening
    )
    rotation = whitening @ eigenvectors[:, ::-1]
    squared_norms = np.diag(rotation.T @ gram[n_vectors:, n_vectors:] @ rotation)
    return eigenvalues[::-1].clip(0), rotation, np.sqrt(squared_norms.clip(0))


def _compute_next_basis(
    gram: np.ndarray, eigenvalues: np.ndarray, rotation: np.ndarray, is_zero: np.ndarray
) -> np.ndarray:
    """Return the coefficients that combine the basis and its image into the next orthonormal basis.

    Shifting by half the smallest eigenvalue damps the unwanted directions faster. Vectors in the
    null space are left unchanged, so the basis keeps full rank.
    """
    basis_coefficients = rotation * np.where(is_zero, 1.0, -eigenvalues[-1] / 2)
    coefficients = np.vstack([basis_coefficients, rotation * ~is_zero])
    return coefficients @ _compute_whitening_matrix(
        coefficients.T @ gram @ coefficients
    )


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the transform that orthonormalizes vectors with the given Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram))
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    return (
        scale[:, None] * eigenvectors / np.sqrt(eigenvalues.clip(np.finfo(float).eps))
    )


def _matmul_sql(matrix: np.ndarray) -> str:
    """Return SQL that multiplies the leading entries of the ``vector`` column by a small matrix."""
    return array_sql(weighted_sum_sql("vector", column) for column in matrix.T)


def _build_components_df(
    vectors: DataFrame, singular_values: np.ndarray, rotation: np.ndarray
) -> DataFrame:
    loadings = vectors.selectExpr(
        "movie_id", f"posexplode({_matmul_sql(rotation)}) AS (i, loading)"
    )
    values_sql = array_sql(map(double, singular_values))
    return loadings.selectExpr(
        "i + 1 AS component",
        "movie_id",
        f"get({values_sql}, i) AS singular_value",
        "loading",
    )
