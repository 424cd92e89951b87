"""Tests for residual diagnostics edge cases and the error bounds of approximate results."""

from __future__ import annotations

import numpy as np
import pytest

from starfit.operators import diagnostics, profiling
from starfit.plans import accuracy, profile, residuals
from starfit.plans.common_sql import RATED_AT, IS_USABLE
from starfit.plans.residuals_sql import BASELINE_RESIDUALS
from starfit.runtime import inline_table
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql, sample_tables_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_tables_dir("sf0.01") if request.param == "sample" else awkward_dir


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 0.5, 1, 2], [(0, 0, 2), (1, 1, 1), (2, 2, 1)]),
        ([-1, 3, None], [(0, -1, 1), (1, 1, 0), (2, 3, 1)]),
        ([1, 1 + 1e-12], [(0, 1, 2)]),
    ],
)
def test_histogram_bins_are_right_closed_and_kept_when_empty(spark, values, expected):
    df = inline_table(spark, [(value,) for value in values], "residual double")
    assert collect_sorted_rows(diagnostics.histogram(df, n_bins=3)) == expected


def test_residual_trend_handles_single_row_and_zero_variance_groups(spark):
    df = inline_table(
        spark,
        [("lone", 0.75), (None, -0.5), (None, -0.5)],
        "genres string, residual double",
    )
    assert collect_sorted_rows(diagnostics.residual_trend(df, "genres")) == [
        (None, 2, -0.5, 0.0, None, False),
        ("lone", 1, 0.75, None, None, True),
    ]
    assert collect_sorted_rows(diagnostics.residual_trend_by_genres(df))[1] == (
        "lone",
        2,
        1,
        0.75,
        1000.0,
        0.001,
        True,
    )


def test_approx_matrix_density_is_close_to_exact_cumulative_counts(spark, data_dir):
    ratings = run_sql(
        data_dir,
        f"SELECT user_id, movie_id, year({RATED_AT}) AS year FROM ratings WHERE {IS_USABLE}",
    )
    ratings = ratings.to_pandas().dropna()
    result = profile.approx_matrix_density(spark, data_dir).collect()
    assert sorted(row.rating_year for row in result) == sorted(ratings.year.unique())
    for row in result:
        ratings_to_date = ratings[ratings.year <= row.rating_year]
        assert row.n_ratings == len(ratings_to_date)
        assert row.n_users == pytest.approx(ratings_to_date.user_id.nunique(), rel=0.03)
        assert row.n_movies == pytest.approx(
            ratings_to_date.movie_id.nunique(), rel=0.03
        )
        assert row.density_pct == pytest.approx(
            100 * row.n_ratings / (row.n_users * row.n_movies)
        )


def test_approx_quantiles_are_observed_residuals_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT year, list(residual ORDER BY residual) FROM {BASELINE_RESIDUALS} GROUP BY year",
    )
    residuals_by_year = dict(zip(*exact.to_pydict().values()))
    result = residuals.approx_residual_quantiles(spark, data_dir).collect()
    assert {row.year: row.n_ratings for row in result} == {
        year: len(values) for year, values in residuals_by_year.items()
    }
    for row in result:
        rank_tolerance = 0.001 * row.n_ratings + 1
        for name, probability in diagnostics.QUANTILES.items():
            n_below, n_at_or_below = np.searchsorted(
                residuals_by_year[row.year], [row[name] - 1e-9, row[name] + 1e-9]
            )
            assert n_below < n_at_or_below
            assert (
                n_below + 1 - rank_tolerance
                <= probability * row.n_ratings
                <= n_at_or_below + rank_tolerance
            )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_bootstrap_interval_matches_normal_approximation(spark, scale):
    train = brute_force.load_valid_ratings(sample_tables_dir(scale), "ratings")
    holdout = brute_force.filter_known_ids(
        train,
        brute_force.load_valid_ratings(sample_tables_dir(scale), "holdout_ratings"),
    )
    errors = holdout.rating - brute_force.predict(train, holdout, [5] * 4)
    rmse = brute_force.rmse(errors)
    margin_of_error = 1.96 * (errors**2).std() / (2 * rmse) / np.sqrt(len(errors))

    result = accuracy.rmse_bootstrap_interval(spark, sample_tables_dir(scale)).first()
    assert (result.n_scored, result.rmse) == (
        len(errors),
        pytest.approx(rmse, abs=1e-12),
    )
    assert (result.rmse_low, result.rmse_high) == pytest.approx(
        (rmse - margin_of_error, rmse + margin_of_error), abs=0.2 * margin_of_error
    )
    assert result.surely_meets_target == (result.rmse_high <= 0.8649)


def test_density_warns_when_cell_count_overflows(spark):
    with pytest.warns(RuntimeWarning, match=f"n_cells is {2**64}"):
        row = profiling.density_from_counts(spark, 2**40, 2**32, 2**32).first()
    assert (row.n_cells, row.cells_per_rating) == (None, 2**24)
