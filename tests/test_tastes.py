"""Tests for learned models: holdout accuracy on sample data and brute-force checks of deterministic results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from starfit.collaborative.matrix import PAIR_KEY
from starfit.operators.new_movies import predict_mean_ratings
from tests import brute_force
from tests.brute_force import rmse
from tests.support import run_sql, settings


def split_user_movie_factors(
    factors: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    return tuple(
        factors[factors.factor == factor].set_index("level_id").sort_index()
        for factor in ("user", "movie")
    )


def predict_all_pairs(factors: pd.DataFrame, global_mean: float) -> pd.DataFrame:
    users, movies = split_user_movie_factors(factors)
    effects = users.effect.to_numpy()[:, None] + movies.effect.to_numpy()
    return pd.DataFrame(
        global_mean + effects + np.stack(users.taste) @ np.stack(movies.taste).T,
        users.index,
        movies.index,
    )


def at(matrix: pd.DataFrame, pairs: pd.DataFrame) -> np.ndarray:
    return matrix.to_numpy()[
        matrix.index.get_indexer(pairs.user_id),
        matrix.columns.get_indexer(pairs.movie_id),
    ]


def assert_recommends_top_unrated(
    recommendations: pd.DataFrame, factors: pd.DataFrame, data_dir: str
) -> None:
    train = brute_force.load_valid_ratings(data_dir, "ratings")
    unrated_scores = predict_all_pairs(factors, train.rating.mean()).where(
        brute_force.residual_matrix(train).isna()
    )
    unrated_scores = unrated_scores.loc[
        :,
        unrated_scores.columns.isin(
            run_sql(data_dir, "FROM movies")["movie_id"].to_numpy()
        ),
    ]
    top_scores = -np.sort(-unrated_scores.to_numpy(), axis=1)[:, :10]
    recommendations = recommendations.sort_values(["user_id", "place"])
    assert not recommendations.duplicated(PAIR_KEY).any()
    assert recommendations.movie_id.isin(unrated_scores.columns).all()
    np.testing.assert_array_equal(
        recommendations.place, np.nonzero(~np.isnan(top_scores))[1] + 1
    )
    np.testing.assert_allclose(
        recommendations.pred, top_scores[~np.isnan(top_scores)], atol=1e-8
    )
    np.testing.assert_allclose(
        recommendations.pred, at(unrated_scores, recommendations), atol=1e-8
    )


def test_rare_genre_affects_prediction_with_high_genre_cardinality(spark):
    genres_expr = (
        "CASE id WHEN 10002 THEN 'Unseen' ELSE concat('Genre ', id DIV 2) END AS genres"
    )
    movies_df = spark.range(10_003).selectExpr(
        "id AS movie_id", "'Untitled' AS title", genres_expr
    )
    ratings_df = spark.range(11_000).selectExpr(
        "least(id, 10000) AS movie_id", "IF(id < 10000, 2.5D, 5D) AS rating"
    )
    rare_pred, unseen_pred = (
        row.pred
        for row in predict_mean_ratings(ratings_df, movies_df)
        .orderBy("movie_id")
        .tail(2)
    )
    assert (rare_pred, unseen_pred) == pytest.approx((2.5 + 2.5 / 6, 2.5), abs=0.01)
