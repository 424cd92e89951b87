"""Tests for penalty sweeps when the catalogue is too large to broadcast or has many (genres, year) combinations."""

from __future__ import annotations

import pytest

from starfit.operators import moments
from starfit.operators.evaluation import rmse_by_model
from starfit.operators.rating_models import fit_variants
from starfit.operators.tuning import PenaltyScorer, tuning_curves
from starfit.runtime import BROADCAST_BYTES, HOT_KEY_ROWS, materialize
from tests.plan_audit import recorded_plans
from tests.support import assert_same_rows, collect_sorted_rows, settings


def test_popular_movies_are_joined_to_ratings_after_shuffle(spark):
    title_expr = "concat('A (', 1990 + id % 3, ')') AS title"
    movies_df = spark.range(2, 200).selectExpr(
        "id AS movie_id", title_expr, "nullif(string(id % 4), '0') AS genres"
    )
    user_expr = "IF(id % 3 = 0, 0, id % 301) AS user_id"
    movie_expr = "IF(id % 5 = 0, id DIV 5 % 210, id % 11) AS movie_id"
    ratings_df = spark.range(4000).selectExpr(
        "id", user_expr, movie_expr, "double(id % 13) AS rating"
    )
    train_df = ratings_df.where("id < 3000 AND user_id < 290 AND movie_id < 190")
    holdout_df = ratings_df.where("id >= 3000")
    expected = tuning_curves(train_df, holdout_df, movies_df, grid=[0, 5]).toArrow()
    with settings(
        spark, {BROADCAST_BYTES: "3000", HOT_KEY_ROWS: "25"}
    ), recorded_plans() as plans:
        assert_same_rows(
            tuning_curves(train_df, holdout_df, movies_df, grid=[0, 5]), expected
        )
    (plan,) = [plan for plan in plans if "user_effects" in plan]
    cached_relations = [
        line for line in plan.splitlines() if "InMemoryRelation" in line
    ]
    assert cached_relations and not any("genres#" in line for line in cached_relations)


def test_wide_totals_are_aggregated_by_genres_and_year_separately(spark, monkeypatch):
    title_expr = "concat('A (', 1980 + id DIV 30, ')') AS title"
    movies_df = spark.range(900).selectExpr(
        "id AS movie_id", title_expr, "nullif(string(id % 30), '0') AS genres"
    )
    ratings_df = spark.range(4000).selectExpr(
        "id", "id % 301 AS user_id", "id % 910 AS movie_id", "id % 13 / 2 AS rating"
    )
    train_df = ratings_df.where("id < 3000")
    holdout_df = ratings_df.where("id >= 3000")
    materialized_dfs = []
    monkeypatch.setattr(
        moments,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    scores = collect_sorted_rows(
        PenaltyScorer(train_df, holdout_df, movies_df).score(
            [(0, 0, 0, 0), (5, 5, 5, 5)]
        )
    )
    model = fit_variants(train_df, movies_df, {"plain": (0,) * 4, "shrunk": (5,) * 4})
    expected = collect_sorted_rows(
        rmse_by_model(
            model.predict(holdout_df), {name: name for name in model.variants}
        )
    )
    assert [row[1:] for row in scores] == [
        (1000, pytest.approx(row[-1], abs=1e-12)) for row in expected
    ]
    assert materialized_dfs[0].where("totals[0] IS NOT NULL").count() == 2 * (30 + 31)
