"""Tests that only long-tail movies' ratings are shuffled by movie when the catalogue is too large to broadcast."""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import datetime, timedelta

import pytest

from starfit.operators.rating_models import (
    fit_movie_and_user,
    fit_variants,
    build_variants,
)
from starfit.plans import accuracy, fitting, maintenance, residuals, streams, study
from starfit.runtime import BROADCAST_BYTES, HOT_KEY_ROWS
from starfit.sources.model_store import load_model, save_model
from starfit.sources.store import Store
from starfit.sources.tables import SCHEMAS
from tests.support import assert_same_rows, settings, write_table

LOW_BROADCAST_SETTINGS = {
    BROADCAST_BYTES: "3000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

JOBS = [
    accuracy.effect_contributions,
    accuracy.model_gain_significance,
    accuracy.holdout_model_scores,
    fitting.training_residuals,
    accuracy.holdout_error_by_support,
    residuals.residuals_by_support,
    study.fit_score_diagnose,
    maintenance.release_model_update,
    study.study_report_figures,
    study.tune_refit_compare,
    fitting.explained_predictions,
    accuracy.largest_holdout_errors,
    accuracy.month_effect_rmse,
    streams.stream_daily_rmse,
    accuracy.cold_start_errors,
]


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory) -> str:
    """Write synthetic tables with ratings skewed towards a few movies; some movies are uncatalogued or unrated."""
    data_dir = tmp_path_factory.mktemp("long_tail")
    rng = random.Random(1)
    start = datetime(2020, 1, 1)

    def generate_ratings(n_rows: int, n_ids: int) -> list[tuple]:
        pairs = [
            (rng.randrange(n_ids), int(n_ids ** rng.random())) for _ in range(n_rows)
        ]
        return [
            (*pair, rng.randint(1, 10) / 2, 1_500_000_000 + rng.randrange(10**7))
            for pair in pairs
        ]

    days = [start + timedelta(days=i % 3) for i in range(300)]
    tables = {
        "ratings": generate_ratings(3000, 200),
        "holdout_ratings": generate_ratings(500, 230),
        "final_ratings": generate_ratings(500, 230),
        "movies": [
            (i, f"Film ({1990 + i % 7})", ["Drama", "Comedy|Drama", None][i % 3])
            for i in range(2, 215)
        ],
        "rating_feed": [
            (i, *row[:3], days[i], days[i])
            for i, row in enumerate(generate_ratings(300, 230))
        ],
        "movie_updates": [
            (1, 3, "Film (2001)", "Western", False, start),
            (2, 4, None, None, True, start),
        ],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", rows, SCHEMAS[name])
    return str(data_dir)


def movie_shuffle_row_counts(node) -> Iterator[int]:
    """Yield the row count of each shuffle that partitions ratings by ``movie_id`` in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    if (
        node.nodeName() == "Exchange"
        and "movie_id" in node.outputPartitioning().toString()
    ):
        if "rating#" in node.output().toString():
            yield node.metrics().apply("shuffleRecordsWritten").value()
    for child in children:
        yield from movie_shuffle_row_counts(child)


@pytest.mark.parametrize("hot_key_rows", ["100000", "25"])
def test_popular_movie_ratings_are_not_shuffled_by_movie(spark, hot_key_rows):
    title_expr = "IF(id % 7 = 0, NULL, concat('A (', 1990 + id % 3, ')'))"
    genres_expr = "IF(id % 5 = 0, NULL, string(id % 2))"
    movies = spark.range(5, 200).selectExpr(
        "id AS movie_id", f"{title_expr} AS title", f"{genres_expr} AS genres"
    )
    movie_id_expr = "nullif(IF(id % 5 = 0, id DIV 5 % 210, id % 11), 3) AS movie_id"
    ratings = spark.range(4000).selectExpr(
        "id % 701 AS user_id", movie_id_expr, "id % 13 AS rating"
    )
    train = ratings.where("user_id < 690 AND coalesce(movie_id, 0) < 190")
    reference_model = fit_variants(train, movies, build_variants())
    expected_tables = [
        reference_model.predict(ratings, unseen_effect=0).toArrow(),
        reference_model.with_effects(ratings).toArrow(),
    ]
    with settings(spark, {**LOW_BROADCAST_SETTINGS, HOT_KEY_ROWS: hot_key_rows}):
        model = fit_variants(train, movies, build_variants())
        for actual, expected in zip(
            [model.predict(ratings, unseen_effect=0), model.with_effects(ratings)],
            expected_tables,
        ):
            assert_same_rows(actual.toArrow(), expected)
            assert (
                0
                < sum(
                    movie_shuffle_row_counts(
                        actual._jdf.queryExecution().executedPlan()
                    )
                )
                <= 4000 / 5
            )


def test_loaded_model_does_not_broadcast_tables_with_many_rows(spark, tmp_path):
    ratings = spark.range(400).selectExpr(
        "id DIV 2 AS user_id", "id % 5 AS movie_id", "id % 11 AS rating"
    )
    with settings(spark, {BROADCAST_BYTES: "20000"}):
        save_model(Store(spark, tmp_path), "model", fit_movie_and_user(ratings))
        tables = load_model(Store(spark, tmp_path), "model").tables
        assert tables["user"].n_bytes < 20000
        assert tables["movie"].is_broadcast and not tables["user"].is_broadcast
