"""Tests that weekly models share one history scan and that only a better candidate replaces the serving release."""

from __future__ import annotations

from datetime import timedelta

import pytest

from starfit.operators import staged_effects
from starfit.plans import maintenance, maintenance_sql
from starfit.sources.releases import Release
from starfit.sources.store import Store
from starfit.sources.tables import SCHEMAS
from tests.awkward import START_TIME
from tests.plan_audit import recorded_plans
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
    write_table,
    write_tables,
)

HISTORY = [(1, 1, 3.0, 0), (2, 2, 3.0, 0)]


def make_feed_events(ratings: list[float], days_apart: int = 0) -> list[tuple]:
    times = [START_TIME + timedelta(days=n * days_apart) for n in range(len(ratings))]
    return [
        (n, 10 + n, 1 + n % 3, rating, times[n], times[n])
        for n, rating in enumerate(ratings)
    ]


def write_service_tables(folder, events: list[tuple]) -> str:
    movies = [(movie, f"Film (199{movie})", "Drama") for movie in (1, 2, 3)]
    return write_tables(
        folder,
        ratings=HISTORY,
        holdout_ratings=[(2, 1, 5.0, 0)],
        movies=movies,
        rating_feed=events,
    )


def test_weekly_refresh_scans_history_once_and_resumes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staged_effects, "STAGES_PER_PASS", 2)
    n_scans = []
    data_dir = write_service_tables(
        tmp_path / "data", make_feed_events([5.0, 1.0, 4.0], days_apart=7)
    )
    for _ in range(2):
        with recorded_plans() as plans, settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            metrics_df = maintenance.refresh_model_weekly(
                spark, data_dir, str(tmp_path / "out")
            )
        assert_same_rows(metrics_df, run_sql(data_dir, maintenance_sql.WEEKLY_MODELS))
        n_scans.append(
            sum(
                plan.count("/ratings.parquet")
                for plan in plans
                if "binaryFile" not in plan
            )
        )
        next_batch = make_feed_events([5.0, 1.0, 4.0, 2.0], days_apart=7)
        write_table(
            tmp_path / "data" / "rating_feed.parquet" / "part-1.parquet",
            next_batch,
            SCHEMAS["rating_feed"],
        )
    assert n_scans == [1, 0]
    assert [
        len(list(week.glob("model/v*.json")))
        for week in (tmp_path / "out" / "weeks").iterdir()
    ] == [1] * 4


@pytest.mark.parametrize(
    ("new_rating", "winner", "n_fit"), [(5.0, "candidate", 5), (1.0, "serving", 2)]
)
def test_candidate_is_published_only_if_better(
    spark, tmp_path, new_rating, winner, n_fit
):
    store = Store(spark, tmp_path / "out")
    decision_df = maintenance.release_model_update(
        spark,
        write_service_tables(tmp_path, make_feed_events([new_rating] * 3)),
        store.folder,
    )
    serving_release = Release.in_service(store)
    published_df = decision_df.where("is_published").select(
        "version", "n_fit", "n_recommended"
    )
    assert collect_sorted_rows(published_df) == [
        (winner, n_fit, serving_release.lists.count())
    ]
    assert serving_release.model.n_rows == n_fit


@pytest.mark.parametrize(
    "later_rating",
    [1.0, 4.5],
    ids=["worse than the first fit", "better than the first fit"],
)
def test_accepted_release_keeps_serving_when_next_candidate_is_rejected(
    spark, tmp_path, later_rating
):
    store = Store(spark, tmp_path / "out")
    data_dir = write_service_tables(tmp_path, make_feed_events([5.0] * 3))
    first = (
        maintenance.release_model_update(spark, data_dir, store.folder)
        .where("is_published")
        .first()
    )
    accepted_name = Release.in_service(store).name

    update_time = START_TIME + timedelta(days=1)
    rating_updates = [
        (n + 3, user, movie, later_rating, update_time, update_time)
        for n, user, movie, *_ in make_feed_events([5.0] * 3)
    ]
    write_table(
        tmp_path / "rating_feed.parquet" / "part-1.parquet",
        rating_updates,
        SCHEMAS["rating_feed"],
    )
    second = (
        maintenance.release_model_update(spark, data_dir, store.folder)
        .where("is_published")
        .first()
    )
    assert (first.version, second.version) == ("candidate", "serving")
    assert (second.n_fit, second.rmse) == (first.n_fit, pytest.approx(first.rmse))
    assert Release.in_service(store).name == accepted_name


def test_interrupted_release_leaves_serving_version_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store = Store(spark, tmp_path / "out")
    monkeypatch.setattr(maintenance, "inline_table", raise_interrupted)
    with pytest.raises(InterruptedError):
        maintenance.release_model_update(
            spark,
            write_service_tables(tmp_path, make_feed_events([5.0] * 3)),
            store.folder,
        )
    assert Release.in_service(store).model.n_rows == len(HISTORY)
