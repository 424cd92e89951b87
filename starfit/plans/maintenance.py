"""Jobs that update stored tables and models as new ratings and catalogue changes arrive."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starfit.collaborative.matrix import PAIR_KEY
from starfit.functions.ratings import is_valid_rating
from starfit.functions.statistics import EPSILON, rmse
from starfit.functions.times import utc_week_start
from starfit.operators.effects import EffectsModel
from starfit.operators.evaluation import error
from starfit.operators.rating_models import fit_four_effects, predict_known
from starfit.operators.recommend import count_shared, recommend_unrated
from starfit.operators.staged_effects import fit_stages
from starfit.runtime import (
    run_concurrently,
    inline_table,
    materialize,
    materialize_columns,
    union_all,
)
from starfit.sources.current_tables import CurrentCatalogue, CurrentRatings
from starfit.sources.model_store import load_or_fit_model
from starfit.sources.releases import ACTIVE_RELEASE, Release
from starfit.sources.store import Store
from starfit.sources.tables import SourceTables

WEEK_SCHEMA = "week_start date, n_fit bigint, n_users bigint, n_movies bigint, mu double, n_scored bigint, rmse double"
DECISION_SCHEMA = (
    "version string, n_fit bigint, n_scored bigint, rmse double, "
    "is_published boolean, n_recommended bigint, n_exclusive bigint"
)


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored history and return the current rating for each user-movie pair."""
    tables = SourceTables(spark, data_dir)
    ratings = CurrentRatings(Store(spark, output_dir))
    if not ratings.table.exists():
        ratings.load(tables.read("ratings"))
    ratings.merge(tables.read("rating_feed"))
    return ratings.read()


def merge_movie_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored catalogue and return it, with years derived from current titles."""
    tables = SourceTables(spark, data_dir)
    catalogue = CurrentCatalogue(Store(spark, output_dir))
    if not catalogue.table.exists():
        catalogue.load(tables.movies)
    catalogue.merge(tables.read("movie_updates"))
    return catalogue.read()


def refresh_model_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one model per feed week on all ratings received by the end of that week, and report its holdout RMSE.

    Each week's ``model`` and ``figures`` are checkpointed under ``weeks/<Monday>``. Reruns skip completed
    weeks unless their inputs have changed, as happens for a week still in progress. The history is read
    once and aggregated into ``history_cells``; all pending weeks are fitted in shared passes over that table.
    """
    tables = SourceTables(spark, data_dir)
    root_dir = Store(spark, output_dir).folder
    week_col = utc_week_start(F.unix_seconds("arrived_at")).alias("week")
    feed = (
        tables.read("rating_feed")
        .where(is_valid_rating())
        .select("event_id", *PAIR_KEY, "rating", week_col)
    )
    events = materialize(feed.distinct())
    weekly_counts = sorted(events.groupBy("week").count().collect())
    input_fingerprint = tables.fingerprint("ratings", "holdout_ratings", "movies")
    weekly_stores = {
        row.week: Store(
            spark,
            f"{root_dir}/weeks/{row.week}",
            resume_key=f"{input_fingerprint}:{cumulative_count}",
        )
        for row, cumulative_count in zip(
            weekly_counts, accumulate(row["count"] for row in weekly_counts)
        )
    }

    models_by_week = {}
    if pending_weeks := [
        week_start
        for week_start, store in weekly_stores.items()
        if not store.is_done("model")
    ]:
        shared_store = Store(spark, root_dir, resume_key=tables.fingerprint("ratings"))
        agg_exprs = F.count("*").alias("n"), F.sum("rating").alias("total")
        history_cells = shared_store.stage(
            "history_cells", lambda: tables.history.groupBy(*PAIR_KEY).agg(*agg_exprs)
        )
        epoch_days = [
            (week_start - date(1970, 1, 1)).days for week_start in pending_weeks
        ]
        feed_cells = events.selectExpr(
            *PAIR_KEY, "1L AS n", "rating AS total", "unix_date(week) AS stage"
        )
        cells = union_all(
            [history_cells.withColumn("stage", F.lit(epoch_days[0])), feed_cells]
        )
        models_by_week = dict(
            zip(pending_weeks, fit_stages(cells, epoch_days, tables.movies))
        )

    def checkpoint_week(week_start: date, store: Store) -> DataFrame:
        model = load_or_fit_model(store, "model", lambda: models_by_week[week_start])
        return store.stage(
            "figures",
            lambda: _compute_weekly_metrics(week_start, model, tables.holdout),
        )

    weekly_metrics = run_concurrently(
        spark,
        [
            partial(checkpoint_week, week_start, store)
            for week_start, store in weekly_stores.items()
        ],
    )
    return union_all([inline_table(spark, [], WEEK_SCHEMA), *weekly_metrics])


def release_model_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new ratings and catalogue changes, refit, and publish the result only if it beats the serving model.

    The serving model is loaded by ``Release.in_service``; the first run fits it on the history. Models and
    recommendations are stored for both versions. The candidate is promoted only after the comparison is
    written to ``release_decision``, so a rejected candidate or interrupted run leaves the serving release unchanged.
    """
    tables = SourceTables(spark, data_dir)
    store = Store(spark, output_dir)

    def evaluate_serving() -> tuple[Release, Row]:
        if not store.has(ACTIVE_RELEASE):
            _create_release(store, "serving", tables.history, tables.movies).publish(
                store
            )
        return _score_release(Release.in_service(store), tables.holdout)

    def evaluate_candidate() -> tuple[Release, Row]:
        ratings = materialize_columns(
            merge_rating_feed(spark, data_dir, store.folder).select(*PAIR_KEY, "rating")
        )
        movies = materialize(merge_movie_updates(spark, data_dir, store.folder))
        return _score_release(
            _create_release(store, "candidate", ratings, movies), tables.holdout
        )

    (serving, serving_score), (candidate, candidate_score) = scored_releases = (
        run_concurrently(spark, [evaluate_serving, evaluate_candidate])
    )
    should_promote = (
        None not in (serving_score.rmse, candidate_score.rmse)
        and serving_score.rmse - candidate_score.rmse > EPSILON
    )
    selected = candidate if should_promote else serving
    n_shared = count_shared(serving.lists, candidate.lists)
    rows = [
        (
            label,
            release.model.n_rows,
            *score,
            release is selected,
            (n_recommended := release.lists.count()),
            n_recommended - n_shared,
        )
        for label, (release, score) in zip(("serving", "candidate"), scored_releases)
    ]
    decision = store.write(
        "release_decision", inline_table(spark, rows, DECISION_SCHEMA)
    )
    if should_promote:
        candidate.publish(store)
    return decision


def _create_release(
    store: Store, label: str, ratings: DataFrame, movies: DataFrame
) -> Release:
    model = fit_four_effects(ratings, movies)
    return Release.write(store, label, model, recommend_unrated(model, ratings, movies))


def _score_release(release: Release, holdout: DataFrame) -> tuple[Release, Row]:
    predictions = release.model.predict(holdout, unseen_effect=0)
    return release, predictions.agg(F.count("*"), rmse(error()).alias("rmse")).first()


def _compute_weekly_metrics(
    week_start: date, model: EffectsModel, holdout: DataFrame
) -> DataFrame:
    return predict_known(model, holdout).agg(
        F.lit(week_start).alias("week_start"),
        F.lit(model.n_rows).cast("bigint").alias("n_fit"),
        F.lit(model.effects("user").count()).cast("bigint").alias("n_users"),
        F.lit(model.effects("movie").count()).cast("bigint").alias("n_movies"),
        F.lit(model.mean).alias("mu"),
        F.count("*").alias("n_scored"),
        rmse(error()).alias("rmse"),
    )
