"""Point-in-time tables: ratings with the features and catalogue attributes available at rating time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.replay import compute_point_in_time_features
from starfit.operators.versions import catalogue_versions, join_as_of
from starfit.runtime import run_concurrently, materialize
from starfit.sources.store import Store
from starfit.sources.tables import SourceTables


def replay_rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``rating_features``: each rating with counts, means and a prediction computed from earlier ratings only.

    This prevents data leakage: a model trained on these features sees only what is available at serving time.
    """
    return Store(spark, output_dir).write(
        "rating_features",
        compute_point_in_time_features(SourceTables(spark, data_dir).history),
    )


def ratings_with_catalogue_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """As-of join each valid feed event to its movie's title, genres and year at event time.

    ``as_of`` is the rating time, falling back to the arrival time. Movies with no catalogue version are
    always marked as unlisted. Writes ``catalogue_versions``, and the joined result as ``ratings_as_listed``.
    """
    tables = SourceTables(spark, data_dir)
    store = Store(spark, output_dir)
    event_exprs = (
        "event_id",
        "user_id",
        "movie_id",
        "rating",
        "coalesce(rated_at, arrived_at) AS as_of",
    )
    events, versions = run_concurrently(
        spark,
        [
            lambda: materialize(tables.events.selectExpr(*event_exprs)),
            lambda: store.write(
                "catalogue_versions",
                catalogue_versions(tables.movies, tables.read("movie_updates")),
            ),
        ],
    )
    joined = join_as_of(events, versions, "movie_id", "as_of").fillna(
        {"is_listed": False}
    )
    return store.write("ratings_as_listed", joined)
