"""Streaming jobs that process all available data in the source tables and then stop.

Rerunning a job with the same ``output_dir`` processes only newly arrived data. To run a job
continuously, start its class from :mod:`starfit.streaming` with a different trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.effects import EffectsModel
from starfit.operators.rating_models import fit_movie_and_user
from starfit.plans.fitting import MODEL_NAME, train_and_store
from starfit.sources.model_store import load_model, save_model
from starfit.sources.store import Store
from starfit.sources.tables import SCHEMAS, SourceTables
from starfit.sources.text_files import catalogue_from_lines, read_lines
from starfit.streaming.ingest import EventIngest, RatingFileIngest, line_landing_source
from starfit.streaming.live_effects import LiveMovieEffects, LiveUserEffects
from starfit.streaming.monitoring import DailyErrorMonitor, MovieDriftMonitor
from starfit.streaming.plumbing import RatingEventStream, LandingSource
from starfit.streaming.serving import RequestOutcomeJoiner, RequestScorer

FROZEN_EFFECTS = "frozen_effects"


def ingest_rating_files(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest new rating files from ``ratings_path`` and return the totals per release year."""
    job = RatingFileIngest(Store(spark, output_dir))
    catalogue = catalogue_from_lines(read_lines(spark, movies_path, numbered=False))
    job.start(line_landing_source(spark, ratings_path), catalogue).awaitTermination()
    job.start_totals().awaitTermination()
    return job.read()


def stream_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the ratings export and maintain a running count and mean rating per release year."""
    return ingest_rating_files(
        spark, *SourceTables(spark, data_dir).export_paths, output_dir
    )


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the rating feed exactly once: deduplicate, quarantine invalid events and flag late arrivals."""
    job = EventIngest(Store(spark, output_dir))
    job.start(_rating_event_stream(SourceTables(spark, data_dir))).awaitTermination()
    return job.read()


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each movie's regularized effect from the rating stream."""
    tables = SourceTables(spark, data_dir)
    job = LiveMovieEffects(Store(spark, output_dir))
    job.start(_rating_event_stream(tables), tables.history).awaitTermination()
    return job.read()


def stream_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the effects of new and returning users without refitting the model."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, output_dir)
    if not store.has(FROZEN_EFFECTS):
        save_model(store, FROZEN_EFFECTS, fit_movie_and_user(tables.history))
    job = LiveUserEffects(store)
    job.start(
        _rating_event_stream(tables), load_model(store, FROZEN_EFFECTS)
    ).awaitTermination()
    return job.read()


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request with the stored model, falling back to the known effects for unseen IDs."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, output_dir)
    job = RequestScorer(store)
    job.start(
        _landing_source(tables, "score_requests"), _load_or_train_model(store, tables)
    ).awaitTermination()
    return job.read()


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's daily RMSE on incoming ratings and compare it with the target."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, output_dir)
    job = DailyErrorMonitor(store)
    job.start(
        _rating_event_stream(tables), _load_or_train_model(store, tables)
    ).awaitTermination()
    return job.read()


def stream_movie_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect movies whose incoming ratings drift from their predictions, e.g. because of vote brigading."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, output_dir)
    job = MovieDriftMonitor(store)
    job.start(
        _rating_event_stream(tables), _load_or_train_model(store, tables)
    ).awaitTermination()
    return job.read()


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join served predictions to ratings made within the following week to measure online prediction error."""
    tables = SourceTables(spark, data_dir)
    store = Store(spark, output_dir)
    job = RequestOutcomeJoiner(store)
    job.start(
        _landing_source(tables, "score_requests"),
        _rating_event_stream(tables),
        _load_or_train_model(store, tables),
    ).awaitTermination()
    return job.read()


def _landing_source(tables: SourceTables, table_name: str) -> LandingSource:
    return LandingSource(tables.spark, tables.path(table_name), SCHEMAS[table_name])


def _rating_event_stream(tables: SourceTables) -> RatingEventStream:
    return RatingEventStream(_landing_source(tables, "rating_feed"))


def _load_or_train_model(store: Store, tables: SourceTables) -> EffectsModel:
    """Load the stored model, training it only on the first run so predictions stay consistent across restarts."""
    return (
        load_model(store, MODEL_NAME)
        if store.has(MODEL_NAME)
        else train_and_store(store, tables)
    ).slimmed()
