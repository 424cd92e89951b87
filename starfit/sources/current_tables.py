"""Upsert tables holding the current state of the ratings and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.catalogue import extract_release_year
from starfit.functions.ratings import RATING_COLUMNS, is_valid_rating
from starfit.functions.times import valid_epoch_or_null
from starfit.sources.store import Store
from starfit.sources.upserts import UpsertTable


class CurrentRatings:
    """The latest rating for each user and movie.

    Rows are deduplicated by latest timestamp, with invalid timestamps treated as oldest. Ties prefer the feed
    over the history, then the higher event ID, then the higher rating, so late and duplicate events are safe.
    """

    def __init__(self, store: Store):
        precedence = ["rated_epoch", "event_id", "rating"]
        self.table = UpsertTable(
            store,
            "current_ratings",
            ["user_id", "movie_id"],
            precedence,
            sticky=["was_loaded"],
        )

    def load(self, history: DataFrame) -> None:
        """Initialize the table from the rating history."""
        valid_df = history.where(is_valid_rating()).withColumn(
            "rated_epoch", valid_epoch_or_null(F.col("rated_epoch"))
        )
        self.table.upsert(
            valid_df.selectExpr(
                *RATING_COLUMNS, "bigint(NULL) AS event_id", "true AS was_loaded"
            )
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert valid feed events. Existing rows are read only when the upsert triggers compaction."""
        events = feed.where(is_valid_rating()).withColumn(
            "rated_epoch", valid_epoch_or_null(F.unix_seconds("rated_at"))
        )
        self.table.upsert(
            events.selectExpr(*RATING_COLUMNS, "event_id", "false AS was_loaded")
        )

    def read(self) -> DataFrame:
        """Return current ratings with an ``outcome``: 'kept' from the history, or 'updated' or 'inserted' by the feed."""
        return self.table.read().selectExpr(
            *RATING_COLUMNS, _upsert_outcome_sql("event_id")
        )


class CurrentCatalogue:
    """The active movies, deduplicated by latest change time, with ties broken by highest update ID.

    Deletes are stored as tombstones, so an older, late-arriving change cannot restore a deleted movie.
    """

    def __init__(self, store: Store):
        precedence = ["changed_at", "update_id"]
        self.table = UpsertTable(
            store, "current_catalogue", ["movie_id"], precedence, sticky=["was_loaded"]
        )

    def load(self, movies: DataFrame) -> None:
        """Initialize the table from a catalogue."""
        catalogue_df = movies.select(
            "movie_id", "title", "genres", extract_release_year("title").alias("year")
        )
        default_exprs = (
            "false AS is_removed",
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS update_id",
        )
        self.table.upsert(
            catalogue_df.selectExpr("*", *default_exprs, "true AS was_loaded")
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply inserts, updates and deletes. Each change replaces the movie's entire row."""
        self.table.upsert(
            updates.withColumns(
                {"year": extract_release_year("title"), "was_loaded": F.lit(False)}
            )
        )

    def read(self) -> DataFrame:
        """Return active movies with an ``outcome``: 'kept' from the initial load, 'updated' or 'inserted'."""
        active_df = self.table.read().where("NOT is_removed")
        return active_df.selectExpr(
            "movie_id", "title", "genres", "year", _upsert_outcome_sql("update_id")
        )


def _upsert_outcome_sql(change_id_col: str) -> str:
    return f"CASE WHEN {change_id_col} IS NULL THEN 'kept' WHEN was_loaded THEN 'updated' ELSE 'inserted' END AS outcome"
