"""Exactly-once ingestion of ratings from text files or the event feed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.ratings import RATING_COLUMNS, rejection_reason
from starfit.functions.times import seconds_between
from starfit.operators.joins import Lookup
from starfit.operators.skew import SkewProfile
from starfit.sources.store import Store
from starfit.sources.tables import LINE_SCHEMA, RATING_SCHEMA, SCHEMAS
from starfit.sources.text_files import is_line_table, parse_rating_lines
from starfit.streaming.plumbing import (
    AVAILABLE_NOW,
    AppendSink,
    RatingEventStream,
    LandingSource,
    UpsertSink,
)

LATENESS_THRESHOLD = timedelta(hours=24)


def line_landing_source(spark: SparkSession, path: str) -> LandingSource:
    """Create a landing source for ratings exports stored as text files or a line table."""
    return (
        LandingSource(spark, path, LINE_SCHEMA)
        if is_line_table(path)
        else LandingSource(spark, path, "line string", "text")
    )


class RatingFileIngest:
    """Parses incoming rating files, joins them to the catalogue and maintains aggregates per release year.

    Accepted ratings and quarantined lines are two partitions of one table, so they commit atomically.
    """

    def __init__(self, store: Store):
        enriched_schema = f"{RATING_SCHEMA}, title string, genres string, year int"
        schema = f"{enriched_schema}, file string, {LINE_SCHEMA}, reason string, status string"
        self._lines = AppendSink(store, "file_ratings", schema, partition_by=["status"])
        self._totals = UpsertSink(
            store,
            "year_totals",
            "year int, n_ratings bigint, avg_rating double",
            ["year"],
        )

    def start(
        self,
        source: LandingSource,
        catalogue: DataFrame,
        trigger: Mapping = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start the query that appends lines from new files."""
        lines = source.stream()
        line_no_expr = (
            "line_no" if "line_no" in lines.columns else "bigint(NULL) AS line_no"
        )
        lines = lines.selectExpr("_metadata.file_path AS file", line_no_expr, "line")
        ratings = Lookup.build(catalogue, "movie_id").attach(
            parse_rating_lines(lines),
            skew=SkewProfile(parse_rating_lines(source.landed())),
        )
        lineage_exprs = (
            f"IF(reason IS NULL, NULL, {name}) AS {name}" for name in lines.columns
        )
        output_df = _with_status(ratings).selectExpr(
            *RATING_COLUMNS,
            "title",
            "genres",
            "year",
            *lineage_exprs,
            "reason",
            "status",
        )
        return self._lines.start(output_df, trigger)

    def start_totals(self, trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
        """Start the query that updates the per-year aggregates from newly accepted ratings."""
        accepted_df = self._lines.as_landing().stream().where("reason IS NULL")
        totals_df = accepted_df.groupBy("year").agg(
            F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
        )
        return self._totals.start(totals_df, trigger)

    def read(self) -> DataFrame:
        """Return the current aggregates as ``year, n_ratings, avg_rating``."""
        return self._totals.read()

    def ratings(self) -> DataFrame:
        """Return accepted ratings enriched with movie title, genres and year."""
        return (
            self._lines.read()
            .where("status = 'accepted'")
            .drop("file", "line_no", "line", "reason", "status")
        )

    def quarantine(self) -> DataFrame:
        """Return quarantined lines with their source file, rejection reason and (for line tables only) line number."""
        return (
            self._lines.read()
            .where("status = 'quarantined'")
            .select("file", "line_no", "line", "reason")
        )


class EventIngest:
    """Stores each feed event exactly once, flagging late events and quarantining invalid ones."""

    def __init__(self, store: Store):
        schema = (
            f"{SCHEMAS['rating_feed']}, is_late boolean, reason string, status string"
        )
        self._sink = AppendSink(store, "events", schema, partition_by=["status"])

    def start(
        self, feed: RatingEventStream, trigger: Mapping = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the query that appends new events."""
        is_late = F.coalesce(
            seconds_between("rated_at", "arrived_at")
            > LATENESS_THRESHOLD.total_seconds(),
            F.lit(False),
        )
        return self._sink.start(
            _with_status(feed.events().withColumn("is_late", is_late)), trigger
        )

    def read(self) -> DataFrame:
        """Return accepted events, with ``is_late`` set for those that arrived over 24 hours after their event time."""
        return self._sink.read().where("status = 'accepted'").drop("reason", "status")

    def quarantine(self) -> DataFrame:
        """Return quarantined events with their rejection reason."""
        return (
            self._sink.read().where("status = 'quarantined'").drop("is_late", "status")
        )


def _with_status(ratings: DataFrame) -> DataFrame:
    validated_df = ratings.withColumn("reason", rejection_reason())
    return validated_df.selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'quarantined') AS status"
    )
