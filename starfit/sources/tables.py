"""Schemas and readers for the rating service's Parquet source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.ratings import is_valid_rating
from starfit.sources.files import fingerprint, require_input

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_epoch bigint"
LINE_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "holdout_ratings": RATING_SCHEMA,
    "final_ratings": RATING_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp, arrived_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp",
    "movie_updates": (
        "update_id bigint, movie_id bigint, title string, genres string, is_removed boolean, changed_at timestamp"
    ),
}


class SourceTables:
    """Reader for a directory containing one ``<name>.parquet`` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when the files of any of the named tables change."""
        return fingerprint(self.spark, *map(self.path, names))

    def read(self, name: str) -> DataFrame:
        """Read a table, inferring its schema if it is not declared in ``SCHEMAS``."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(require_input(self.spark, self.path(name)))

    @property
    def export_paths(self) -> tuple[str, str]:
        """Paths to the raw line tables of the ratings and movies exports."""
        return self.path("rating_lines"), self.path("movie_lines")

    @property
    def history(self) -> DataFrame:
        """Valid ratings used for model training."""
        return self.read("ratings").where(is_valid_rating())

    @property
    def holdout(self) -> DataFrame:
        """Valid ratings held out for testing and tuning."""
        return self.read("holdout_ratings").where(is_valid_rating())

    @property
    def final(self) -> DataFrame:
        """Valid ratings reserved for the final evaluation."""
        return self.read("final_ratings").where(is_valid_rating())

    @property
    def events(self) -> DataFrame:
        """Valid feed events, with duplicate deliveries removed."""
        return self.read("rating_feed").where(is_valid_rating()).distinct()

    @property
    def movies(self) -> DataFrame:
        """The catalogue, with one row per movie."""
        return self.read("movies")
