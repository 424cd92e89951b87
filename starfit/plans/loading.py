"""Jobs that ingest the ratings and movies text exports into typed tables, quarantine bad lines and preview the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.catalogue import extract_release_year
from starfit.functions.ratings import RATING_COLUMNS
from starfit.operators.joins import Lookup, enrich_top_k
from starfit.operators.previews import PREVIEW_ROWS
from starfit.operators.profiling import assign_genres_ids
from starfit.sources.store import Store
from starfit.sources.tables import SourceTables
from starfit.sources.text_files import (
    TextExports,
    catalogue_from_lines,
    parse_rating_lines,
    read_lines,
    get_rejected_lines,
)


def import_ratings(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Write a ratings export to the typed table ``ratings``: one row per line, with malformed fields set to null."""
    ratings = parse_rating_lines(read_lines(spark, path, numbered=False))
    return Store(spark, output_dir).write("ratings", ratings.select(*RATING_COLUMNS))


def import_movies(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Write a movies export to the table ``catalogue``: one row per movie, with its release year."""
    return Store(spark, output_dir).write(
        "catalogue", catalogue_from_lines(read_lines(spark, path, numbered=False))
    )


def quarantine_lines(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the rejected lines of both exports to ``quarantine``, with line numbers and rejection reasons."""
    rejected = get_rejected_lines(
        read_lines(spark, ratings_path), read_lines(spark, movies_path)
    )
    return Store(spark, output_dir).write("quarantine", rejected)


def load_rating_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ratings export in ``data_dir`` into a typed table, with malformed fields set to null."""
    return import_ratings(
        spark, SourceTables(spark, data_dir).path("rating_lines"), output_dir
    )


def load_movie_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the movies export in ``data_dir`` into a catalogue with one row per movie."""
    return import_movies(
        spark, SourceTables(spark, data_dir).path("movie_lines"), output_dir
    )


def rejected_file_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rejected lines of the exports in ``data_dir`` so they can be fixed upstream."""
    return quarantine_lines(
        spark, *SourceTables(spark, data_dir).export_paths, output_dir
    )


def first_rows_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three valid ratings in the export with their titles, to spot-check the load."""
    ratings, catalogue = _parse_exports(spark, data_dir)
    first_rows = (
        ratings.select("line_no", *RATING_COLUMNS)
        .orderBy("line_no")
        .limit(PREVIEW_ROWS)
    )
    return enrich_top_k(first_rows, catalogue.drop("year"), "movie_id")


def genres_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each genre combination, in order of first appearance in the ratings export."""
    return assign_genres_ids(*_parse_exports(spark, data_dir))


def ratings_with_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join all ratings, including invalid ones, to movie titles and genres; both are null for unmatched movies."""
    tables = SourceTables(spark, data_dir)
    return Lookup.measure(tables.movies, "movie_id").attach(tables.read("ratings"))


def movie_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year from its title."""
    return SourceTables(spark, data_dir).movies.select(
        "movie_id", "title", extract_release_year("title").alias("year")
    )


def _parse_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    exports = TextExports(spark, *SourceTables(spark, data_dir).export_paths)
    return exports.usable_ratings, catalogue_from_lines(exports.lines[1])
