"""Profiling jobs for the rating history: size, sparsity and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.times import nearest_month
from starfit.operators import profiling
from starfit.sources.tables import SourceTables


def rating_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality failures: nulls, invalid ratings and timestamps, unknown movies and duplicates."""
    tables = SourceTables(spark, data_dir)
    return profiling.run_input_checks(tables.read("ratings"), tables.movies)


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of the user-movie matrix."""
    return profiling.compute_density(SourceTables(spark, data_dir).history)


def approx_matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative user counts, movie counts and density by year, using sketches to keep the cost low."""
    return profiling.density_by_year(SourceTables(spark, data_dir).history)


def singleton_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies with a single rating, which an unregularized effect would overfit."""
    return profiling.singleton_share(SourceTables(spark, data_dir).history)


def movies_rated_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies that have exactly one rating, along with that rating."""
    tables = SourceTables(spark, data_dir)
    return profiling.find_singleton_movies(tables.history, tables.movies)


def development_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the final models' training data (history plus holdout): size, cardinalities and mean rating."""
    tables = SourceTables(spark, data_dir)
    return profiling.summarize_ratings(
        tables.history.unionByName(tables.holdout), tables.movies
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings at each value of the star scale, including values with no ratings."""
    return profiling.rating_distribution(SourceTables(spark, data_dir).history)


def movie_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per movie, including the standard error and the first rating and its timestamp."""
    return profiling.rating_statistics(
        SourceTables(spark, data_dir).history, "movie_id"
    )


def monthly_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per nearest month, to show trends in rating volume and mean rating."""
    month = nearest_month(F.col("rated_epoch")).alias("month")
    return profiling.rating_statistics(SourceTables(spark, data_dir).history, month)
