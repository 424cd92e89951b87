"""Residual diagnostics on the training data, used for the study's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators import diagnostics
from starfit.operators.rating_models import (
    DEFAULT_PENALTY,
    FACTORS,
    fit_four_effects,
    fit_movie_and_user,
    movie_attributes,
    movie_genre_names,
    with_residual,
)
from starfit.operators.recommend import genre_affinities
from starfit.sources.tables import SourceTables


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the baseline residuals with 30 equal-width bins."""
    return diagnostics.histogram(_compute_residuals(SourceTables(spark, data_dir)))


def residuals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline residual and its standard error by rating date, rounded to the nearest month."""
    return diagnostics.residual_trend_by_month(
        _compute_residuals(SourceTables(spark, data_dir))
    )


def residuals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline residual and its standard error per release year."""
    tables = SourceTables(spark, data_dir)
    return diagnostics.residual_trend(
        _compute_residuals(tables, movie_attributes(tables.movies)), "year"
    )


def residuals_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean baseline residual and its standard error per genre combination."""
    tables = SourceTables(spark, data_dir)
    return diagnostics.residual_trend_by_genres(
        _compute_residuals(tables, movie_attributes(tables.movies))
    )


def residuals_by_single_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and baseline residual per individual genre, across all combinations containing it."""
    tables = SourceTables(spark, data_dir)
    return diagnostics.summarize_by_single_genre(
        _compute_residuals(tables, movie_genre_names(tables.movies))
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the baseline residuals per release year."""
    tables = SourceTables(spark, data_dir)
    return diagnostics.approximate_quantiles(
        _compute_residuals(tables, movie_attributes(tables.movies)), "year"
    )


def residuals_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean four-effect residual per factor level, to check the fit on rare levels."""
    tables = SourceTables(spark, data_dir)
    model = fit_four_effects(tables.history, tables.movies, penalty=0)
    return diagnostics.summarize_by_support(
        with_residual(model, tables.history), FACTORS
    )


def user_genre_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's affinity for each genre from the residuals of the regularized movie and user model."""
    tables = SourceTables(spark, data_dir)
    return genre_affinities(
        _compute_residuals(tables, movie_genre_names(tables.movies), DEFAULT_PENALTY),
        DEFAULT_PENALTY,
    )


def _compute_residuals(
    tables: SourceTables, attributes: DataFrame | None = None, penalty: float = 0
) -> DataFrame:
    return with_residual(
        fit_movie_and_user(tables.history, penalty, attributes), tables.history
    )
