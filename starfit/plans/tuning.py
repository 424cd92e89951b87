"""Regularization parameter tuning and evaluation of other modelling choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.factor_orders import compare_factor_orders
from starfit.operators.rating_models import ALL_REGULARIZED, MOVIE_REGULARIZED
from starfit.operators.tuning import (
    best_penalties,
    cross_validate,
    search_penalties,
    tuning_curves,
)
from starfit.plans.splitting import N_FOLDS, kfold_assignment
from starfit.sources.tables import SourceTables


def sweep_movie_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for 41 penalty values, regularizing only the movie effect."""
    tables = SourceTables(spark, data_dir)
    return tuning_curves(
        tables.history, tables.holdout, tables.movies, [MOVIE_REGULARIZED]
    ).drop("model")


def sweep_shared_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE for 41 penalty values, applying the same penalty to all four effects."""
    tables = SourceTables(spark, data_dir)
    return tuning_curves(
        tables.history, tables.holdout, tables.movies, [ALL_REGULARIZED]
    ).drop("model")


def best_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best penalty for each of the two tuning curves, with a log message."""
    tables = SourceTables(spark, data_dir)
    return best_penalties(tuning_curves(tables.history, tables.holdout, tables.movies))


def kfold_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the shared penalty with five-fold cross-validation to reduce dependence on a single holdout split."""
    return cross_validate(
        kfold_assignment(spark, data_dir), N_FOLDS, SourceTables(spark, data_dir).movies
    )


def per_factor_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a separate penalty per effect, stopping when no single change improves the RMSE."""
    tables = SourceTables(spark, data_dir)
    return search_penalties(tables.history, tables.holdout, tables.movies)


def effect_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout RMSE across all 24 fitting orders of the four effects."""
    tables = SourceTables(spark, data_dir)
    return compare_factor_orders(tables.history, tables.holdout, tables.movies)
