"""The sparse user-movie matrix in coordinate (COO) format, with one row per rated cell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.functions.sql_text import array_sql
from starfit.operators.effects import EffectsModel
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_row_numbers
from starfit.operators.rating_models import predict_known
from starfit.operators.skew import (
    SkewProfile,
    repartition_for_wide_aggregation,
    salted_join,
)
from starfit.runtime import materialize, materialize_with_aggregates, get_task_count

PAIR_KEY = ["user_id", "movie_id"]


def compute_residual_cells(model: EffectsModel, ratings: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id, n, value``: each rated pair's rating count and mean residual under ``model``."""
    return (
        model.predict(ratings)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n"), F.expr("avg(rating - pred) AS value"))
    )


def get_predictable_pairs(model: EffectsModel, df: DataFrame) -> DataFrame:
    """Return ``user_id, movie_id, base_pred``, materialized, for the distinct pairs that ``model`` can predict."""
    predictions = predict_known(model, df.select(*PAIR_KEY).distinct())
    return materialize(predictions.selectExpr(*PAIR_KEY, "pred AS base_pred"))


class RatingMatrix:
    """Context manager that caches matrix cells for alternating per-user and per-movie aggregations.

    The cells are partitioned by user, so an iteration does not shuffle them as long as the movie table
    can be broadcast. If any user is a hot key, the repartition is skipped and a salted join is used.
    Cached partitions lost with an executor are recomputed from a copy in shared storage.
    """

    def __init__(self, cells: DataFrame):
        count_exprs = ["count(1)", "approx_count_distinct(movie_id)"]
        self.cells, (n_cells, n_movies) = materialize_with_aggregates(
            cells, count_exprs
        )
        self._skew = SkewProfile(self.cells)
        self._hot_users = self._skew.hot("user_id")
        n_tasks = get_task_count(cells.sparkSession, n_cells)
        self._movies_repeat_in_tasks = n_movies <= n_cells / n_tasks
        partitioned_by_user = self.cells.repartition(
            n_tasks, "user_id"
        ).sortWithinPartitions("user_id")
        self._laid_out = self.cells if self._hot_users else partitioned_by_user

    def __enter__(self) -> RatingMatrix:
        self._laid_out.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._laid_out.unpersist()

    def per_user(self, movies: Lookup | None, *agg_exprs: Column) -> DataFrame:
        """Join the cells with ``movies``, if given, and aggregate by user."""
        df = (
            movies.attach(self._laid_out, "inner", self._skew)
            if movies
            else self._laid_out
        )
        if movies and not movies.is_broadcast:
            df = repartition_for_wide_aggregation(df, "user_id", self._hot_users)
        return df.groupBy("user_id").agg(*agg_exprs)

    def per_movie(self, users: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Join the cells with ``users`` and aggregate by movie."""
        df = salted_join(self._laid_out, users, ["user_id"], self._hot_users)
        if not self._movies_repeat_in_tasks:
            df = repartition_for_wide_aggregation(
                df, "movie_id", self._skew.hot("movie_id")
            )
        return df.groupBy("movie_id").agg(*agg_exprs)


def compute_gram_matrix(df: DataFrame, vector_sql: str, length: int) -> np.ndarray:
    """Compute the Gram matrix (sum of per-row outer products) of the short array expression ``vector_sql``."""
    entries = df.selectExpr(f"{vector_sql} AS vector").selectExpr(
        "vector", "posexplode(vector) AS (i, entry)"
    )
    product_sums = F.expr(
        array_sql(f"sum(entry * get(vector, {j}))" for j in range(length))
    )
    gram = np.zeros((length, length))
    for i, sums in entries.groupBy("i").agg(product_sums).collect():
        gram[i] = sums
    return gram


def assign_column_indexes(ratings: DataFrame) -> DataFrame:
    """Return ``column_index, movie_id``, assigning each rated movie a zero-based index in ascending id order."""
    movies = ratings.select("movie_id").distinct()
    return add_row_numbers(movies, ["movie_id"], "column_index", start=0).select(
        "column_index", "movie_id"
    )


def build_sparse_rows(ratings: DataFrame, column_indexes: DataFrame) -> DataFrame:
    """Build one sparse row per user, with a zero-based ``row_index``, sorted ``column_indexes`` and ``cell_values``.

    Duplicate ratings are averaged before the arrays are collected, so no array is longer than ``n_columns``.
    """
    index_lookup = Lookup.measure(column_indexes, "movie_id")
    cells = (
        index_lookup.attach(ratings, "inner")
        .groupBy("user_id", "column_index")
        .agg(F.avg("rating").alias("value"))
    )
    user_rows = cells.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("column_index", "value"))).alias("cells")
    )
    return add_row_numbers(user_rows, ["user_id"], "row_index", start=0).selectExpr(
        "user_id",
        "row_index",
        f"{index_lookup.n_rows}L AS n_columns",
        "cells.column_index AS column_indexes",
        "cells.value AS cell_values",
    )
