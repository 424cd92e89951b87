"""Expanding-window backtest of the movie and user model, refitted at the start of every year."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.sql_text import array_sql, double
from starfit.functions.times import utc_year
from starfit.operators.moments import subtract_effect
from starfit.operators.rating_models import DEFAULT_PENALTY
from starfit.operators.user_blocks import Block, UserBlocks
from starfit.runtime import inline_table, materialize

RESULT_SCHEMA = (
    "rating_year int, n_fit bigint, n_scored bigint, n_cold bigint, rmse double"
)

# Aggregates per user and year of the residuals after subtracting the mean and the movie effects.
SUM_COLUMNS = ("n_earlier", "total_earlier", "n", "n_new_movie", "total", "squares")
SUMS_SCHEMA = "user_id bigint, rating_year int, " + ", ".join(
    f"{name} double" for name in SUM_COLUMNS
)


def backtest_by_year(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """For each year after the first, fit on all earlier years and score that year's ratings.

    The ratings are shuffled once into user blocks, where they are joined with each movie's effects for all
    years. New users and movies have effect 0 and are counted in ``n_cold``. Ratings with invalid
    timestamps are excluded.
    """
    spark = ratings.sparkSession
    rows = ratings.select(
        "user_id", "movie_id", "rating", utc_year(F.col("rated_epoch")).alias("year")
    )
    rows = rows.where("year IS NOT NULL")
    # A movie's effects, and the totals collected below, have at most one entry per year up to 2099.
    movie_years = rows.groupBy("movie_id", "year").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    movie_years = materialize(movie_years)
    train_counts, means = _compute_prior_year_stats(movie_years)
    if not means:
        return inline_table(spark, [], RESULT_SCHEMA)

    effects_sql = array_sql(
        f"coalesce(sum(IF(year < {year}, total - n * {double(mean)}, NULL))"
        f" / (sum(IF(year < {year}, n, NULL)) + {double(penalty)}), double('NaN'))"
        for year, mean in means.items()
    )
    movie_effects = (
        movie_years.repartition("movie_id").groupBy("movie_id").agg(F.expr(effects_sql))
    )
    with UserBlocks(rows, like=rows) as blocks:
        sums = blocks.visit(
            movie_effects,
            partial(_aggregate_user_years, means, blocks.hot_users),
            SUMS_SCHEMA,
        )
        metrics = materialize(_score_years(sums, penalty))
    train_count_sql = _year_lookup_sql(
        {year: f"{n}L" for year, n in train_counts.items()}
    )
    return metrics.selectExpr(
        "rating_year", f"{train_count_sql} AS n_fit", "n_scored", "n_cold", "rmse"
    )


def _compute_prior_year_stats(
    movie_years: DataFrame,
) -> tuple[dict[int, int], dict[int, float]]:
    """Return the count and mean of all earlier ratings for each year after the first."""
    counts = {}
    means = {}
    n_earlier = 0
    total_earlier = 0.0
    for year, n, total in sorted(
        movie_years.groupBy("year").sum("n", "total").collect()
    ):
        if n_earlier:
            counts[year], means[year] = n_earlier, total_earlier / n_earlier
        n_earlier = n_earlier + n
        total_earlier = total_earlier + total
    return counts, means


def _aggregate_user_years(
    means: Mapping[int, float], hot_users: Sequence[int], block: Block
) -> pa.Table:
    """Compute ``SUM_COLUMNS`` per user and active year. Hot users span blocks, so they count as active every year."""
    (rating, year), tables = block.values, []
    is_hot = np.isin(block.user_ids, np.array(hot_users, np.int64))
    for year_index, (rating_year, mean) in enumerate(means.items()):
        is_active = is_hot.copy()
        is_active[block.user[year == rating_year]] = True
        indices = np.flatnonzero(is_active[block.user] & (year <= rating_year))
        user, effect, is_test = (
            block.user[indices],
            block.vectors[block.movie[indices], year_index],
            year[indices] == rating_year,
        )
        residual = rating[indices].astype(float) - mean - np.nan_to_num(effect)
        terms = (
            ~is_test,
            ~is_test * residual,
            is_test,
            is_test & np.isnan(effect),
            is_test * residual,
            is_test * residual**2,
        )
        sums = [
            np.bincount(user, term, len(is_active))[is_active].astype(float)
            for term in terms
        ]
        keys = block.user_ids[is_active], np.full(len(sums[0]), rating_year, np.int32)
        tables.append(
            pa.table([*keys, *sums], ["user_id", "rating_year", *SUM_COLUMNS])
        )
    return pa.concat_tables(tables)


def _score_years(sums: DataFrame, penalty: float) -> DataFrame:
    """Fit each user's effect for a ``rating_year`` on their earlier ratings, and score that year's ratings."""
    per_user = sums.groupBy("user_id", "rating_year").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    per_user = per_user.selectExpr(
        "*",
        f"total_earlier / (nullif(n_earlier, 0) + {double(penalty)}) AS user_effect",
    )
    errors = subtract_effect(
        per_user.selectExpr("*", "coalesce(user_effect, 0) AS effect")
    )
    return errors.groupBy("rating_year").agg(
        F.expr("bigint(sum(n)) AS n_scored"),
        F.expr("bigint(sum(IF(user_effect IS NULL, n, n_new_movie))) AS n_cold"),
        F.expr("sqrt(greatest(sum(squares), 0) / sum(n)) AS rmse"),
    )


def _year_lookup_sql(values: dict[int, str]) -> str:
    """Build a SQL expression that looks up the literal for a row's ``rating_year``."""
    first_year = min(values)
    return f"get({array_sql(values.get(year, 'NULL') for year in range(first_year, max(values) + 1))}, rating_year - {first_year})"
