"""Holdout RMSE for every order in which the four effects can be fitted."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.sql_text import array_sql, double
from starfit.operators.joins import Lookup
from starfit.operators.moments import TrainAndHoldout, holdout_rmse, subtract_effect
from starfit.operators.rating_models import DEFAULT_PENALTY, FACTORS
from starfit.runtime import materialize

FactorOrder = tuple[str, ...]


def compare_factor_orders(
    train_df: DataFrame,
    holdout_df: DataFrame,
    movies_df: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return ``factor_order, n_scored, rmse`` for all 24 orders, using shared passes over the ratings.

    Every factor before or after the user factor is determined by the movie, so these are fitted on
    one row of moments per movie and order.
    """
    orders = list(permutations(FACTORS))
    prefixes = [order[: order.index("user")] for order in orders]
    suffixes = [order[order.index("user") + 1 :] for order in orders]
    distinct_prefixes = list(dict.fromkeys(prefixes))
    data = TrainAndHoldout(train_df, holdout_df, movies_df)

    movies_df = data.movies.rows.selectExpr(
        "movie_id", "genres", "year", "n AS n_fit", "total AS start"
    )
    empty_holdout_exprs = "0L AS n", "0D AS total", "0D AS squares"
    prefix_trials_sql = f"explode(sequence(0, {len(distinct_prefixes) - 1})) AS trial"
    initial_df = movies_df.selectExpr(
        "*", "start AS fit_total", *empty_holdout_exprs, prefix_trials_sql
    )
    offsets_sql = array_sql(
        f"sum(IF(trial = {i}, (start - fit_total) / n_fit, NULL))"
        for i in range(len(distinct_prefixes))
    )
    offsets_df = (
        _fit_steps(initial_df, distinct_prefixes, penalty)
        .groupBy(*movies_df.columns)
        .agg(F.expr(offsets_sql).alias("offsets"))
    )
    offsets_df = materialize(offsets_df)

    moments_df = data.moments_per_movie(
        offsets_df.select("movie_id", "offsets"), len(distinct_prefixes), penalty
    )
    prefix_indices_sql = array_sql(
        str(distinct_prefixes.index(prefix)) for prefix in prefixes
    )
    source_arrays = {
        "fit_total": "totals",
        "total": "held_totals",
        "squares": "held_squares",
        "effect": "offsets",
    }
    per_order_df = (
        materialize(offsets_df.join(moments_df.hint("merge"), "movie_id"))
        .selectExpr(
            "*", "n_held AS n", f"posexplode({prefix_indices_sql}) AS (trial, opening)"
        )
        .withColumns(
            {
                name: F.get(array_col, "opening")
                for name, array_col in source_arrays.items()
            }
        )
        .drop(*source_arrays.values())
    )
    order_names_sql = array_sql(f"'{','.join(order)}'" for order in orders)
    holdout_moments_df = _fit_steps(
        _subtract_fitted_effect(per_order_df), suffixes, penalty
    ).withColumn("is_held", F.lit(True))
    return holdout_rmse(holdout_moments_df, len(orders)).selectExpr(
        f"get({order_names_sql}, trial) AS factor_order", "n_scored", "rmse"
    )


def _fit_steps(
    moments_df: DataFrame, trials: Sequence[FactorOrder], penalty: float
) -> DataFrame:
    """Fit and subtract each trial's factors in order, batching the n-th step of all trials together.

    Each row holds a movie's training moments, ``n_fit`` and ``fit_total``, alongside its holdout moments,
    so the movie effect needs no join.
    """
    for step in range(max(map(len, trials))):
        factors_sql = array_sql(
            f"'{order[step]}'" if step < len(order) else "NULL" for order in trials
        )
        moments_df = moments_df.selectExpr("*", f"get({factors_sql}, trial) AS factor")
        moments_df = moments_df.selectExpr(
            "*", "IF(factor = 'year', string(year), genres) AS level"
        )
        by_level = moments_df.where("factor IN ('genres', 'year')").groupBy(
            "level", "trial"
        )
        level_effects_df = by_level.agg(
            F.expr(f"sum(fit_total) / (sum(n_fit) + {double(penalty)}) AS effect")
        )
        effect = F.expr(
            f"IF(factor = 'movie', fit_total / (n_fit + {double(penalty)}), coalesce(effect, 0))"
        )
        moments_df = (
            Lookup.build(level_effects_df, "level", "trial")
            .attach(moments_df)
            .withColumn("effect", effect)
        )
        moments_df = _subtract_fitted_effect(moments_df).drop("factor", "level")
    return moments_df


def _subtract_fitted_effect(moments_df: DataFrame) -> DataFrame:
    return subtract_effect(
        moments_df.withColumn("fit_total", F.expr("fit_total - n_fit * effect"))
    )
