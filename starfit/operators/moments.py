"""Compute holdout errors for many candidate models in shared passes over the ratings.

Genres and year are movie attributes, so only the user effect needs the individual ratings. After it
is subtracted, both training and holdout rows are aggregated into *moments* (sufficient statistics)
per movie or group of movies: the count ``n``, the residual sum ``total`` and, for holdout rows, the
sum of squared residuals ``squares``. Any remaining effect is constant within a group, so it can be
fitted and scored from the moments alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.sql_text import array_sql, double
from starfit.operators.evaluation import union_train_and_holdout
from starfit.operators.joins import Lookup, SplitLookup
from starfit.operators.rating_models import movie_attributes
from starfit.operators.skew import (
    SkewProfile,
    repartition_for_wide_aggregation,
    gathered,
    salted_join,
)
from starfit.operators.user_blocks import UserBlocks
from starfit.runtime import run_concurrently, materialize

# Sentinel batch ID for count-only moments, which are the same for all candidates.
ALL_BATCHES = -1


class TrainAndHoldout:
    """Training and holdout ratings, prepared for evaluating many candidate models.

    ``movies`` has one row per movie in the training set: ``genres``, ``year``, the rating count ``n``
    and ``total``, the sum of its ratings' deviations from the global mean.
    """

    def __init__(self, train: DataFrame, holdout: DataFrame, catalogue: DataFrame):
        columns = ("user_id", "movie_id", "rating")
        ratings = union_train_and_holdout(
            train.select(*columns), holdout.select(*columns)
        )
        totals = train.groupBy("movie_id").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
        totals = totals.join(movie_attributes(catalogue), "movie_id", "left")
        self._skew = SkewProfile(ratings)
        (movies, (mean,)), self._hot_users = run_concurrently(
            train.sparkSession,
            [
                lambda: Lookup.build_with_totals(
                    totals, ["movie_id"], ["coalesce(sum(total) / sum(n), 0)"]
                ),
                lambda: self._skew.hot("user_id"),
            ],
        )
        self.movies = movies.select(
            "genres", "year", "n", f"total - n * {double(mean)} AS total"
        )
        self._rows = ratings.selectExpr(
            "user_id", "movie_id", "is_held", f"rating - {double(mean)} AS centred"
        )

    def moments(
        self,
        movies: Lookup,
        offsets: Sequence[str],
        user_penalties: Sequence[str],
        n_batches: int = 1,
    ) -> DataFrame:
        """Fit the user effect for each candidate and return residual moments by genres and by year.

        A candidate is defined by two SQL expressions: its offset (the effects fitted before the user
        effect, evaluated against ``movies``) and its user penalty. Both may reference ``batch``, which
        ranges from 0 to ``n_batches - 1``. Rows are replicated per batch only after the shuffle.

        The materialised result has ``genres``, ``year``, ``batch``, ``is_held``, ``n`` and the arrays ``totals``
        and ``squares``. Holdout rows whose user or movie is not in the training set are excluded.

        Grouping the arrays by both keys would make every task shuffle wide partial aggregates for each
        (genres, year) pair it sees, and the number of pairs grows with the catalogue. Each pair therefore
        stores only ``n``, under ``ALL_BATCHES``, while the arrays are aggregated by genres and by year
        separately. The ``of_genres`` and ``of_year`` flags mark which grouping keys apply to a row. Summing
        the rows that apply to a level gives its ``n`` and ``totals``; summing all rows gives ``squares``.
        """
        residuals = [f"centred - {offset}" for offset in offsets]
        effects = array_sql(
            f"sum({res}) / (count(*) + {penalty})"
            for res, penalty in zip(residuals, user_penalties)
        )
        user_residuals = [
            f"{res} - get(user_effects, {i})" for i, res in enumerate(residuals)
        ]
        sums = (
            f"sum({res}) FILTER (WHERE of_genres != of_year)" for res in user_residuals
        )
        squares = (
            f"sum(pow({res}, 2)) FILTER (WHERE is_held AND NOT of_genres)"
            for res in user_residuals
        )
        agg_exprs = (
            F.expr("count_if(of_genres AND of_year) AS n"),
            F.expr(array_sql(sums)).alias("totals"),
            F.expr(array_sql(squares)).alias("squares"),
        )

        def join_user_effects(df: DataFrame, train: DataFrame) -> DataFrame:
            batches = train.selectExpr(
                "*", f"explode(sequence(0, {n_batches - 1})) AS batch"
            )
            users = batches.groupBy("user_id", "batch").agg(
                F.expr(effects).alias("user_effects")
            )
            return salted_join(df, users, ["user_id"], self._hot_users)

        def aggregate(joined: DataFrame) -> DataFrame:
            exploded = joined.selectExpr(
                "*", "explode(IF(batch = 0, array(0, 1, 2), array(0, 1))) AS copy"
            )
            flagged = exploded.selectExpr(
                "*", "copy != 1 AS of_genres", "copy != 0 AS of_year"
            )
            keys = (
                F.expr(f"IF(of_{key}, {key}, NULL) AS {key}")
                for key in ("genres", "year")
            )
            batch = F.expr(f"IF(of_genres AND of_year, {ALL_BATCHES}, batch) AS batch")
            return materialize(
                flagged.groupBy(*keys, "of_genres", "of_year", batch, "is_held").agg(
                    *agg_exprs
                )
            )

        if (
            movies.is_broadcast
        ):  # Repeating a broadcast join after each shuffle is cheaper than shuffling its output
            train = repartition_for_wide_aggregation(
                self._rows.where("NOT is_held"), "user_id", self._hot_users
            )
            return aggregate(
                movies.attach(
                    join_user_effects(self._rows, movies.attach(train, "inner")),
                    "inner",
                )
            )
        if lookup := SplitLookup.of(movies, "n"):
            with gathered(
                lookup.attach_rare(self._rows, "inner", self._skew),
                "user_id",
                self._hot_users,
            ) as df:
                return aggregate(
                    lookup.attach(
                        join_user_effects(df, lookup.attach(df.where("NOT is_held")))
                    )
                )
        with gathered(
            movies.attach(self._rows, "inner", self._skew), "user_id", self._hot_users
        ) as df:
            return aggregate(join_user_effects(df, df.where("NOT is_held")))

    def moments_per_movie(
        self, offsets: DataFrame, width: int, user_penalty: float
    ) -> DataFrame:
        """Like :meth:`moments`, for ``width`` candidates whose offsets are precomputed rather than SQL expressions.

        ``offsets`` has ``movie_id`` and an array of offsets for each movie in ``movies``. The materialised
        result has one row per movie: ``n_held`` and the arrays ``totals``, ``held_totals`` and ``held_squares``.
        These aggregate the residuals after subtracting the mean and the user effect, but not the offsets.
        """

        def user_terms(*columns: np.ndarray) -> Iterator[np.ndarray]:
            *offset_cols, is_held, centred = columns
            yield 1 - is_held
            yield from ((1 - is_held) * (centred - offset) for offset in offset_cols)

        def user_effects(sums: np.ndarray) -> np.ndarray:
            return sums[:, 1:] / np.where(
                sums[:, :1] > 0, sums[:, :1] + user_penalty, np.nan
            )

        def movie_terms(*columns: np.ndarray) -> Iterator[np.ndarray]:
            *effects, is_held, centred = columns
            is_scored = is_held * ~np.isnan(effects[0])
            residuals = [np.nan_to_num(centred - effect) for effect in effects]
            yield is_scored
            for weight, power in ((1 - is_held, 1), (is_scored, 1), (is_scored, 2)):
                yield from (weight * residual**power for residual in residuals)

        train_movies = Lookup.measure(offsets.select("movie_id"), "movie_id")
        with UserBlocks(
            train_movies.attach(self._rows, "left_semi", self._skew), like=self._rows
        ) as blocks:
            sums = materialize(
                blocks.there_and_back(
                    offsets, user_terms, user_effects, movie_terms, np.asarray
                )
            )
        names = enumerate(["totals", "held_totals", "held_squares"])
        arrays = (
            f"slice(vector, {2 + i * width}, {width}) AS {name}" for i, name in names
        )
        return sums.selectExpr("movie_id", "bigint(get(vector, 0)) AS n_held", *arrays)


def shrunk_effect(penalty: str, over_clause: str = "") -> str:
    """Build SQL for a level's regularized effect from its training moments, as an aggregate or window expression."""
    return f"sum(IF(is_held, NULL, total)) {over_clause} / (sum(IF(is_held, NULL, n)) {over_clause} + {penalty})"


def subtract_effect(moments: DataFrame) -> DataFrame:
    """Return the moments after subtracting the ``effect`` column from every residual."""
    updated_cols = {
        "total": F.expr("total - n * effect"),
        "squares": F.expr("squares - 2 * effect * total + n * effect * effect"),
    }
    return moments.withColumns(updated_cols).drop("effect")


def holdout_rmse(moments: DataFrame, n_trials: int) -> DataFrame:
    """Return ``trial, n_scored, rmse`` for trials 0 to ``n_trials - 1``. The RMSE is null if no rows were scored."""
    holdout = moments.where("is_held").select("trial", "n", "squares")
    zero_rows = moments.sparkSession.range(n_trials, numPartitions=1).selectExpr(
        "int(id)", "0L", "0D"
    )
    return (
        holdout.union(zero_rows)
        .groupBy("trial")
        .agg(
            F.expr("sum(n) AS n_scored"),
            F.expr("sqrt(try_divide(greatest(sum(squares), 0), sum(n))) AS rmse"),
        )
    )
