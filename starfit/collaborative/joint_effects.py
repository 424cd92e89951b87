"""Joint estimation of movie and user effects, in contrast to the sequential model, which fits each only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.collaborative.matrix import PAIR_KEY, RatingMatrix
from starfit.functions.sql_text import double
from starfit.operators.joins import Lookup
from starfit.operators.linear_systems import solve_conjugate_gradient
from starfit.operators.rating_models import DEFAULT_PENALTY
from starfit.runtime import materialize


def fit_joint_effects(
    ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 2e-4,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit movie and user effects by ridge regression and return ``factor, level_id, n_ratings, adjusted_rating``.

    ``adjusted_rating`` is the global mean plus the effect. The optimal user effects have a closed form
    given the movie effects, so eliminating them leaves one linear system over the movies. It is solved
    by conjugate gradients, with one pass over the cells per iteration. Alternating between the two
    sides would converge slowly wherever a user and a movie share most of their ratings.

    The system is diagonally dominant, so its residual gives an error bound that guarantees every effect
    is within ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("Joint effects are only unique under a positive penalty.")
    lam = double(penalty)
    cells = ratings.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    with RatingMatrix(cells) as matrix:
        ((mean,),) = matrix.cells.selectExpr("sum(total) / sum(n)").collect()
        centered_total = f"(total - n * {double(mean)})"
        users = matrix.per_user(
            None,
            F.expr(f"sum({centered_total}) AS user_excess"),
            F.expr(f"sum(n) + {lam} AS size"),
        )
        initial_state = matrix.per_movie(
            users,
            F.expr("sum(n) AS n_ratings"),
            F.expr(f"sum(n) + {lam} AS own"),
            F.expr(f"sum({centered_total} - n * user_excess / size) AS residual"),
            F.expr(f"{lam} + sum(n - n * (n / size)) AS diagonal"),
            F.expr(f"{lam} + sum(n * {lam} / size) AS margin"),
        )

        def apply_user_coupling(directions: Lookup) -> DataFrame:
            user_shifts = matrix.per_user(
                directions, F.expr(f"sum(n * direction) / (sum(n) + {lam}) AS shift")
            )
            return matrix.per_movie(user_shifts, F.expr("-sum(n * shift) AS product"))

        solution = solve_conjugate_gradient(
            initial_state, "movie_id", apply_user_coupling, tolerance, max_iterations
        )
        users = matrix.per_user(
            Lookup.measure(solution.select("movie_id", "effect"), "movie_id"),
            F.expr("sum(n) AS n_ratings"),
            F.expr(f"sum({centered_total} - n * effect) / (sum(n) + {lam}) AS effect"),
        )
        output_columns = ("n_ratings", f"{double(mean)} + effect AS adjusted_rating")
        movies = solution.selectExpr(
            "'movie' AS factor", "movie_id AS level_id", *output_columns
        )
        return materialize(
            movies.union(users.selectExpr("'user'", "user_id", *output_columns))
        )
