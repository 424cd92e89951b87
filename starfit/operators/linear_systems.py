"""Distributed solver for linear systems with one DataFrame row per unknown."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.errors import ConvergenceError
from starfit.functions.sql_text import double
from starfit.operators.joins import Lookup
from starfit.runtime import materialize, materialize_with_aggregates


def solve_conjugate_gradient(
    unknowns_df: DataFrame,
    key: str,
    matvec: Callable[[Lookup], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient and add the solution as ``effect``.

    The matrix must be symmetric and positive definite. It is the sum of the diagonal column ``own`` and the
    operator ``matvec``, which maps a table of ``direction`` to a table of ``product``. ``unknowns_df`` also
    holds the right-hand side as ``residual``, the matrix's full ``diagonal``, and a ``margin``: the solver
    converges once no absolute residual exceeds ``tolerance`` times its margin. Each iteration collects only
    a few scalar aggregates to the driver.
    """
    state_df = materialize(unknowns_df).selectExpr(
        "*", "0D AS effect", "0D AS direction"
    )
    direction_lookup = Lookup.measure(state_df.select(key, "direction"), key)
    prev_rho = None
    for _ in range(max_iterations):
        rho, max_scaled_residual = state_df.selectExpr(
            "sum(residual * residual / diagonal)", "max(abs(residual) / margin)"
        ).first()
        if max_scaled_residual is None or max_scaled_residual <= tolerance:
            return state_df
        beta = rho / prev_rho if prev_rho else 0.0
        state_df = state_df.withColumn(
            "direction", F.expr(f"residual / diagonal + {double(beta)} * direction")
        )

        products_df = matvec(
            direction_lookup.with_rows(state_df.select(key, "direction"))
        ).hint("merge")
        state_df = state_df.join(products_df, key).selectExpr(
            "* EXCEPT (product)", "own * direction + product AS response"
        )
        state_df, (curvature,) = materialize_with_aggregates(
            state_df, ["sum(direction * response)"]
        )

        alpha = double(rho / curvature)
        updates = {
            "effect": F.expr(f"effect + {alpha} * direction"),
            "residual": F.expr(f"residual - {alpha} * response"),
        }
        state_df = state_df.withColumns(updates).drop("response")
        prev_rho = rho
    raise ConvergenceError(
        f"The effects per {key} are not within {tolerance} after {max_iterations} steps."
    )
