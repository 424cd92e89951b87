"""DuckDB SQL equivalents of :mod:`starfit.plans.tuning`, running one full fit per parameter setting."""

from itertools import permutations

from starfit.plans.common_sql import GRID, HISTORY, HOLDOUT, predictions_sql, rmse


def tuning_curve_sql(
    penalties: str, train: str = HISTORY, holdout: str = HOLDOUT
) -> str:
    """Build a query for the RMSE at each grid value ``lam``; ``penalties`` lists four expressions in terms of it."""
    predictions = predictions_sql(
        holdout, f"SELECT lam, {penalties} FROM {GRID}", train
    )
    return f"""
    SELECT lam, count(pred) AS n_scored, {rmse()} AS rmse FROM {GRID} LEFT JOIN {predictions} ON lam = setting GROUP BY lam
    """


MOVIE_PENALTY_CURVE = tuning_curve_sql("lam, 0, 0, 0")

SHARED_PENALTY_CURVE = tuning_curve_sql("lam, lam, lam, lam")

BEST_PENALTIES = f"""
WITH curves AS (
    SELECT 'Model 2' AS model, * FROM ({MOVIE_PENALTY_CURVE})
    UNION ALL SELECT 'Model 3', * FROM ({SHARED_PENALTY_CURVE})
),
best AS (
    SELECT model, IF(rmse IS NULL, NULL, lam) AS lam, rmse FROM curves
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(rmse, 13) NULLS LAST, curves.lam) = 1
)
SELECT *, 'Optimal lambda is ' || printf('%g', lam) AS message FROM best
"""

_FACTOR_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year": "year",
}


def _factor_order_rmse_sql(order: tuple[str, ...]) -> str:
    residuals = "centred"
    for factor in order:
        residuals = f"""(
            SELECT * REPLACE (rest - sum(rest * is_fitted) OVER w / (sum(is_fitted) OVER w + 5) AS rest)
            FROM {residuals} WINDOW w AS (PARTITION BY {_FACTOR_COLUMNS[factor]})
        )"""
    return f"""
    SELECT '{",".join(order)}' AS factor_order, count(*) AS n_scored, sqrt(avg(rest * rest)) AS rmse
    FROM {residuals} WHERE is_fitted = 0
    """


FACTOR_ORDER_ERRORS = f"""
WITH train AS MATERIALIZED {HISTORY},
centred AS MATERIALIZED (
    SELECT *, rating - (SELECT avg(rating) FROM train) AS rest
    FROM (
        SELECT *, 1 AS is_fitted FROM train
        UNION ALL
        SELECT *, 0 FROM {HOLDOUT}
        WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)
    )
)
{"UNION ALL".join(map(_factor_order_rmse_sql, permutations(_FACTOR_COLUMNS)))}
"""
