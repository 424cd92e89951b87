"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.study` that involve no random sampling."""

from starfit.plans.common_sql import (
    FINAL,
    HISTORY,
    HOLDOUT,
    predictions_sql,
    rmse,
    shared_penalty_sql,
)
from starfit.plans.loading_sql import JOINED_EXPORTS
from starfit.plans.tuning_sql import BEST_PENALTIES

_DEVELOPMENT = f"(FROM {HISTORY} UNION ALL FROM {HOLDOUT})"

HISTORY_AND_HOLDOUT = f"(SELECT *, true AS is_fitted FROM {HISTORY} UNION ALL SELECT *, false FROM {HOLDOUT})"

UNREGULARIZED_MODEL_SCORES = f"""
WITH errors AS (
    SELECT model, mu, is_fitted, pow(rating - IF(model = 'Baseline', base_pred, pred), 2) AS squared
    FROM (VALUES ('Baseline'), ('Model 1')) models(model)
    LEFT JOIN {predictions_sql(HISTORY_AND_HOLDOUT, shared_penalty_sql(0))} ON true
)
SELECT model, min(mu) AS mu, count(*) FILTER (is_fitted) AS n_fit,
    count(squared) FILTER (NOT is_fitted) AS n_scored,
    count(*) FILTER (NOT is_fitted AND squared IS NULL) AS n_skipped,
    sqrt(avg(squared) FILTER (is_fitted)) AS train_rmse,
    sqrt(avg(squared) FILTER (NOT is_fitted)) AS test_rmse
FROM errors GROUP BY model
"""

_REFIT_SETTINGS = """
SELECT model, lam, lam * (model = 'Model 3')::INT, lam * (model = 'Model 3')::INT, lam * (model = 'Model 3')::INT
FROM models
"""

_EXACT_COMPARISON = f"""
WITH models AS MATERIALIZED (
    SELECT model, method, coalesce(lam, 0) AS lam
    FROM (
        VALUES ('Baseline', 'Movie + user effects'), ('Model 1', 'Movie + user + genre + year effects'),
            ('Model 2', 'Movie effect regularization'), ('Model 3', 'All effects regularization')
    ) labels(model, method)
    LEFT JOIN ({BEST_PENALTIES}) USING (model)
)
SELECT model, method, lam, count(pred) AS n_scored, {rmse("IF(model = 'Baseline', base_pred, pred)")} AS rmse
FROM models LEFT JOIN {predictions_sql(FINAL, _REFIT_SETTINGS, _DEVELOPMENT)} ON model = setting
GROUP BY model, method, lam
"""

MODEL_COMPARISON = (
    f"SELECT * REPLACE (round(rmse, 5) AS rmse) FROM ({_EXACT_COMPARISON})"
)

REPORT_METRICS = f"""
WITH size AS (
    SELECT count(*) AS n_rows, 6 AS n_columns, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
    FROM {_DEVELOPMENT}
),
best AS (
    SELECT first(model ORDER BY round(rmse, 5), model) AS best_model,
        first(method ORDER BY round(rmse, 5), model) AS best_method,
        round(min(rmse), 5) AS best_rmse,
        min(rmse) FILTER (model = 'Baseline') AS baseline,
        min(rmse) FILTER (model = 'Model 3') AS shrunk
    FROM ({_EXACT_COMPARISON}) WHERE rmse IS NOT NULL
)
SELECT * EXCLUDE (baseline, shrunk), round(100 * abs(shrunk - baseline) / nullif(baseline, 0), 2) AS gain_pct,
    best_rmse <= 0.86490 AS meets_target
FROM size, best
"""

# This query also reads the stored `splits` table.
SPLIT_PREVIEWS = f"""
WITH firsts AS (
    SELECT user_id, movie_id, rating, [rated_epoch] AS moment, min(line_no) AS first_line_no
    FROM ({JOINED_EXPORTS}) GROUP BY ALL
),
sets AS (SELECT *, [rated_epoch] AS moment, IF(split = 'validation', split, 'dev') AS set_name FROM splits)
SELECT set_name, row_number() OVER (PARTITION BY set_name ORDER BY drawn_first, first_line_no)::INTEGER AS place,
    count(*) OVER (PARTITION BY set_name) AS n_rows, first_line_no,
    user_id, movie_id, rating, rated_epoch, title, genres
FROM sets JOIN firsts USING (user_id, movie_id, rating, moment)
QUALIFY place <= 3
"""
