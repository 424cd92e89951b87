"""DuckDB reference queries for :mod:`starfit.plans.fitting`."""

from starfit.plans.common_sql import (
    HISTORY,
    HOLDOUT,
    RELEASE_YEAR,
    predictions_sql,
    shared_penalty_sql,
)

_UNREGULARIZED_FIT = predictions_sql(HISTORY, shared_penalty_sql(0))

ENRICHED_REQUESTS = f"""(
    SELECT r.*, genres, {RELEASE_YEAR} AS year FROM score_requests r LEFT JOIN movies USING (movie_id)
)"""

MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n_ratings, round(avg(rating - mu), 9) + 0 AS effect,
    round(sum(rating - mu) / (count(*) + 5), 9) + 0 AS shrunk_effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM {HISTORY}) GROUP BY movie_id
"""

USER_EFFECTS = f"""
SELECT user_id, count(*) AS n_ratings, round(min(user_effect), 9) + 0 AS effect FROM {_UNREGULARIZED_FIT} GROUP BY user_id
"""

GENRES_EFFECTS = f"""
SELECT genres, count(*) AS n_ratings, round(min(genres_effect), 9) + 0 AS effect FROM {_UNREGULARIZED_FIT} GROUP BY genres
"""

YEAR_EFFECTS = f"""
SELECT year, count(*) AS n_ratings, round(min(year_effect), 9) + 0 AS effect FROM {_UNREGULARIZED_FIT} GROUP BY year
"""

TRAINING_RESIDUALS = f"""
SELECT user_id, movie_id, rating, rated_epoch,
    round(rating - base_pred, 9) + 0 AS baseline_residual, round(rating - pred, 9) + 0 AS model_1_residual
FROM {_UNREGULARIZED_FIT}
"""

_PENALTY_SETTINGS = (
    "VALUES ('plain', 0, 0, 0, 0), ('movie', 5, 0, 0, 0), ('all', 5, 5, 5, 5)"
)

HOLDOUT_PREDICTIONS = f"""
WITH pairs AS (
    SELECT user_id, movie_id,
        min(base_pred) FILTER (setting = 'plain') AS pred_baseline,
        min(pred) FILTER (setting = 'plain') AS pred_model_1,
        min(pred) FILTER (setting = 'movie') AS pred_model_2,
        min(pred) FILTER (setting = 'all') AS pred_model_3
    FROM {predictions_sql(HOLDOUT, _PENALTY_SETTINGS)} GROUP BY ALL
)
SELECT * EXCLUDE (genres, year) FROM {HOLDOUT} JOIN pairs USING (user_id, movie_id)
"""

EXPLAINED_PREDICTIONS = f"""
SELECT user_id, movie_id, rating, rated_epoch, genres, year,
    mu, movie_effect, user_effect, genres_effect, year_effect, pred
FROM {predictions_sql(HOLDOUT)}
"""

REGULARIZED_MODEL = f"""
WITH fit AS MATERIALIZED {predictions_sql(HISTORY)},
levels(factor, level, n_ratings, effect) AS (
    SELECT 'mu', NULL::VARCHAR, count(*), avg(rating) FROM fit
    UNION ALL SELECT 'movie', movie_id::VARCHAR, count(*), min(movie_effect) FROM fit GROUP BY movie_id
    UNION ALL SELECT 'user', user_id::VARCHAR, count(*), min(user_effect) FROM fit GROUP BY user_id
    UNION ALL SELECT 'genres', genres, count(*), min(genres_effect) FROM fit GROUP BY genres
    UNION ALL SELECT 'year', year::VARCHAR, count(*), min(year_effect) FROM fit GROUP BY year
)
SELECT * REPLACE (round(effect, 9) + 0 AS effect) FROM levels
"""

REQUEST_PREDICTIONS = f"SELECT request_id, user_id, movie_id, pred FROM {predictions_sql(ENRICHED_REQUESTS)}"

ORDER_LINE_EFFECTS = """
WITH centred AS (SELECT *, l_quantity - avg(l_quantity) OVER () AS rest FROM lineitem WHERE isfinite(l_quantity)),
by_part AS (
    SELECT *, sum(rest) OVER w / (count(*) OVER w + 5) AS part_effect
    FROM centred WINDOW w AS (PARTITION BY l_partkey)
),
by_supplier AS (
    SELECT *, sum(rest - part_effect) OVER w / (count(*) OVER w + 5) AS supplier_effect
    FROM by_part WINDOW w AS (PARTITION BY l_suppkey)
),
levels(factor, level, n_rows, effect) AS (
    SELECT 'mu', NULL::VARCHAR, count(*), avg(l_quantity) FROM centred
    UNION ALL SELECT 'l_partkey', l_partkey::VARCHAR, count(*), min(part_effect) FROM by_part GROUP BY l_partkey
    UNION ALL SELECT 'l_suppkey', l_suppkey::VARCHAR, count(*), min(supplier_effect) FROM by_supplier GROUP BY l_suppkey
    UNION ALL SELECT 'l_returnflag', l_returnflag, count(*), avg(rest - part_effect - supplier_effect)
        FROM by_supplier GROUP BY l_returnflag
)
SELECT * REPLACE (round(effect, 9) + 0 AS effect) FROM levels
"""
