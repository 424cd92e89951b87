"""DuckDB reference queries for :mod:`starfit.plans.accuracy`."""

from starfit.plans.common_sql import (
    FINAL,
    HOLDOUT,
    NEAREST_MONTH,
    RATED_AT,
    IS_USABLE,
    predictions_sql,
    rmse,
    shared_penalty_sql,
)
from starfit.plans.fitting_sql import HOLDOUT_PREDICTIONS
from starfit.plans.study_sql import HISTORY_AND_HOLDOUT

_SCORED = f"(FROM {predictions_sql(HOLDOUT)} WHERE pred IS NOT NULL)"

MODEL_SCORES = f"""
WITH predictions AS (
    SELECT ['Baseline', 'Model 1', 'Model 2', 'Model 3'][range] AS model, rating,
        [pred_baseline, pred_model_1, pred_model_2, pred_model_3][range] AS pred
    FROM range(1, 5) LEFT JOIN ({HOLDOUT_PREDICTIONS}) ON true
)
SELECT model, count(pred) AS n_scored, count(rating) - count(pred) AS n_unscored, {rmse()} AS rmse,
    printf('%s RMSE is %.5f', model, rmse) AS message
FROM predictions GROUP BY model
"""

_MOVIE_BAND = "pow(2, floor(log2(n_movie + 0.5)))::BIGINT"

PREDICTION_INTERVALS = f"""
WITH errors AS (SELECT {_MOVIE_BAND} AS band, abs(rating - pred) AS error FROM {_SCORED}),
widths AS (
    SELECT band, list(error ORDER BY error)[(9 * (count(*) + 1) + 9) // 10] AS width FROM errors GROUP BY ROLLUP (band)
),
pairs AS (SELECT DISTINCT user_id, movie_id, pred, {_MOVIE_BAND} AS band FROM {predictions_sql(FINAL)} WHERE pred IS NOT NULL)
SELECT pairs.*, coalesce(width, (SELECT width FROM widths WHERE band IS NULL)) AS half_width
FROM pairs LEFT JOIN widths USING (band)
"""

ERROR_BY_SUPPORT = f"""
WITH scored AS MATERIALIZED (
    FROM {predictions_sql(HOLDOUT, "VALUES ('plain', 0, 0, 0, 0), ('shrunk', 5, 5, 5, 5)")} WHERE pred IS NOT NULL
)
SELECT factor, pow(2, floor(log2(n + 0.5)))::BIGINT AS band, count(*) FILTER (setting = 'plain') AS n_scored,
    {rmse("IF(setting = 'plain', pred, NULL)")} AS rmse_plain,
    {rmse("IF(setting = 'shrunk', pred, NULL)")} AS rmse_shrunk
FROM (SELECT *, 'movie' AS factor, n_movie AS n FROM scored UNION ALL SELECT *, 'user', n_user FROM scored)
GROUP BY factor, band
"""

CALIBRATION = f"""
SELECT floor(round(pred, 9) * 2) / 2 + 0 AS band, count(*) AS n_scored, avg(pred) AS avg_pred,
    avg(rating) AS avg_rating, {rmse()} AS rmse, {rmse("least(greatest(pred, 0.5), 5)")} AS rmse_clipped
FROM {_SCORED} GROUP BY band
"""

LARGEST_ERRORS = f"""
SELECT row_number() OVER (ORDER BY round(abs(rating - pred), 9) DESC, user_id, movie_id, rating)::INTEGER AS place,
    user_id, movie_id, title, rating, pred, rating - pred AS residual,
    n_movie AS n_movie_ratings, n_user AS n_user_ratings
FROM {_SCORED} LEFT JOIN movies USING (movie_id)
QUALIFY place <= 100
"""

COLD_START_ERRORS = f"""
SELECT IF(n_user IS NULL, IF(n_movie IS NULL, 'both_new', 'new_user'), IF(n_movie IS NULL, 'new_movie', 'known'))
        AS segment,
    count(*) AS n_scored, {rmse("lenient_pred")} AS rmse, {rmse("mu")} AS rmse_mean_only
FROM {predictions_sql(HOLDOUT)} GROUP BY segment
"""

RANKING_QUALITY = f"""
WITH items AS (SELECT user_id, movie_id, avg(rating) AS gain, round(min(pred), 9) AS pred FROM {_SCORED} GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pred DESC, movie_id) AS place,
        row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal
    FROM items
)
SELECT user_id, count(*) AS n_movies, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
    dcg / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
FROM placed GROUP BY user_id HAVING count(*) >= 2
"""

GAIN_SIGNIFICANCE = f"""
WITH gains AS (
    SELECT 'Model ' || range AS model,
        pow(rating - pred_baseline, 2) - pow(rating - [pred_model_1, pred_model_2, pred_model_3][range], 2) AS gain
    FROM range(1, 4) LEFT JOIN ({HOLDOUT_PREDICTIONS}) ON true
)
SELECT model, count(gain) AS n_scored, avg(gain) AS avg_gain, stddev_samp(gain) / sqrt(count(gain)) AS se_gain,
    coalesce(avg_gain > 1.96 * se_gain, false) AS is_significant
FROM gains GROUP BY model
"""

EFFECT_CONTRIBUTIONS = f"""
WITH steps AS (
    SELECT range::INTEGER AS n_effects, is_fitted, rating,
        list_sum([mu, movie_effect, user_effect, genres_effect, year_effect][:range + 1]) AS so_far
    FROM range(5) LEFT JOIN {predictions_sql(HISTORY_AND_HOLDOUT, shared_penalty_sql(0))} ON pred IS NOT NULL
)
SELECT n_effects, ['mu', 'movie', 'user', 'genres', 'year'][n_effects + 1] AS last_factor,
    {rmse("IF(is_fitted, so_far, NULL)")} AS train_rmse,
    CASE WHEN count(DISTINCT rating) FILTER (is_fitted) > 1
        THEN round(1 - pow(train_rmse, 2) / var_pop(rating) FILTER (is_fitted), 9) + 0 END AS explained_share,
    {rmse("IF(is_fitted, NULL, so_far)")} AS test_rmse
FROM steps GROUP BY n_effects
"""

MONTH_EFFECT_ERRORS = f"""
WITH dated AS (SELECT *, {NEAREST_MONTH} AS month FROM {predictions_sql(HISTORY_AND_HOLDOUT)} WHERE pred IS NOT NULL),
effects AS (
    SELECT *, sum(IF(is_fitted, rating - pred, 0)) OVER w / (sum(is_fitted::INT) OVER w + 5) AS month_effect
    FROM dated WINDOW w AS (PARTITION BY month)
)
SELECT (SELECT count(*) FROM (SELECT DISTINCT month FROM dated WHERE is_fitted)) AS n_months, count(*) AS n_scored,
    {rmse()} AS rmse_without, {rmse("pred + month_effect")} AS rmse_with
FROM effects WHERE NOT is_fitted
"""

YEARLY_BACKTEST = f"""
WITH dated AS (SELECT *, year({RATED_AT})::INTEGER AS made FROM ratings WHERE {IS_USABLE}),
years AS (SELECT DISTINCT made AS rating_year FROM dated WHERE made > (SELECT min(made) FROM dated)),
centred AS (
    SELECT *, (made < rating_year)::INT AS is_fitted,
        rating - avg(rating) FILTER (made < rating_year) OVER (PARTITION BY rating_year) AS rest
    FROM dated JOIN years ON made <= rating_year
),
by_movie AS (
    SELECT * REPLACE (rest - sum(rest * is_fitted) OVER w / (sum(is_fitted) OVER w + 5) AS rest),
        sum(is_fitted) OVER w AS n_movie
    FROM centred WINDOW w AS (PARTITION BY rating_year, movie_id)
),
by_user AS (
    SELECT * REPLACE (rest - sum(rest * is_fitted) OVER w / (sum(is_fitted) OVER w + 5) AS rest),
        sum(is_fitted) OVER w AS n_user
    FROM by_movie WINDOW w AS (PARTITION BY rating_year, user_id)
)
SELECT rating_year, count(*) FILTER (is_fitted = 1) AS n_fit, count(*) FILTER (is_fitted = 0) AS n_scored,
    count(*) FILTER (is_fitted = 0 AND (n_movie = 0 OR n_user = 0)) AS n_cold,
    sqrt(avg(rest * rest) FILTER (is_fitted = 0)) AS rmse
FROM by_user GROUP BY rating_year
"""
