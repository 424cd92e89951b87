"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.streams`, after all input has been processed."""

from starfit.plans.common_sql import EVENTS, HISTORY, predictions_sql, rmse
from starfit.plans.fitting_sql import ENRICHED_REQUESTS
from starfit.plans.loading_sql import JOINED_EXPORTS

_DAY_MICROS = 86_400_000_000
_RATED_DAY = "make_timestamp(epoch_us(rated_at))::DATE"
_HISTORY_AND_EVENTS = f"""(
    SELECT *, false AS is_new FROM {HISTORY} UNION ALL BY NAME SELECT *, true AS is_new FROM {EVENTS}
)"""

TOTALS_BY_RELEASE_YEAR = f"""
SELECT year, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ({JOINED_EXPORTS}) GROUP BY year
"""

ACCEPTED_EVENTS = f"""
SELECT * EXCLUDE (genres, year), coalesce(epoch_us(arrived_at) - epoch_us(rated_at) > {_DAY_MICROS}, false) AS is_late
FROM {EVENTS}
"""

LIVE_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n_ratings, count(*) FILTER (is_new) AS n_new,
    round(sum(rating - mu) / (count(*) + 5), 9) + 0 AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM {_HISTORY_AND_EVENTS}) GROUP BY movie_id
"""

LIVE_USER_EFFECTS = f"""
SELECT user_id, count(*) FILTER (NOT is_new) AS n_history, count(*) FILTER (is_new) AS n_new,
    round(sum(rating - mu - coalesce(movie_effect, 0)) / (count(*) + 5), 9) + 0 AS effect
FROM {predictions_sql(_HISTORY_AND_EVENTS)} GROUP BY user_id HAVING n_new > 0
"""

SERVED_PREDICTIONS = f"""
SELECT request_id, user_id, movie_id, lenient_pred AS pred, base_pred IS NULL AS is_cold
FROM {predictions_sql(ENRICHED_REQUESTS)}
"""

DAILY_ERROR = f"""
SELECT {_RATED_DAY} AS rated_day, count(pred) AS n_scored, count(*) - count(pred) AS n_unscored,
    avg(rating - pred) AS avg_res, {rmse()} AS rmse, rmse <= 0.86490 AS meets_target
FROM {predictions_sql(EVENTS)} GROUP BY rated_day
"""

MOVIE_DRIFT = f"""
SELECT movie_id, to_timestamp(epoch({_RATED_DAY} - range::INTEGER)) AS window_start, count(*) AS n_ratings,
    avg(rating - lenient_pred) AS avg_res, abs(avg_res) > 3 / sqrt(n_ratings) AS is_drifting
FROM {predictions_sql(EVENTS)}, range(3)
WHERE rated_at IS NOT NULL GROUP BY movie_id, window_start HAVING n_ratings >= 5
"""

REQUEST_OUTCOMES = f"""
SELECT request_id, event_id, user_id, movie_id, rating, pred, rating - pred AS residual
FROM {predictions_sql(ENRICHED_REQUESTS)} JOIN {EVENTS} USING (user_id, movie_id)
WHERE epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND {7 * _DAY_MICROS}
"""
