"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.maintenance`."""

from starfit.plans.common_sql import (
    EVENTS,
    HISTORY,
    HOLDOUT,
    IS_PLAUSIBLE_TIME,
    RELEASE_YEAR,
    IS_USABLE,
    predictions_sql,
    rmse,
)
from starfit.plans.recommending_sql import RECOMMENDATIONS

CURRENT_RATINGS = f"""
WITH everything AS (
    SELECT user_id, movie_id, rating, rated_epoch, NULL::BIGINT AS event_id FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, floor(epoch(rated_at))::BIGINT, event_id FROM rating_feed
),
timed AS (
    SELECT * REPLACE (CASE WHEN {IS_PLAUSIBLE_TIME} THEN rated_epoch END AS rated_epoch) FROM everything WHERE {IS_USABLE}
)
SELECT user_id, movie_id, rating, rated_epoch,
    CASE WHEN event_id IS NULL THEN 'kept'
         WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
         ELSE 'inserted' END AS outcome
FROM timed
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC
) = 1
"""

CURRENT_CATALOGUE = f"""
WITH latest AS (
    FROM movie_updates QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, update_id DESC) = 1
),
listed AS (
    SELECT movie_id, title, genres, 'kept' AS outcome FROM movies ANTI JOIN latest USING (movie_id)
    UNION ALL
    SELECT movie_id, title, genres, IF(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted')
    FROM latest WHERE NOT is_removed
)
SELECT movie_id, title, genres, {RELEASE_YEAR} AS year, outcome FROM listed
"""


def _subtract_effect_sql(relation: str, factor_column: str) -> str:
    return f"""(
        SELECT * REPLACE (rest - sum(rest * is_fitted) OVER w / (sum(is_fitted) OVER w + 5) AS rest)
        FROM {relation} WINDOW w AS (PARTITION BY week_start, {factor_column}) QUALIFY sum(is_fitted) OVER w > 0
    )"""


WEEKLY_MODELS = f"""
WITH arrivals AS (SELECT *, date_trunc('week', make_timestamp(epoch_us(arrived_at)))::DATE AS week FROM {EVENTS}),
weeks AS (SELECT DISTINCT week AS week_start FROM arrivals),
everything AS (
    SELECT *, 1 AS is_fitted FROM {HISTORY}, weeks
    UNION ALL BY NAME SELECT *, 1 AS is_fitted FROM arrivals JOIN weeks ON week <= week_start
    UNION ALL BY NAME SELECT *, 0 AS is_fitted FROM {HOLDOUT}, weeks
),
centred AS (
    SELECT *, rating - avg(rating) FILTER (is_fitted = 1) OVER (PARTITION BY week_start) AS rest FROM everything
),
by_movie AS {_subtract_effect_sql("centred", "movie_id")},
by_user AS {_subtract_effect_sql("by_movie", "user_id")},
by_genres AS {_subtract_effect_sql("by_user", "genres")},
by_year AS {_subtract_effect_sql("by_genres", "year")}
SELECT week_start, count(*) FILTER (is_fitted = 1) AS n_fit,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    avg(rating) FILTER (is_fitted = 1) AS mu,
    count(*) FILTER (is_fitted = 0) AS n_scored, sqrt(avg(rest * rest) FILTER (is_fitted = 0)) AS rmse
FROM by_year GROUP BY week_start
"""

_VERSION_METRICS = f"""
SELECT (SELECT count(*) FROM {HISTORY}) AS n_fit, count(*) AS n_scored, {rmse("lenient_pred")} AS rmse,
    (SELECT coalesce(list(user_id || ' ' || movie_id), []) FROM ({RECOMMENDATIONS})) AS pairs
FROM {predictions_sql(HOLDOUT)}
"""

RELEASE_DECISION = f"""
WITH merged_ratings AS MATERIALIZED ({CURRENT_RATINGS}), merged_movies AS MATERIALIZED ({CURRENT_CATALOGUE}),
serving AS MATERIALIZED ({_VERSION_METRICS}),
candidate AS MATERIALIZED (WITH ratings AS (FROM merged_ratings), movies AS (FROM merged_movies) {_VERSION_METRICS}),
decision AS (
    SELECT coalesce(s.rmse - c.rmse > 1e-9, false) AS is_better, len(list_intersect(s.pairs, c.pairs)) AS n_shared
    FROM serving s, candidate c
)
SELECT version, n_fit, n_scored, rmse, is_better = (version = 'candidate') AS is_published,
    len(pairs) AS n_recommended, len(pairs) - n_shared AS n_exclusive
FROM (SELECT 'serving' AS version, * FROM serving UNION ALL SELECT 'candidate', * FROM candidate), decision
"""
