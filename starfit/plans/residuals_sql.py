"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.residuals`."""

from starfit.plans.common_sql import (
    GENRE_NAMES,
    HISTORY,
    NEAREST_MONTH,
    predictions_sql,
    shared_penalty_sql,
)

_UNREGULARIZED_FIT = predictions_sql(HISTORY, shared_penalty_sql(0))

BASELINE_RESIDUALS = (
    f"(SELECT *, rating - base_pred AS residual FROM {_UNREGULARIZED_FIT})"
)


def _trend_sql(group_key: str, singleton_se: str = "NULL") -> str:
    return f"""
    SELECT * EXCLUDE (mean, se), round(mean, 9) + 0 AS avg_res, round(se, 9) AS se_res,
        CASE WHEN se >= 1e-9 THEN round(1 / se, 9) END AS weight, round(mean, 9) BETWEEN -0.25 AND 0.75 AS in_range
    FROM (
        SELECT {group_key}, count(*) AS n_ratings, avg(residual) AS mean,
            IF(count(*) > 1, stddev_samp(residual) / sqrt(count(*)), {singleton_se}) AS se
        FROM {BASELINE_RESIDUALS} GROUP BY 1
    )"""


RESIDUALS_BY_MONTH = _trend_sql(f"{NEAREST_MONTH} AS month")

RESIDUALS_BY_YEAR = _trend_sql("year")

RESIDUALS_BY_GENRES = f"""
SELECT genres, row_number() OVER (ORDER BY genres NULLS FIRST) AS genres_id, * EXCLUDE (genres)
FROM ({_trend_sql("genres", "1000")})
"""

RESIDUAL_HISTOGRAM = f"""
WITH residuals AS MATERIALIZED {BASELINE_RESIDUALS},
span AS (SELECT min(residual) AS low, (max(residual) - low) / 29 AS width FROM residuals),
bins AS (
    SELECT range::INTEGER AS bin, low + range * width AS centre, IF(29 * width > 1e-9, width, 1) / 2 AS reach
    FROM range(30), span WHERE 29 * width > 1e-9 OR (range = 0 AND low IS NOT NULL)
)
SELECT bin, round(centre, 9) + 0 AS centre,
    (SELECT count(*) FROM residuals WHERE residual > bins.centre - reach AND residual <= bins.centre + reach)
        AS n_ratings
FROM bins
"""

RESIDUALS_BY_SUPPORT = f"""
WITH fit AS MATERIALIZED {_UNREGULARIZED_FIT},
levels(factor, level, residual) AS (
    SELECT 'movie', movie_id::VARCHAR, rating - pred FROM fit
    UNION ALL SELECT 'user', user_id::VARCHAR, rating - pred FROM fit
    UNION ALL SELECT 'genres', genres, rating - pred FROM fit
    UNION ALL SELECT 'year', year::VARCHAR, rating - pred FROM fit
)
SELECT factor, level, count(*) AS n_ratings, round(avg(residual), 9) + 0 AS avg_res,
    avg_res BETWEEN -1 AND 2 AS in_range
FROM levels GROUP BY factor, level
"""

RESIDUALS_BY_SINGLE_GENRE = f"""
WITH named AS (SELECT rating, residual, {GENRE_NAMES} AS names FROM {BASELINE_RESIDUALS})
SELECT genre, count(*) AS n_ratings, round(avg(rating), 9) AS avg_rating, round(avg(residual), 9) + 0 AS avg_res,
    round(stddev_samp(residual) / sqrt(count(*)), 9) AS se_res
FROM (SELECT rating, residual, unnest(IF(len(names) > 0, names, [NULL])) AS genre FROM named)
GROUP BY genre
"""

USER_GENRE_AFFINITIES = f"""
SELECT user_id, genre, count(*) AS n_ratings, round(sum(residual) / (count(*) + 5), 9) + 0 AS affinity
FROM (SELECT user_id, rating - base_pred AS residual, unnest({GENRE_NAMES}) AS genre FROM {predictions_sql(HISTORY)})
GROUP BY user_id, genre
"""
