"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.profile`."""

from starfit.plans.common_sql import (
    HISTORY,
    HOLDOUT,
    NEAREST_MONTH,
    IS_PLAUSIBLE_TIME,
    IS_USABLE,
)

INPUT_CHECKS = f"""
WITH faults(check_name, n_failed) AS (
    SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'off_scale', count(*) FILTER (isnan(rating) OR rating NOT BETWEEN 0.5 AND 5) FROM ratings
    UNION ALL SELECT 'bad_time', count(*) FROM ratings WHERE ({IS_PLAUSIBLE_TIME}) IS NOT TRUE
    UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id))
        FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)
SELECT check_name, (SELECT count(*) FROM ratings) AS n_rows, n_failed, n_failed = 0 AS passed FROM faults
"""

MATRIX_DENSITY = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    n_users * n_movies AS n_cells,
    round(100 * n_ratings / nullif(n_cells, 0), 1) AS density_pct,
    n_cells / nullif(n_ratings, 0) AS cells_per_rating
FROM ratings WHERE {IS_USABLE}
"""

SINGLETON_MOVIES = f"""
SELECT count(*) AS n_movies, count(*) FILTER (n = 1) AS n_single, 100 * n_single / nullif(n_movies, 0) AS single_pct
FROM (SELECT count(*) AS n FROM ratings WHERE {IS_USABLE} GROUP BY movie_id)
"""

MOVIES_RATED_ONCE = f"""
SELECT movie_id, user_id, rating, title FROM ratings LEFT JOIN movies USING (movie_id)
WHERE {IS_USABLE} QUALIFY count(*) OVER (PARTITION BY movie_id) = 1
"""

DEVELOPMENT_SUMMARY = f"""
SELECT count(*) AS n_rows, 6 AS n_columns, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
    count(DISTINCT [genres]) AS n_genres, count(DISTINCT [year]) AS n_years,
    avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM (FROM {HISTORY} UNION ALL FROM {HOLDOUT})
"""

RATING_DISTRIBUTION = f"""
SELECT range / 2 AS stars, count(rating) AS n_ratings, count(*) FILTER (rating != range / 2) AS n_between
FROM range(1, 11) LEFT JOIN {HISTORY} ON round(2 * rating) = range GROUP BY range
"""


def _statistics_sql(group_key: str) -> str:
    return f"""
    SELECT {group_key}, count(*) AS n_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating,
        sd_rating / sqrt(n_ratings) AS se_rating,
        to_timestamp(min(rated_epoch) FILTER ({IS_PLAUSIBLE_TIME})) AS first_rated_at,
        first(rating ORDER BY rated_epoch, rating) FILTER ({IS_PLAUSIBLE_TIME}) AS first_rating
    FROM ratings WHERE {IS_USABLE} GROUP BY 1
    """


MOVIE_STATISTICS = _statistics_sql("movie_id")

MONTHLY_STATISTICS = _statistics_sql(f"{NEAREST_MONTH} AS month")
