"""DuckDB reference queries for :mod:`starfit.plans.history`."""

from starfit.plans.common_sql import IS_PLAUSIBLE_TIME, RELEASE_YEAR, IS_USABLE

_PRECEDING_WINDOW = (
    "ORDER BY rated_epoch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_FEATURES = f"""
WITH by_movie AS (
    SELECT *, avg(rating) OVER ({_PRECEDING_WINDOW}) AS mu, count(*) OVER w AS n_movie_ratings,
        (coalesce(sum(rating) OVER w, 0) + 5 * mu) / (n_movie_ratings + 5) AS movie_mean
    FROM ratings WHERE {IS_USABLE} AND {IS_PLAUSIBLE_TIME} WINDOW w AS (PARTITION BY movie_id {_PRECEDING_WINDOW})
)
SELECT user_id, movie_id, rating, rated_epoch, n_movie_ratings, count(*) OVER w AS n_user_ratings, mu, movie_mean,
    movie_mean + coalesce(sum(rating - movie_mean) OVER w, 0) / (n_user_ratings + 5) AS pred
FROM by_movie WINDOW w AS (PARTITION BY user_id {_PRECEDING_WINDOW})
"""

CATALOGUE_VERSIONS = f"""
WITH versions AS (
    SELECT movie_id, true AS is_listed, title, genres, NULL AS valid_from FROM movies
    UNION ALL
    SELECT DISTINCT movie_id, false, NULL, NULL, NULL FROM movie_updates ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT movie_id, NOT is_removed, IF(is_removed, NULL, title), IF(is_removed, NULL, genres), changed_at
    FROM movie_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY movie_id, changed_at)
)
SELECT movie_id, is_listed, title, genres, {RELEASE_YEAR} AS year, valid_from,
    lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM versions
"""

RATINGS_WITH_CATALOGUE_HISTORY = f"""
WITH events AS (
    SELECT DISTINCT event_id, user_id, movie_id, rating, coalesce(rated_at, arrived_at) AS as_of
    FROM rating_feed WHERE {IS_USABLE}
)
SELECT e.*, coalesce(is_listed, false) AS is_listed, title, genres, year, valid_from, valid_to
FROM events e LEFT JOIN ({CATALOGUE_VERSIONS}) v
    ON e.movie_id = v.movie_id AND coalesce(valid_from <= as_of, true) AND coalesce(as_of < valid_to, true)
"""
