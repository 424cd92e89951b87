"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.recommending`, scoring every movie by brute force."""

from starfit.plans.common_sql import HISTORY, IS_USABLE, predictions_sql

BEST_AND_WORST_MOVIES = f"""
WITH effects AS (
    SELECT lam::DOUBLE AS lam, movie_id, count(*) AS n_ratings,
        round(sum(rating - mu) / (count(*) + lam), 9) + 0 AS effect
    FROM (SELECT *, avg(rating) OVER () AS mu FROM ratings WHERE {IS_USABLE}), (VALUES (0), (5)) penalties(lam)
    GROUP BY lam, movie_id
)
SELECT lam, side, row_number() OVER (PARTITION BY lam, side ORDER BY direction * effect, movie_id)::INTEGER AS place,
    movie_id, title, n_ratings, effect
FROM effects LEFT JOIN movies USING (movie_id), (VALUES ('best', -1), ('worst', 1)) sides(side, direction)
QUALIFY place <= 10
"""

RECOMMENDATIONS = f"""
WITH fit AS MATERIALIZED {predictions_sql(HISTORY)},
candidates AS (
    SELECT DISTINCT movie_id, round(movie_effect + genres_effect + year_effect, 9) AS merit
    FROM fit SEMI JOIN movies USING (movie_id)
),
users AS (SELECT DISTINCT user_id, mu + user_effect AS base FROM fit)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY merit DESC, movie_id)::INTEGER AS place,
    movie_id, base + merit AS pred
FROM (FROM users, candidates) ANTI JOIN fit USING (user_id, movie_id)
QUALIFY place <= 10
"""

HIT_RATES = f"""
WITH lists AS MATERIALIZED ({RECOMMENDATIONS}),
liked AS (
    SELECT user_id, movie_id FROM holdout_ratings WHERE {IS_USABLE} AND rating >= 4
    EXCEPT SELECT user_id, movie_id FROM ratings WHERE {IS_USABLE}
),
depths(k) AS (VALUES (1), (5), (10)),
users AS (
    SELECT k, user_id, count(*) AS n_liked, count(*) FILTER (place <= k) AS hits
    FROM liked LEFT JOIN lists USING (user_id, movie_id), depths
    WHERE user_id IN (SELECT user_id FROM lists) GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS avg_precision, avg(hits / n_liked) AS avg_recall,
    avg((hits > 0)::INT) AS hit_rate
FROM depths LEFT JOIN users USING (k) GROUP BY k
"""
