"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.splitting` that involve no random sampling."""

from starfit.plans.common_sql import IS_USABLE

REPAIRED_HOLDOUT = f"""
WITH train AS (FROM ratings WHERE {IS_USABLE}),
drawn AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train) AS is_known
    FROM holdout_ratings WHERE {IS_USABLE}
)
SELECT *, 'train' AS split, false AS was_moved FROM train
UNION ALL
SELECT * EXCLUDE (is_known), IF(is_known, 'holdout', 'train'), NOT is_known FROM drawn
"""

SCORABLE_HOLDOUT = f"""
WITH train AS (FROM ratings WHERE {IS_USABLE})
FROM holdout_ratings SEMI JOIN train a USING (movie_id) SEMI JOIN train b USING (user_id) WHERE {IS_USABLE}
"""

UNSCORABLE_HOLDOUT = f"""
WITH train AS (FROM ratings WHERE {IS_USABLE})
SELECT *, movie_id NOT IN (SELECT movie_id FROM train) AS is_new_movie,
    user_id NOT IN (SELECT user_id FROM train) AS is_new_user
FROM (FROM holdout_ratings WHERE {IS_USABLE} EXCEPT ALL ({SCORABLE_HOLDOUT}))
"""
