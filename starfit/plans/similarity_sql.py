"""DuckDB SQL equivalents of the jobs in :mod:`starfit.plans.similarity`, comparing all pairs by brute force."""

from starfit.plans.common_sql import HISTORY, HOLDOUT, IS_USABLE, predictions_sql

RESIDUAL_CELLS = f"(SELECT user_id, movie_id, avg(rating - base_pred) AS cell FROM {predictions_sql(HISTORY)} GROUP BY ALL)"


def _neighbours_sql(item_column: str, join_key: str, k: int, min_common: int) -> str:
    return f"""
    WITH cells AS MATERIALIZED (
        SELECT *, sqrt(sum(cell * cell) OVER w) AS norm FROM {RESIDUAL_CELLS}
        WINDOW w AS (PARTITION BY {item_column}) QUALIFY count(*) OVER w >= {min_common} AND norm > 1e-12
    ),
    pairs AS (
        SELECT a.{item_column}, b.{item_column} AS neighbour_id, count(*) AS n_common,
            round(sum(a.cell * b.cell) / min(a.norm * b.norm), 9) AS similarity
        FROM cells a JOIN cells b ON a.{join_key} = b.{join_key} AND a.{item_column} != b.{item_column}
        GROUP BY a.{item_column}, b.{item_column}
    )
    SELECT {item_column}, row_number() OVER (PARTITION BY {item_column} ORDER BY similarity DESC, neighbour_id)::INTEGER AS place,
        neighbour_id, n_common, similarity
    FROM pairs WHERE n_common >= {min_common} AND similarity > 0
    QUALIFY place <= {k}
    """


SIMILAR_MOVIES = _neighbours_sql("movie_id", "user_id", 20, 3)

# All qualifying user pairs with their exact rank (no top-k limit).
USER_SIMILARITIES = _neighbours_sql("user_id", "movie_id", 2**31 - 1, 5)

SIMILAR_USERS = f"SELECT user_id, neighbour_id, place, n_common, similarity FROM ({USER_SIMILARITIES}) WHERE place < 11"

SIMILAR_MOVIE_PREDICTIONS = f"""
WITH pairs AS (SELECT DISTINCT user_id, movie_id, base_pred FROM {predictions_sql(HOLDOUT)} WHERE base_pred IS NOT NULL)
SELECT p.user_id, p.movie_id, base_pred, count(cell)::INTEGER AS n_neighbours,
    base_pred + coalesce(sum(similarity * cell) / (1 + sum(similarity) FILTER (cell IS NOT NULL)), 0) AS pred
FROM pairs p
LEFT JOIN ({SIMILAR_MOVIES}) n ON p.movie_id = n.movie_id
LEFT JOIN {RESIDUAL_CELLS} c ON p.user_id = c.user_id AND n.neighbour_id = c.movie_id
GROUP BY p.user_id, p.movie_id, base_pred
"""

SPARSE_MATRIX_ROWS = f"""
WITH cells AS (
    SELECT user_id, dense_rank() OVER (ORDER BY movie_id) - 1 AS column_index, avg(rating) AS cell
    FROM ratings WHERE {IS_USABLE} GROUP BY user_id, movie_id
)
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS row_index,
    (SELECT max(column_index) + 1 FROM cells) AS n_columns,
    list(column_index ORDER BY column_index) AS column_indexes, list(cell ORDER BY column_index) AS cell_values
FROM cells GROUP BY user_id
"""
