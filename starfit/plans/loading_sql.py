"""DuckDB reference queries for :mod:`starfit.plans.loading`."""

from starfit.plans.common_sql import RELEASE_YEAR, IS_USABLE

_WHITESPACE_PATTERN = r"[\s\v\x{85}\pZ]*"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_number_sql(position: int, pattern: str, sql_type: str) -> str:
    extract_expr = f"regexp_extract(string_split(line, '::')[{position}], '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1)"
    return f"TRY_CAST({extract_expr} AS {sql_type})"


_RATING_LINES = f"""(
    SELECT line_no, line,
        {_parse_number_sql(1, _INTEGER_PATTERN, "BIGINT")} AS user_id,
        {_parse_number_sql(2, _INTEGER_PATTERN, "BIGINT")} AS movie_id,
        CASE WHEN isfinite({_parse_number_sql(3, _DECIMAL_PATTERN, "DOUBLE")}) THEN {_parse_number_sql(3, _DECIMAL_PATTERN, "DOUBLE")} END AS rating,
        {_parse_number_sql(4, _INTEGER_PATTERN, "BIGINT")} AS rated_epoch
    FROM rating_lines
)"""

_MOVIE_LINES = f"""(
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line, line_no) AS place
    FROM (
        SELECT line_no, line, {_parse_number_sql(1, _INTEGER_PATTERN, "BIGINT")} AS movie_id,
            string_split(line, '::')[2] AS title, string_split(line, '::')[3] AS genres
        FROM movie_lines
    )
)"""

TYPED_RATINGS = f"SELECT user_id, movie_id, rating, rated_epoch FROM {_RATING_LINES}"

TYPED_CATALOGUE = f"""
SELECT movie_id, title, genres, {RELEASE_YEAR} AS year FROM {_MOVIE_LINES} WHERE movie_id IS NOT NULL AND place = 1
"""

JOINED_EXPORTS = f"""
SELECT line_no, user_id, movie_id, rating, rated_epoch, title, genres, year
FROM {_RATING_LINES} LEFT JOIN ({TYPED_CATALOGUE}) USING (movie_id)
WHERE {IS_USABLE}
"""

REJECTED_LINES = f"""
SELECT 'rating_lines' AS origin, line_no, line,
    CASE WHEN user_id IS NULL THEN 'bad_user_id' WHEN movie_id IS NULL THEN 'bad_movie_id'
         WHEN rating IS NULL THEN 'bad_rating' ELSE 'off_scale' END AS reason
FROM {_RATING_LINES} WHERE ({IS_USABLE}) IS NOT TRUE
UNION ALL
SELECT 'movie_lines', line_no, line, CASE WHEN movie_id IS NULL THEN 'bad_movie_id' ELSE 'repeated_id' END
FROM {_MOVIE_LINES} WHERE movie_id IS NULL OR place > 1
"""

FIRST_ROWS = f"SELECT * EXCLUDE (year) FROM ({JOINED_EXPORTS}) ORDER BY line_no LIMIT 3"

GENRES_DICTIONARY = f"""
SELECT row_number() OVER (ORDER BY min(line_no)) AS genres_id, genres,
    min(line_no) AS first_line_no, count(*) AS n_ratings
FROM ({JOINED_EXPORTS}) GROUP BY genres
"""

RATINGS_WITH_MOVIES = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"
)

RELEASE_YEARS = f"SELECT movie_id, title, {RELEASE_YEAR} AS year FROM movies"
