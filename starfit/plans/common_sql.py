"""DuckDB SQL fragments shared by the jobs' reference queries."""

# Check NaN explicitly: Parquet statistics omit NaN, and DuckDB skips a range filter that they appear to satisfy.
IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)"
RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
IS_PLAUSIBLE_TIME = "rated_epoch BETWEEN 0 AND 4102444799"
RATED_AT = (
    f"make_timestamp(CASE WHEN {IS_PLAUSIBLE_TIME} THEN rated_epoch END * 1000000)"
)
MONTH_START = f"date_trunc('month', {RATED_AT})::TIMESTAMP"
NEAREST_MONTH = f"""CASE
    WHEN 2.0::DOUBLE * rated_epoch >= epoch({MONTH_START}) + epoch({MONTH_START} + INTERVAL 1 MONTH)
    THEN {MONTH_START} + INTERVAL 1 MONTH ELSE {MONTH_START} END::DATE"""
GENRE_NAMES = """list_distinct([
    trim(name, ' ')
    FOR name IN string_split(translate(genres, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '|')
    IF trim(name, ' ') != ''
])"""
GRID = "(SELECT range / 4 AS lam FROM range(41))"


def enriched_ratings_sql(table: str) -> str:
    """Build a subquery that left-joins the valid ratings in ``table`` to their movie's genres and release year."""
    return f"""(
        SELECT r.*, genres, {RELEASE_YEAR} AS year FROM {table} r LEFT JOIN movies USING (movie_id) WHERE {IS_USABLE}
    )"""


HISTORY = enriched_ratings_sql("ratings")
HOLDOUT = enriched_ratings_sql("holdout_ratings")
FINAL = enriched_ratings_sql("final_ratings")
EVENTS = enriched_ratings_sql("(SELECT DISTINCT * FROM rating_feed)")


def shared_penalty_sql(penalty: float) -> str:
    """Build the settings query for a single model that applies ``penalty`` to all four effects."""
    return f"SELECT 'only', {penalty}, {penalty}, {penalty}, {penalty}"


def predictions_sql(
    input_sql: str, settings_sql: str = shared_penalty_sql(5), train_sql: str = HISTORY
) -> str:
    """Build a subquery that fits on ``train_sql`` and adds effects and predictions to ``input_sql``, once per setting.

    ``settings_sql`` selects a name and the movie, user, genres and year penalties. ``base_pred`` uses
    the first two effects, ``pred`` uses all four, and ``lenient_pred`` defaults unseen levels to 0.
    """
    return f"""(
    WITH settings(setting, lam_movie, lam_user, lam_genres, lam_year) AS ({settings_sql}),
    train AS (FROM {train_sql}),
    centred AS (SELECT *, rating - (SELECT avg(rating) FROM train) AS rest FROM train, settings),
    by_movie AS (
        SELECT *, count(*) OVER w AS n_movie, sum(rest) OVER w / (count(*) OVER w + lam_movie) AS movie_effect
        FROM centred WINDOW w AS (PARTITION BY setting, movie_id)
    ),
    by_user AS (
        SELECT *, count(*) OVER w AS n_user,
            sum(rest - movie_effect) OVER w / (count(*) OVER w + lam_user) AS user_effect
        FROM by_movie WINDOW w AS (PARTITION BY setting, user_id)
    ),
    by_genres AS (
        SELECT *, sum(rest - movie_effect - user_effect) OVER w / (count(*) OVER w + lam_genres) AS genres_effect
        FROM by_user WINDOW w AS (PARTITION BY setting, genres)
    ),
    fitted AS MATERIALIZED (
        SELECT *,
            sum(rest - movie_effect - user_effect - genres_effect) OVER w / (count(*) OVER w + lam_year) AS year_effect
        FROM by_genres WINDOW w AS (PARTITION BY setting, year)
    ),
    asked AS (SELECT r.*, setting, (SELECT avg(rating) FROM train) AS mu FROM {input_sql} r, settings)
    SELECT a.*, n_movie, n_user, movie_effect, user_effect, genres_effect, year_effect,
        mu + movie_effect + user_effect AS base_pred,
        mu + movie_effect + user_effect + genres_effect + year_effect AS pred,
        mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0)
            + coalesce(genres_effect, 0) + coalesce(year_effect, 0) AS lenient_pred
    FROM asked a
    LEFT JOIN (SELECT DISTINCT setting, movie_id, n_movie, movie_effect FROM fitted) m
        ON a.setting = m.setting AND a.movie_id = m.movie_id
    LEFT JOIN (SELECT DISTINCT setting, user_id, n_user, user_effect FROM fitted) u
        ON a.setting = u.setting AND a.user_id = u.user_id
    LEFT JOIN (SELECT DISTINCT setting, genres, genres_effect FROM fitted) g
        ON a.setting = g.setting AND a.genres IS NOT DISTINCT FROM g.genres
    LEFT JOIN (SELECT DISTINCT setting, year, year_effect FROM fitted) y
        ON a.setting = y.setting AND a.year IS NOT DISTINCT FROM y.year
    )"""


def rmse(prediction: str = "pred") -> str:
    """Build the SQL aggregate for the root mean squared error of ``prediction`` against ``rating``."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"
