"""Data quality checks and summary statistics for a ratings table, before any model is fitted."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfit.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    RATING_COLUMNS,
    RATING_STEP,
    is_rating_in_range,
)
from starfit.functions.statistics import standard_error
from starfit.functions.times import valid_epoch_or_null, utc_year
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_row_numbers
from starfit.operators.rating_models import movie_attributes
from starfit.runtime import inline_table

# A HyperLogLog sketch with 2**15 registers estimates distinct counts with a standard error of about 0.6%.
SKETCH_PRECISION = 15


def run_input_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``check_name, n_rows, n_failed, passed`` for every data quality check, including those that pass."""
    row_checks = {
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "null_rating": F.isnull("rating"),
        "off_scale": ~is_rating_in_range(),
        "bad_time": valid_epoch_or_null(F.col("rated_epoch")).isNull(),
    }

    # Scan once and roll up from distinct rows to (user, movie) pairs to movies, adding each check at its grain.
    def roll_up(df: DataFrame, *keys: str) -> DataFrame:
        count_cols = [name for name in df.columns if name not in RATING_COLUMNS]
        return df.groupBy(*keys).agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols)
        )

    distinct = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("n_rows"))
    distinct = distinct.withColumns(
        {name: F.when(failed, F.col("n_rows")) for name, failed in row_checks.items()}
    )
    pairs = roll_up(
        distinct.selectExpr("*", "n_rows - 1 AS repeated_row"), "user_id", "movie_id"
    )
    pairs = pairs.selectExpr(
        "*", "IF(user_id IS NULL OR movie_id IS NULL, 0, n_rows - 1) AS repeated_pair"
    )
    by_movie = roll_up(pairs, "movie_id").join(
        movies.selectExpr("movie_id", "true AS is_listed"), "movie_id", "left"
    )
    by_movie = by_movie.selectExpr(
        "*", "IF(movie_id IS NULL OR is_listed, 0, n_rows) AS unlisted_movie"
    ).drop("is_listed")

    check_names = [*row_checks, "unlisted_movie", "repeated_row", "repeated_pair"]
    failures = roll_up(by_movie).unpivot(
        "n_rows", check_names, "check_name", "n_failed"
    )
    return failures.selectExpr(
        "check_name", "n_rows", "n_failed", "n_failed = 0 AS passed"
    )


def matrix_size(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_ratings`` and the exact distinct counts ``n_users`` and ``n_movies``."""
    return ratings.selectExpr(
        "count(*) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT movie_id) AS n_movies",
    )


def compute_density(ratings: DataFrame) -> DataFrame:
    """Compute the rating matrix density by applying :func:`density_from_counts` to :func:`matrix_size`."""
    return density_from_counts(ratings.sparkSession, *matrix_size(ratings).first())


def density_from_counts(
    spark: SparkSession, n_ratings: int, n_users: int, n_movies: int
) -> DataFrame:
    """Return one row with the given counts, ``n_cells``, ``density_pct`` and ``cells_per_rating``.

    If ``n_cells`` overflows 64 bits, it is null and a warning reports its value. Both ratios remain correct.
    """
    if n_users * n_movies >= 2**63:
        warnings.warn(
            f"n_cells is {n_users * n_movies}, too large for its column, which is null.",
            RuntimeWarning,
            2,
        )
    cells_sql = "(double(n_users) * n_movies)"
    counts = inline_table(
        spark,
        [(n_ratings, n_users, n_movies)],
        "n_ratings bigint, n_users bigint, n_movies bigint",
    )
    return counts.selectExpr(
        "*",
        "try_multiply(n_users, n_movies) AS n_cells",
        f"round(try_divide(100D * n_ratings, {cells_sql}), 1) AS density_pct",
        f"try_divide({cells_sql}, n_ratings) AS cells_per_rating",
    )


def density_by_year(ratings: DataFrame) -> DataFrame:
    """Compute cumulative matrix size and density by ``rating_year``, with approximate user and movie counts.

    Each year is aggregated into HLL sketches, so no IDs are shuffled. Ratings with invalid timestamps are excluded.
    """
    dated = ratings.withColumn("rating_year", utc_year(F.col("rated_epoch"))).where(
        "rating_year IS NOT NULL"
    )
    by_year = dated.groupBy("rating_year").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        F.hll_sketch_agg("movie_id", SKETCH_PRECISION).alias("movies"),
    )
    window = Window.orderBy(
        "rating_year"
    )  # Safe unpartitioned: at most one row per year from 1970 to 2099
    return by_year.select(
        "rating_year",
        F.sum("n").over(window).alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).alias("n_users"),
        F.hll_sketch_estimate(F.hll_union_agg("movies").over(window)).alias("n_movies"),
    ).selectExpr("*", "100D * n_ratings / (double(n_users) * n_movies) AS density_pct")


def summarize_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Summarise the joined table in one row: shape, distinct counts (null counts as a value) and rating statistics."""
    joined = Lookup.measure(movie_attributes(movies), "movie_id").attach(ratings)
    distinct_cols = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_genres": "genres",
        "n_years": "year",
    }
    return joined.selectExpr(
        "count(*) AS n_rows",
        f"{len({*ratings.columns, *movies.columns})} AS n_columns",
        *(
            f"count(DISTINCT {col}) + int(count({col}) < count(*)) AS {name}"
            for name, col in distinct_cols.items()
        ),
        "avg(rating) AS avg_rating",
        "min(rating) AS min_rating",
        "max(rating) AS max_rating",
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return a histogram of ratings rounded to the nearest step of the scale.

    The result has ``stars``, ``n_ratings`` and ``n_between``, the number of ratings not exactly on the step.
    """
    stars = f"floor(rating / {RATING_STEP}D + 0.5D) * {RATING_STEP}D"
    binned = ratings.selectExpr(
        f"{stars} AS stars", "1L AS n", f"bigint(rating != {stars}) AS is_between"
    )
    min_step, max_step = (
        int(rating / RATING_STEP) for rating in (MIN_RATING, MAX_RATING)
    )
    steps = ratings.sparkSession.range(min_step, max_step + 1, numPartitions=1)
    zero_filled = binned.union(steps.selectExpr(f"id * {RATING_STEP}D", "0L", "0L"))
    return zero_filled.groupBy("stars").agg(
        F.sum("n").alias("n_ratings"), F.sum("is_between").alias("n_between")
    )


def rating_statistics(ratings: DataFrame, key: Column | str) -> DataFrame:
    """Compute the rating count, mean, standard deviation, standard error and first rating per ``key``.

    The first rating is the earliest with a valid timestamp. Ties within a second go to the lowest rating.
    """
    timestamped = ratings.withColumn(
        "rated_at", F.timestamp_seconds(valid_epoch_or_null(F.col("rated_epoch")))
    )
    return timestamped.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("sd_rating"),
        standard_error("rating").alias("se_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.expr(
            "min_by(rating, IF(rated_at IS NULL, NULL, struct(rated_at, rating))) AS first_rating"
        ),
    )


def singleton_share(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n_movies``, ``n_single`` (movies with exactly one rating) and ``single_pct``."""
    by_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    counts = by_movie.selectExpr("count(*) AS n_movies", "count_if(n = 1) AS n_single")
    return counts.selectExpr("*", "try_divide(100D * n_single, n_movies) AS single_pct")


def find_singleton_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``movie_id, user_id, rating, title`` for movies with exactly one rating."""
    stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("user_id", "rating"))
    )
    return (
        stats.where("n = 1")
        .drop("n")
        .join(movies.select("movie_id", "title"), "movie_id", "left")
    )


def assign_genres_ids(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``genres_id, genres, first_line_no, n_ratings`` for each genre combination.

    IDs start at 1, in order of first appearance by ``line_no``. Ratings are aggregated to one row per
    movie before the join with the catalogue.
    """
    by_movie = ratings.groupBy("movie_id").agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("n_ratings")
    )
    combinations = (
        by_movie.join(movies.select("movie_id", "genres"), "movie_id", "left")
        .groupBy("genres")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )
    return add_row_numbers(combinations, ["first_line_no"], "genres_id").select(
        "genres_id", *combinations.columns
    )
