"""Validation rules for ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_epoch")
JOINED_COLUMNS = (*RATING_COLUMNS, "title", "genres")

_RATING_IN_RANGE_SQL = f"(rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D)"


def is_rating_in_range() -> Column:
    """Check whether ``rating`` is between ``MIN_RATING`` and ``MAX_RATING`` inclusive. NaN is out of range."""
    return F.expr(_RATING_IN_RANGE_SQL)


def is_valid_rating() -> Column:
    """Check whether a row has a non-null ``user_id`` and ``movie_id`` and an in-range ``rating``."""
    return F.expr(
        f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {_RATING_IN_RANGE_SQL}"
    )


def rejection_reason() -> Column:
    """Return the reason code of the first validation check that a row fails, or null if it is valid."""
    return F.expr(f"""CASE WHEN user_id IS NULL THEN 'bad_user_id'
                 WHEN movie_id IS NULL THEN 'bad_movie_id'
                 WHEN rating IS NULL THEN 'bad_rating'
                 WHEN NOT {_RATING_IN_RANGE_SQL} THEN 'off_scale' END""")


def clip_prediction(prediction: Column) -> Column:
    """Clip a prediction to the valid rating range, preserving nulls."""
    return (
        F.when(prediction < MIN_RATING, MIN_RATING)
        .when(prediction > MAX_RATING, MAX_RATING)
        .otherwise(prediction)
    )
