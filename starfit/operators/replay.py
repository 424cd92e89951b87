"""Point-in-time features that avoid leakage by using only the data available before each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.ratings import RATING_COLUMNS
from starfit.functions.sql_text import double
from starfit.functions.times import MAX_VALID_EPOCH
from starfit.operators.rating_models import DEFAULT_PENALTY
from starfit.operators.timeline import Timeline

FEATURE_COLUMNS = ("n_movie_ratings", "n_user_ratings", "mu", "movie_mean", "pred")


def compute_point_in_time_features(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return each usable rating with a valid timestamp, plus ``FEATURE_COLUMNS`` computed from its history.

    The history is all such ratings from strictly earlier seconds, including duplicates, and ``mu`` is its
    mean. ``movie_mean`` is the movie's historical mean, smoothed with ``penalty`` pseudo-ratings at ``mu``.
    ``pred`` adds the user's mean residual, regularized the same way, where each residual is relative to
    ``movie_mean`` as of that rating. All three are null for ratings in the earliest second, so those
    ratings contribute no residuals.

    No model is refitted: the rows are shuffled once by time, once by movie and once by user.
    """
    if penalty <= 0:
        raise ValueError(
            f"A first rating has no mean of its own, so the penalty must be positive, unlike {penalty}."
        )
    df = ratings.select(*RATING_COLUMNS).where(
        F.col("rated_epoch").between(0, MAX_VALID_EPOCH)
    )
    timeline = Timeline(df, "rated_epoch")
    penalty_sql = double(penalty)
    count_agg = ("count", "rating")
    sum_agg = ("sum", "rating")

    df = timeline.with_past(df, None, n=count_agg, total=sum_agg)
    df = df.selectExpr(*RATING_COLUMNS, "try_divide(total, n) AS mu")
    df = timeline.with_past(df, "movie_id", n_movie_ratings=count_agg, total=sum_agg)
    df = df.selectExpr(
        "* EXCEPT (total)",
        f"(total + {penalty_sql} * mu) / (n_movie_ratings + {penalty_sql}) AS movie_mean",
    )
    df = df.withColumn("residual", F.expr("rating - movie_mean"))
    df = timeline.with_past(
        df, "user_id", n_user_ratings=count_agg, total=("sum", "residual")
    )
    df = df.withColumn(
        "pred", F.expr(f"movie_mean + total / (n_user_ratings + {penalty_sql})")
    )
    return df.select(*RATING_COLUMNS, *FEATURE_COLUMNS)
