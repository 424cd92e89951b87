"""Cold-start prediction of a movie's mean rating from its genres and release year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.functions.catalogue import genre_names
from starfit.functions.ratings import MAX_RATING, MIN_RATING, clip_prediction
from starfit.functions.sql_text import double
from starfit.operators.joins import Lookup
from starfit.operators.linear_systems import solve_conjugate_gradient
from starfit.operators.rating_models import movie_attributes
from starfit.operators.skew import SkewProfile
from starfit.runtime import materialize, materialize_with_aggregates

# A movie with this many ratings gets half the sample weight of one whose mean is known exactly.
HALF_WEIGHT_RATINGS = 3

# L2 penalty, roughly equivalent to adding this many movies with zero effect for each feature.
RIDGE_PENALTY = 5

# Years are bucketed at each of these widths, so that neighbouring years share coefficients.
PERIOD_YEARS = (40, 20, 10)

# The fit has converged when refitting any single feature would change its coefficient by less than this many stars.
TOLERANCE = 1e-3
MAX_ITERATIONS = 500


def predict_mean_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``movie_id, n_ratings, pred`` for every movie in the catalogue, using ridge regression.

    Every genre and release period of a rated movie gets a coefficient, with no cap on the feature count.
    ``pred`` depends only on genres and year, is clipped to the rating scale and is never null.
    """
    movie_stats = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.avg("rating").alias("label")
    )
    featurized = materialize(
        movie_attributes(movies)
        .join(movie_stats, "movie_id", "left")
        .selectExpr(
            "*",
            "coalesce(n, 0) AS n_ratings",
            f"n / (n + {HALF_WEIGHT_RATINGS}) AS weight",
        )
        .select(
            "movie_id",
            "n_ratings",
            "label",
            "weight",
            _movie_features().alias("traits"),
        )
    )
    feature_sets = featurized.where("n_ratings > 0").groupBy("traits")
    feature_sets, (mean,) = materialize_with_aggregates(
        feature_sets.agg(
            F.sum("weight").alias("weight"), F.expr("sum(weight * label) AS total")
        ),
        [
            f"coalesce(sum(total) / sum(weight), {double((MIN_RATING + MAX_RATING) / 2)})"
        ],
    )
    effects = _fit_feature_effects(feature_sets, mean)
    all_features = (
        featurized.select("traits")
        .distinct()
        .selectExpr("traits", "explode(traits) AS trait")
    )
    prediction = clip_prediction(mean + F.coalesce(F.sum("effect"), F.lit(0.0))).alias(
        "pred"
    )
    join_key = F.array_join("traits", "|").alias("kind")
    predictions = Lookup.build(
        effects.attach(all_features).groupBy(join_key).agg(prediction), "kind"
    )
    return predictions.attach(
        featurized.select("movie_id", "n_ratings", join_key), "inner"
    ).drop("kind")


def _fit_feature_effects(feature_sets: DataFrame, mean: float) -> Lookup:
    """Fit the ridge regression on one row per distinct feature set, with ``traits``, ``weight`` and ``total``."""
    exploded = feature_sets.selectExpr("*", "explode(traits) AS trait")
    skew = SkewProfile(exploded)

    def matvec(directions: Lookup) -> DataFrame:
        sums = directions.attach(exploded, "inner", skew).groupBy("traits")
        sums = sums.agg(F.expr("sum(weight * direction) AS move"))
        return (
            sums.selectExpr("explode(traits) AS trait", "move")
            .groupBy("trait")
            .agg(F.sum("move").alias("product"))
        )

    system = exploded.groupBy("trait").agg(
        F.expr(f"sum(total - weight * {double(mean)}) AS residual"),
        F.expr(f"sum(weight) + {RIDGE_PENALTY} AS diagonal"),
    )
    system = system.selectExpr("*", f"{RIDGE_PENALTY} AS own", "diagonal AS margin")
    solution = solve_conjugate_gradient(
        system, "trait", matvec, TOLERANCE, MAX_ITERATIONS
    )
    return Lookup.measure(solution.select("trait", "effect"), "trait")


def _movie_features() -> Column:
    # Genre names are lowercase, so they cannot collide with the capitalised period features.
    periods = (
        F.expr(f"concat_ws(':', 'Period', {years}, year DIV {years})")
        for years in PERIOD_YEARS
    )
    return F.concat(genre_names(F.coalesce("genres", F.lit(""))), F.array(*periods))
