"""Residual diagnostics for a fitted model. Each function takes a DataFrame with a ``residual`` column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.functions.sql_text import double
from starfit.functions.statistics import EPSILON, round_for_report, standard_error
from starfit.functions.times import nearest_month
from starfit.operators.ranking import add_row_numbers
from starfit.runtime import materialize_with_aggregates

HISTOGRAM_BINS = 30

# Typical chart ranges for the mean residual. Groups outside the range are flagged, not dropped.
TREND_RANGE = (-0.25, 0.75)
SUPPORT_RANGE = (-1.0, 2.0)

# The standard error assigned to a genre combination with one rating, so that its weight is negligible.
SINGLETON_STD_ERROR = 1000.0

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_ACCURACY = 10_000


def histogram(df: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return ``bin, centre, n_ratings`` for equal-width, right-closed bins, including empty ones.

    The first bin is centred on the smallest residual and the last on the largest. If all residuals
    are equal, there is a single bin.
    """
    if n_bins < 2:
        raise ValueError(f"A histogram needs at least two bins, not {n_bins}.")
    residuals = df.select("residual").where("residual IS NOT NULL")
    residuals, (low, high) = materialize_with_aggregates(
        residuals, ["min(residual)", "max(residual)"]
    )
    if low is None or high - low <= EPSILON:
        n_bins, width = int(low is not None), 1.0
    else:
        width = (high - low) / (n_bins - 1)
    binned = residuals.selectExpr(
        f"int(ceil((residual - {double(low)}) / {double(width)} - 0.5D)) AS bin",
        "1L AS n",
    )
    empty_bins = df.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    centre = F.expr(f"{double(low)} + bin * {double(width)}")
    return (
        binned.union(empty_bins)
        .groupBy("bin")
        .agg(round_for_report(centre).alias("centre"), F.sum("n").alias("n_ratings"))
    )


def residual_trend(
    df: DataFrame, key: str, singleton_std_error: float | None = None
) -> DataFrame:
    """Return ``n_ratings``, ``avg_res``, ``se_res``, ``weight`` and ``in_range`` per value of ``key``.

    ``weight`` is the inverse of the standard error ``se_res``, which is ``singleton_std_error`` for single-row groups.
    """
    groups = df.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        F.avg("residual").alias("avg_res"),
        F.when(F.count("*") > 1, standard_error("residual"))
        .otherwise(singleton_std_error)
        .alias("se_res"),
    )
    return groups.select(
        key,
        "n_ratings",
        round_for_report("avg_res").alias("avg_res"),
        round_for_report("se_res").alias("se_res"),
        round_for_report(
            F.expr(f"IF(se_res >= {double(EPSILON)}, 1 / se_res, NULL)")
        ).alias("weight"),
        _in_range("avg_res", TREND_RANGE),
    )


def residual_trend_by_month(df: DataFrame) -> DataFrame:
    """Compute :func:`residual_trend` by the month start nearest ``rated_epoch``; invalid timestamps get a null month."""
    return residual_trend(
        df.select(nearest_month(F.col("rated_epoch")).alias("month"), "residual"),
        "month",
    )


def residual_trend_by_genres(df: DataFrame) -> DataFrame:
    """Compute :func:`residual_trend` by genre combination, adding a short ``genres_id`` for chart axes."""
    groups = residual_trend(df, "genres", SINGLETON_STD_ERROR)
    return add_row_numbers(groups, ["genres"], "genres_id").select(
        "genres", "genres_id", *groups.columns[1:]
    )


def summarize_by_support(df: DataFrame, factors: Mapping[str, str]) -> DataFrame:
    """Return ``factor, level, n_ratings, avg_res, in_range`` for every level of every factor, in one scan."""
    columns = list(factors.values())
    factor = F.coalesce(
        *(F.when(F.grouping(column) == 0, name) for name, column in factors.items())
    )
    level = F.coalesce(*(F.col(column).cast("string") for column in columns))
    groups = df.groupingSets([[column] for column in columns], *columns).agg(
        factor.alias("factor"),
        F.count("*").alias("n_ratings"),
        F.avg("residual").alias("avg_res"),
    )
    return groups.select(
        "factor",
        level.alias("level"),
        "n_ratings",
        round_for_report("avg_res").alias("avg_res"),
        _in_range("avg_res", SUPPORT_RANGE),
    )


def summarize_by_single_genre(df: DataFrame) -> DataFrame:
    """Return the mean rating and residual per genre in ``genre_names``; rows with no genres are grouped under null."""
    return (
        df.select(F.explode_outer("genre_names").alias("genre"), "rating", "residual")
        .groupBy("genre")
        .agg(
            F.count("*").alias("n_ratings"),
            round_for_report(F.avg("rating")).alias("avg_rating"),
            round_for_report(F.avg("residual")).alias("avg_res"),
            round_for_report(standard_error("residual")).alias("se_res"),
        )
    )


def approximate_quantiles(
    df: DataFrame, key: str, probabilities: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return the exact ``n_ratings`` and approximate residual quantiles per ``key``, using mergeable sketches."""
    sketch = F.percentile_approx(
        "residual", list(probabilities.values()), QUANTILE_ACCURACY
    )
    groups = df.groupBy(key).agg(
        F.count("*").alias("n_ratings"), sketch.alias("quantiles")
    )
    return groups.select(
        key,
        "n_ratings",
        *(F.get("quantiles", i).alias(name) for i, name in enumerate(probabilities)),
    )


def _in_range(column: str, bounds: tuple[float, float]) -> Column:
    return round_for_report(column).between(*bounds).alias("in_range")
