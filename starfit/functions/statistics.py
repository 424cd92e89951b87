"""Aggregates that describe errors and effects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported effects and residuals keep this many places, which hides the order of summation.
REPORT_DECIMAL_PLACES = 9

# Numbers closer than this are treated as equal.
EPSILON = 1e-9


def rmse(error: Column) -> Column:
    """The root mean square of the errors that are not null."""
    return F.sqrt(F.avg(error * error))


def standard_error(value: Column | str) -> Column:
    """The standard error of the mean; null for fewer than two values."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))


def regularized_mean(value: Column | str, penalty: float) -> Column:
    """The mean as it would be with ``penalty`` further values of zero."""
    return F.try_divide(F.sum(value), F.count(value) + float(penalty))


def round_for_report(value: Column | str) -> Column:
    """A value cut to the places that reports show; halves go away from zero.

    ``round`` goes through decimal text, which costs more per row than the join that made the value.
    It is only needed where scaling would lose digits.
    """
    scale = float(10**REPORT_DECIMAL_PLACES)
    size = F.abs(value)
    quick = F.signum(value) * F.floor(size * scale + 0.5) / scale + 0.0
    return F.when(size < 1000, quick).otherwise(F.round(value, REPORT_DECIMAL_PLACES))


def is_finite(value: Column) -> Column:
    """Whether a number is neither null, NaN nor infinite."""
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))
