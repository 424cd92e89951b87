"""Prediction intervals using split conformal prediction (Vovk, Gammerman and Shafer, 2005)."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.operators.ranking import add_running_total
from starfit.runtime import materialize

# Sentinel value for the band that pools the errors of all bands.
POOLED_BAND = 0


def half_width(errors_df: DataFrame, coverage: float) -> Column:
    """Return an expression over ``band`` for the interval half-width that covers a fraction ``coverage`` of new rows.

    ``errors_df`` holds holdout rows of ``error`` and ``band``, a low-cardinality positive integer. The half-width
    is the ``ceil(coverage * (n + 1))``-th smallest of a band's ``n`` absolute errors. A band with too few rows
    falls back to the pooled half-width, which is null if the pooled band also has too few.
    """
    pooled_df = errors_df.selectExpr(
        f"explode(array(band, {POOLED_BAND})) AS band", "abs(error) AS error"
    )
    ranked_df = add_running_total(
        materialize(pooled_df.groupBy("band", "error").count()),
        ["band", "error"],
        "count",
        "end",
    )
    band_sizes = [
        n for _, n in sorted(ranked_df.groupBy("band").sum("count").collect())
    ]
    band_ranks = [ceil(Fraction(str(coverage)) * (n + 1)) for n in band_sizes]
    global_ranks = [
        offset + rank
        for offset, rank, n in zip(
            accumulate(band_sizes, initial=0), band_ranks, band_sizes
        )
        if rank <= n
    ]
    rank_predicate = " OR ".join(
        ["false", *(f"{rank} BETWEEN end - count + 1 AND end" for rank in global_ranks)]
    )
    width_by_band = dict(
        ranked_df.where(rank_predicate).select("band", "error").collect()
    )
    width_exprs = (
        F.when(F.col("band") == band, width) for band, width in width_by_band.items()
    )
    return F.coalesce(
        *width_exprs, F.lit(width_by_band.get(POOLED_BAND)).cast("double")
    )
