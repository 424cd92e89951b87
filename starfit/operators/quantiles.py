"""Exact quantiles for columns of any size and cardinality."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from starfit.functions.sql_text import quoted
from starfit.operators.ranking import add_running_total

# Value counts are collected to the driver up to this cardinality; above it, values are ranked on the cluster.
MAX_COLLECTED_VALUES = 10_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> list[float]:
    """Return linearly interpolated quantiles of the non-null values, or an empty list if there are none.

    Spark's built-in ``percentile`` gives the same results but collects all distinct values in a single task.
    """
    values = df.selectExpr(f"CAST({quoted(column)} AS DOUBLE) AS value").where(
        "value IS NOT NULL"
    )
    counts = values.groupBy("value").count()
    collected = counts.orderBy("value").limit(max_collected + 1).collect()
    if not collected:
        return []
    if len(collected) <= max_collected:
        cumulative = list(accumulate(row["count"] for row in collected))
        return _interpolate(
            [row.value for row in collected],
            cumulative,
            _quantile_positions(cumulative[-1], probabilities),
        )

    ranked = add_running_total(counts, ["value"], "count", "end")
    positions = _quantile_positions(
        ranked.selectExpr("sum(count)").first()[0], probabilities
    )
    target_ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    rank_filter = " OR ".join(
        f"(`end` - count <= {rank} AND {rank} < `end`)" for rank in target_ranks
    )
    matches = sorted(ranked.where(rank_filter).collect(), key=lambda row: row.end)
    return _interpolate(
        [row.value for row in matches], [row.end for row in matches], positions
    )


def _quantile_positions(
    n_values: int, probabilities: Sequence[float]
) -> list[Fraction]:
    return [
        Fraction(str(probability)) * (n_values - 1) for probability in probabilities
    ]


def _interpolate(
    values: Sequence[float], cum_counts: Sequence[int], positions: Sequence[Fraction]
) -> list[float]:
    """Interpolate sorted values at fractional ranks. A value's cumulative count is its exclusive upper rank bound."""
    quantiles = []
    for position in positions:
        low = values[bisect_right(cum_counts, math.floor(position))]
        high = values[bisect_right(cum_counts, math.ceil(position))]
        quantiles.append(low + float(position % 1) * (high - low))
    return quantiles
