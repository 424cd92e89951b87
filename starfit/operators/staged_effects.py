"""Fit the four-effect model at several cumulative stages of the rating history, sharing scans across stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.sql_text import array_sql, double
from starfit.operators.effects import EFFECTS_COL, SUPPORT_COL, EffectsModel
from starfit.operators.joins import Lookup
from starfit.operators.rating_models import (
    ALL_REGULARIZED,
    DEFAULT_PENALTY,
    FACTORS,
    movie_attributes,
)
from starfit.operators.skew import SkewProfile
from starfit.runtime import materialize

# Number of stages fitted per pass. More would make rows too wide for efficient Spark code generation.
STAGES_PER_PASS = 20


def fit_stages(
    cells: DataFrame,
    stages: Sequence[int],
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> list[EffectsModel]:
    """Fit one model per stage on all cells up to and including that stage. Each model predicts ``pred``.

    ``cells`` has ``user_id, movie_id, stage`` plus the rating count ``n`` and sum ``total``. Stages are
    separate columns of the same aggregations, so a pass scans the cells twice however many stages it fits.
    """
    skew = SkewProfile(cells)
    attributes_df = movie_attributes(movies)
    batches = (
        stages[start : start + STAGES_PER_PASS]
        for start in range(0, len(stages), STAGES_PER_PASS)
    )
    return [
        model
        for batch in batches
        for model in _fit_stage_batch(cells, batch, attributes_df, float(penalty), skew)
    ]


def _fit_stage_batch(
    cells: DataFrame,
    stages: Sequence[int],
    attributes_df: DataFrame,
    penalty: float,
    skew: SkewProfile,
) -> list[EffectsModel]:
    stage_indices = range(len(stages))
    count_cols = [f"n_{i}" for i in stage_indices]
    sum_exprs = [
        F.sum(f"{name}_{i}").alias(f"{name}_{i}")
        for name in ("n", "total")
        for i in stage_indices
    ]
    up_to_stage_exprs = (
        f"IF(stage <= {stages[i]}, {name}, 0) AS {name}_{i}"
        for name in ("n", "total")
        for i in stage_indices
    )
    residuals_df = cells.selectExpr("movie_id", "user_id", *up_to_stage_exprs)

    movie_totals_df = (
        residuals_df.groupBy("movie_id")
        .agg(*sum_exprs)
        .join(attributes_df, "movie_id", "full")
    )
    global_stats = [f"coalesce(sum(n_{i}), 0)" for i in stage_indices] + [
        f"try_divide(sum(total_{i}), sum(n_{i}))" for i in stage_indices
    ]
    movie_lookup, global_stats = Lookup.build_with_totals(
        movie_totals_df, ["movie_id"], global_stats
    )
    n_rows = global_stats[: len(stages)]
    means = global_stats[len(stages) :]
    effect_exprs = [
        f"(total_{i} - n_{i} * {double(means[i])}) / (nullif(n_{i}, 0) + {double(penalty)})"
        for i in stage_indices
    ]

    factor_cols = list(FACTORS.values())
    lookups = [movie_lookup]
    for step in range(1, len(factor_cols)):
        effects_lookup = lookups[-1].select(
            *_attribute_factors(lookups[-1]),
            *(f"{effect_exprs[i]} AS effect_{i}" for i in stage_indices),
        )
        # Leave the global mean in the totals so that the same effect formula applies to every factor.
        residual_exprs = (
            f"total_{i} - n_{i} * coalesce(effect_{i}, 0) AS total_{i}"
            for i in stage_indices
        )
        residuals_df = effects_lookup.attach(residuals_df, skew=skew).selectExpr(
            *factor_cols[step:], *count_cols, *residual_exprs
        )
        if factor_cols[step - 1] == "user_id":
            residuals_df = materialize(
                residuals_df.groupBy(*factor_cols[step:]).agg(*sum_exprs)
            )
        lookups.append(
            Lookup.build(
                residuals_df.groupBy(factor_cols[step]).agg(*sum_exprs),
                factor_cols[step],
            )
        )

    def build_model(i: int) -> EffectsModel:
        stage_exprs = (
            f"nullif(n_{i}, 0) AS {SUPPORT_COL}",
            f"{array_sql([effect_exprs[i]])} AS {EFFECTS_COL}",
        )
        stage_lookups = [
            lookups[0],
            *(lookup.where(f"n_{i} > 0") for lookup in lookups[1:]),
        ]
        levels = dict(
            zip(
                FACTORS,
                (
                    lookup.select(
                        *_attribute_factors(lookup), *stage_exprs, extra_words=4
                    )
                    for lookup in stage_lookups
                ),
            )
        )
        return EffectsModel(
            FACTORS,
            {"pred": ALL_REGULARIZED.penalties(penalty)},
            means[i],
            n_rows[i],
            levels,
        )

    return list(map(build_model, stage_indices))


def _attribute_factors(lookup: Lookup) -> list[str]:
    """Return the downstream factor columns that the lookup provides as non-key attributes."""
    return [
        column
        for column in FACTORS.values()
        if column in lookup.rows.columns and column not in lookup.keys
    ]
