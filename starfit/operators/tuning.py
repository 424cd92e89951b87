"""Tune regularization penalties by holdout RMSE."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfit.functions.parsing import format_decimal
from starfit.functions.sql_text import array_sql, double
from starfit.operators.effects import validate_penalties
from starfit.operators.moments import (
    ALL_BATCHES,
    TrainAndHoldout,
    holdout_rmse,
    shrunk_effect,
    subtract_effect,
)
from starfit.operators.ranking import first_per_group
from starfit.operators.rating_models import (
    ALL_REGULARIZED,
    FACTORS,
    PENALTY_GRID,
    TUNED_MODELS,
    ModelSpec,
)
from starfit.runtime import (
    BROADCAST_BYTES,
    run_concurrently,
    inline_table,
    materialize_columns,
    get_setting,
    union_all,
)

# Penalties in factor order: movie, user, genres, year.
Penalties = tuple[float, ...]

# Number of penalty pairs evaluated per row. Wider rows take Spark much longer to plan and
# compile; narrower ones mean more rows to join and hash.
TRIALS_PER_BATCH = 21

# RMSEs equal to this many decimal places differ only by floating-point summation order and count as tied.
TIE_DECIMALS = 13


class PenaltyScorer:
    """Computes the holdout RMSE of the four-effect model for any number of penalty settings.

    The whole grid shares scans and shuffles, avoiding one fit per value. Residual moments are cached per
    (movie, user) penalty pair, so trying other genres or year penalties does not rescan the ratings.
    """

    def __init__(self, train_df: DataFrame, holdout_df: DataFrame, movies: DataFrame):
        self._data = TrainAndHoldout(train_df, holdout_df, movies)
        self._passes: list[tuple[list[Penalties], DataFrame]] = []

    @property
    def n_bytes(self) -> int:
        """Size in bytes of the movie table joined in each pass over the ratings."""
        return self._data.movies.n_bytes

    def score(self, trials: Sequence[Penalties]) -> DataFrame:
        """Return ``trial, n_scored, rmse``, where ``trial`` is the index into ``trials``."""
        for trial in trials:
            validate_penalties(trial)
        cached_pairs = {pair for pairs, _ in self._passes for pair in pairs}
        if new_pairs := sorted({trial[:2] for trial in trials} - cached_pairs):
            self._passes.append((new_pairs, self._reduce_ratings(new_pairs)))
        trial_dfs = (
            _moments_per_trial(pass_df, pairs, trials)
            for pairs, pass_df in self._passes
        )
        moments_df = union_all(df for df in trial_dfs if df is not None)

        # Window partitions are small: a genre combination has at most two rows per four-digit year, plus two of its own.
        genres_effect = shrunk_effect(
            "lam_genres", "OVER (PARTITION BY genres, of_genres, trial)"
        )
        moments_df = subtract_effect(
            moments_df.selectExpr("*", f"IF(of_genres, {genres_effect}, 0) AS effect")
        )
        year_moments_df = moments_df.groupBy(
            "trial", "lam_year", "year", "of_year", "is_held"
        ).agg(*(F.sum(name).alias(name) for name in ("n", "total", "squares")))
        year_effect = shrunk_effect(
            "lam_year", "OVER (PARTITION BY year, of_year, trial)"
        )
        return holdout_rmse(
            subtract_effect(
                year_moments_df.selectExpr(
                    "*", f"IF(of_year, {year_effect}, 0) AS effect"
                )
            ),
            len(trials),
        )

    def _reduce_ratings(self, pairs: Sequence[Penalties]) -> DataFrame:
        """Compute the residual moments by genres and by year for each (movie, user) penalty pair.

        Pair ``i`` is stored in the rows of batch ``i // TRIALS_PER_BATCH``, at array index ``i % TRIALS_PER_BATCH``.
        """
        pairs_by_slot = [
            pairs[slot::TRIALS_PER_BATCH]
            for slot in range(min(TRIALS_PER_BATCH, len(pairs)))
        ]
        lam_movie, lam_user = (
            [
                f"get({array_sql(double(pair[factor_idx]) for pair in slot_pairs)}, batch)"
                for slot_pairs in pairs_by_slot
            ]
            for factor_idx in (0, 1)
        )
        offsets = [f"total / (n + {lam})" for lam in lam_movie]
        return self._data.moments(
            self._data.movies, offsets, lam_user, len(pairs_by_slot[0])
        )


def _moments_per_trial(
    moments_df: DataFrame, pairs: list[Penalties], trials: Sequence[Penalties]
) -> DataFrame | None:
    """Explode one pass's moments for each trial that uses them, adding the trial's genres and year penalties."""
    structs_by_batch = defaultdict(list)
    for trial_idx, (*pair, lam_genres, lam_year) in enumerate(trials):
        if tuple(pair) in pairs:
            batch, slot = divmod(pairs.index(tuple(pair)), TRIALS_PER_BATCH)
            penalty_fields = (
                f"{double(lam_genres)} AS lam_genres, {double(lam_year)} AS lam_year"
            )
            for batch_key in (batch, ALL_BATCHES):
                structs_by_batch[batch_key].append(
                    f"struct({trial_idx} AS trial, {slot} AS slot, {penalty_fields})"
                )
    if not structs_by_batch:
        return None
    when_clauses = " ".join(
        f"WHEN {batch} THEN {array_sql(structs)}"
        for batch, structs in structs_by_batch.items()
    )
    exploded_df = moments_df.repartition("genres").selectExpr(
        "*", f"inline(CASE batch {when_clauses} END)"
    )
    slot_exprs = (
        "coalesce(totals[slot], 0) AS total",
        "coalesce(squares[slot], 0) AS squares",
    )
    return exploded_df.selectExpr("* EXCEPT (totals, squares)", *slot_exprs)


def tuning_curves(
    train_df: DataFrame,
    holdout_df: DataFrame,
    movies: DataFrame,
    models: Sequence[ModelSpec] = TUNED_MODELS,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Return ``model, lam, n_scored, rmse`` for each model and penalty, fitted on ``train_df`` and scored on ``holdout_df``."""
    return _compute_validation_curves(
        PenaltyScorer(train_df, holdout_df, movies), models, grid
    )


def _compute_validation_curves(
    scorer: PenaltyScorer, models: Sequence[ModelSpec], grid: Sequence[float]
) -> DataFrame:
    grid_points = [(model, float(lam)) for model in models for lam in grid]
    scores_df = scorer.score([model.penalties(lam) for model, lam in grid_points])
    label_expr = F.get(
        F.lit([model.label for model in models]), F.expr(f"int(trial DIV {len(grid)})")
    )
    lam_expr = F.expr(f"get({array_sql(map(double, grid))}, trial % {len(grid)})")
    return scores_df.select(
        label_expr.alias("model"), lam_expr.alias("lam"), "n_scored", "rmse"
    )


def best_penalties(curves_df: DataFrame) -> DataFrame:
    """Return ``model, lam, rmse, message`` at each model's lowest RMSE, or nulls if nothing was scored.

    Ties go to the smaller penalty.
    """
    min_rmse_df = first_per_group(
        curves_df, ["model"], [F.round("rmse", TIE_DECIMALS).asc_nulls_last(), "lam"]
    )
    best_df = min_rmse_df.selectExpr(
        "model", "IF(rmse IS NULL, NULL, lam) AS lam", "rmse"
    )
    return best_df.withColumn(
        "message", F.concat(F.lit("Optimal lambda is "), format_decimal("lam"))
    )


def cross_validate(
    folds_df: DataFrame,
    n_folds: int,
    movies: DataFrame,
    model: ModelSpec = ALL_REGULARIZED,
    grid: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Run k-fold cross-validation on the ``fold`` column and return ``lam, n_ratings, mean_rmse, sd_rmse, is_best``.

    Folds with no scorable rows are ignored. Each fold broadcasts its own movie table twice, so concurrency
    is limited to the number of folds that together fit within ``spark.starfit.broadcastBytes``.
    """
    folds_df = materialize_columns(
        folds_df.select("user_id", "movie_id", "rating", "fold")
    )

    def build_scorer(fold: int) -> PenaltyScorer:
        return PenaltyScorer(
            folds_df.where(f"fold != {fold}"), folds_df.where(f"fold = {fold}"), movies
        )

    spark = folds_df.sparkSession
    scorers = run_concurrently(
        spark, [partial(build_scorer, fold + 1) for fold in range(n_folds)]
    )
    max_concurrency = max(
        1,
        get_setting(spark, BROADCAST_BYTES)
        // max(1, *(2 * scorer.n_bytes for scorer in scorers)),
    )
    fold_jobs = [
        partial(_compute_validation_curves, scorer, [model], grid) for scorer in scorers
    ]
    batch_results = [
        run_concurrently(spark, fold_jobs[start : start + max_concurrency])
        for start in range(0, n_folds, max_concurrency)
    ]
    curves_df = union_all(chain(*batch_results))
    summary_df = curves_df.groupBy("lam").agg(
        F.lit(folds_df.count()).cast("bigint").alias("n_ratings"),
        F.avg("rmse").alias("mean_rmse"),
        F.stddev_samp("rmse").alias("sd_rmse"),
    )
    rank = F.row_number().over(
        Window.orderBy(F.round("mean_rmse", TIE_DECIMALS).asc_nulls_last(), "lam")
    )
    return summary_df.withColumn(
        "is_best", (rank == 1) & F.col("mean_rmse").isNotNull()
    )


def search_penalties(
    train_df: DataFrame,
    holdout_df: DataFrame,
    movies: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    tolerance: float = 5e-6,
) -> DataFrame:
    """Find one penalty per factor such that changing any single one improves RMSE by at most ``tolerance``.

    The coordinate search starts at the best shared penalty. Each iteration scores all single-factor changes
    at once and then updates all factors together, falling back to the best setting so far to avoid a cycle.
    Returns one row: ``lam_<factor>``, ``n_scored``, ``rmse`` and ``shared_rmse``.
    """
    scorer = PenaltyScorer(train_df, holdout_df, movies)
    grid = [float(lam) for lam in grid]
    scores = {}

    def find_best_trial(trials: Sequence[Penalties]) -> Penalties:
        if unscored := [
            trial for trial in dict.fromkeys(trials) if trial not in scores
        ]:
            scores.update(
                {unscored[row.trial]: row for row in scorer.score(unscored).collect()}
            )
        return min(
            trials,
            key=lambda trial: (round(scores[trial].rmse or 0, TIE_DECIMALS), trial),
        )

    best_shared = current = find_best_trial(
        [ALL_REGULARIZED.penalties(lam) for lam in grid]
    )
    visited = set()
    while scores[best_shared].n_scored:
        visited.add(current)
        trials_by_factor = [
            [(*current[:i], lam, *current[i + 1 :]) for lam in grid]
            for i in range(len(FACTORS))
        ]
        best = find_best_trial([*scores, *chain(*trials_by_factor)])
        if (
            scores[current].rmse - scores[best].rmse <= tolerance
            and find_best_trial([current, best_shared]) == current
        ):
            break
        joint_update = tuple(
            find_best_trial(factor_trials)[i]
            for i, factor_trials in enumerate(trials_by_factor)
        )
        current = best if joint_update in visited else joint_update

    penalty_ddl = ", ".join(f"lam_{factor} double" for factor in FACTORS)
    row = (
        *current,
        scores[current].n_scored,
        scores[current].rmse,
        scores[best_shared].rmse,
    )
    return inline_table(
        train_df.sparkSession,
        [row],
        f"{penalty_ddl}, n_scored bigint, rmse double, shared_rmse double",
    )
