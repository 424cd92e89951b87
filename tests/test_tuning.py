"""Tests that batched hyperparameter tuning matches a separate full fit for each setting."""

from __future__ import annotations

import numpy as np
import pytest

from starfit.operators.rating_models import PENALTY_GRID
from starfit.operators.tuning import PenaltyScorer, best_penalties, cross_validate
from starfit.plans import splitting, tuning
from starfit.plans.common_sql import enriched_ratings_sql
from starfit.plans.tuning_sql import tuning_curve_sql
from starfit.runtime import BROADCAST_BYTES, inline_table
from starfit.sources.tables import SourceTables
from tests import brute_force
from tests.support import collect_sorted_rows, run_sql, sample_tables_dir, settings


def make_reference_rmse_fn(data_dir):
    train = brute_force.load_valid_ratings(data_dir, "ratings")
    holdout = brute_force.filter_known_ids(
        train, brute_force.load_valid_ratings(data_dir, "holdout_ratings")
    )
    return lambda penalties: brute_force.rmse(
        holdout.rating - brute_force.predict(train, holdout, penalties)
    )


def test_scores_match_full_fit_for_new_and_cached_penalties(spark, awkward_dir):
    tables = SourceTables(spark, awkward_dir)
    reference_rmse = make_reference_rmse_fn(awkward_dir)
    scorer = PenaltyScorer(tables.history, tables.holdout, tables.movies)
    first_batch = [(lam, 30 - lam, lam % 3, 100.0) for lam in range(30)]
    second_batch = [(29, 1, 7, 0), (0.1, 0.2, 0.3, 0.4), (29, 1, 0, 7), (29, 1, 0, 7)]
    for trials in (first_batch, second_batch):
        rmses = [row[-1] for row in collect_sorted_rows(scorer.score(trials))]
        assert rmses == pytest.approx(list(map(reference_rmse, trials)), abs=1e-12)
    with pytest.raises(ValueError, match="not negative"):
        scorer.score([(1, 1, 1, -1)])


def test_best_penalties_ignores_nulls_and_breaks_ties_by_smallest_lambda(spark):
    curves = [
        ("a", 0.0, None),
        ("a", 0.5, 0.9),
        ("a", 0.25, 0.9),
        ("b", 4.0, 0.8),
        ("b", 5.0, 0.81),
        ("c", 1.0, None),
    ]
    assert collect_sorted_rows(
        best_penalties(
            inline_table(spark, curves, "model string, lam double, rmse double")
        )
    ) == [
        ("a", 0.25, 0.9, "Optimal lambda is 0.25"),
        ("b", 4.0, 0.8, "Optimal lambda is 4"),
        ("c", None, None, None),
    ]


def test_cross_validation_matches_per_fold_tuning_curves(spark, awkward_dir):
    folds = splitting.kfold_assignment(spark, awkward_dir).toArrow()
    curves = []
    for fold in range(1, 6):
        split_queries = (
            enriched_ratings_sql(f"(FROM folds WHERE fold {op} {fold})")
            for op in ("!=", "=")
        )
        curves.append(
            run_sql(
                awkward_dir,
                tuning_curve_sql("lam, lam, lam, lam", *split_queries),
                folds=folds,
            ).sort_by("lam")["rmse"]
        )
    result = tuning.kfold_lambda_sweep(spark, awkward_dir).toPandas().sort_values("lam")
    assert tuple(result.lam) == PENALTY_GRID
    assert set(result.n_ratings) == {folds.num_rows}
    np.testing.assert_allclose(result.mean_rmse, np.mean(curves, axis=0), rtol=1e-12)
    np.testing.assert_allclose(
        result.sd_rmse, np.std(curves, axis=0, ddof=1), rtol=1e-9
    )
    assert np.flatnonzero(result.is_best).tolist() == [np.mean(curves, axis=0).argmin()]


def test_per_factor_search_converges_to_coordinate_wise_minimum(spark):
    data_dir = sample_tables_dir("sf0.001")
    reference_rmse = make_reference_rmse_fn(data_dir)
    result = tuning.per_factor_lambda_search(spark, data_dir).first()
    penalties = tuple(result[:4])
    assert result.rmse == pytest.approx(reference_rmse(penalties), abs=1e-12)
    assert result.shared_rmse == pytest.approx(
        min(reference_rmse([lam] * 4) for lam in PENALTY_GRID), abs=1e-12
    )
    assert result.rmse < result.shared_rmse
    candidates = (
        (*penalties[:i], lam, *penalties[i + 1 :])
        for i in range(4)
        for lam in PENALTY_GRID
    )
    assert result.rmse - min(map(reference_rmse, candidates)) <= 1e-5


def test_folds_run_sequentially_when_combined_movie_tables_exceed_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    tables = SourceTables(spark, awkward_dir)
    active_scorers = set()
    concurrency_counts = []
    original_score = PenaltyScorer.score

    def score_spy(scorer, trials):
        active_scorers.add(scorer)
        scores = original_score(scorer, trials)
        concurrency_counts.append(len(active_scorers))
        active_scorers.remove(scorer)
        return scores

    monkeypatch.setattr(PenaltyScorer, "score", score_spy)
    folds_df = tables.history.selectExpr(
        "*", "pmod(hash(user_id, movie_id), 3) + 1 AS fold"
    )
    with settings(
        spark,
        {BROADCAST_BYTES: str(150 * folds_df.select("movie_id").distinct().count())},
    ):
        assert cross_validate(folds_df, 3, tables.movies, grid=[5]).first().is_best
    assert concurrency_counts == [1, 1, 1]
