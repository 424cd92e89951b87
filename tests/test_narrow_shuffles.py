"""Tests that jobs using per-movie vectors replicate neither the vectors nor the ratings before a shuffle."""

from __future__ import annotations

from starfit.plans import accuracy, tuning
from starfit.runtime import BROADCAST_BYTES
from tests.plan_audit import recorded_plans
from tests.support import settings


def capture_job_plans(job, spark, data_dir: str) -> list[str]:
    with settings(spark, {BROADCAST_BYTES: "0"}), recorded_plans() as plans:
        assert job(spark, data_dir).collect()
    return plans


def test_backtest_does_not_explode_ratings_per_year(spark, awkward_dir):
    plans = capture_job_plans(accuracy.yearly_backtest, spark, awkward_dir)
    assert not any(
        "Generate" in line and "rating#" in line
        for plan in plans
        for line in plan.splitlines()
    )


def test_effect_order_comparison_does_not_join_offsets_to_ratings(spark, awkward_dir):
    plans = capture_job_plans(tuning.effect_order_comparison, spark, awkward_dir)
    assert not any(
        "user_id#" in line and "offset" in line
        for plan in plans
        for line in plan.splitlines()
    )
