"""Tests for physical plans: scan counts, shuffle counts and skew on large tables."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from starfit.operators.tuning import tuning_curves
from starfit.runtime import materialize, materialize_columns
from starfit.sources.store import Store
from starfit.sources.tables import SourceTables
from starfit.sources.upserts import UpsertTable
from tests.plan_audit import recorded_plans
from tests.support import physical_plan, collect_sorted_rows, settings


def stored(rows):
    return Store(rows.sparkSession).write("table", rows)


@pytest.mark.parametrize("keep", [materialize, materialize_columns, stored])
def test_plan_audit_rejects_cross_join_upstream_of_checkpoint_or_write(spark, keep):
    with pytest.raises(AssertionError, match="cannot scale"):
        keep(spark.range(3).crossJoin(spark.range(3).toDF("other")))


def test_sweep_shuffles_ratings_once_by_movie_and_once_by_user(
    spark, awkward_dir, as_if_large
):
    tables = SourceTables(spark, awkward_dir)
    with recorded_plans() as plans:
        tuning_curves(tables.history, tables.holdout, tables.movies, grid=[0, 5])
    (plan,) = [plan for plan in plans if "user_effects" in plan]
    assert "InMemoryTableScan" in plan
    assert not re.search(
        r"hashpartitioning\(user_id#\w+, _salt.*ENSURE_REQUIREMENTS", plan
    )
    assert len(set(re.findall(r"Scan parquet \[user_id#(\d+)", plan))) <= 2


def test_upsert_table_read_shuffles_only_changed_keys(spark):
    table = UpsertTable(Store(spark), "numbers", ["id"], ["version"])
    table.upsert(spark.range(1000).withColumn("version", F.lit(1)))
    table.upsert(spark.range(998, 1001).withColumn("version", F.lit(2)))
    current_df = table.read()
    unchanged_rows_plan = physical_plan(current_df).split("\n   +- ")[-1]
    assert (
        "LeftAnti" in unchanged_rows_plan
        and "hashpartitioning" not in unchanged_rows_plan
    )
    assert collect_sorted_rows(current_df) == [(i, 1 + (i >= 998)) for i in range(1001)]
