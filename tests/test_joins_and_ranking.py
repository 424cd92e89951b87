"""Tests that shared operators return the same rows under every execution strategy and mitigate key skew."""

from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from starfit.errors import ConfigurationError
from starfit.operators.joins import Lookup
from starfit.operators.quantiles import exact_quantiles
from starfit.operators.ranking import (
    add_row_numbers,
    add_running_total,
    top_k_per_group,
)
from starfit.operators.skew import SkewProfile
from starfit.runtime import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    run_concurrently,
    inline_table,
    get_shared_dir,
)
from tests.support import physical_plan, collect_sorted_rows, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    lookup = Lookup.build(
        spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS text"), "key"
    )
    facts = spark.range(10).selectExpr("id AS key")
    assert lookup.n_rows == 100
    assert 100_000 < lookup.n_bytes < 110_000
    assert "BroadcastHashJoin" in physical_plan(lookup.attach(facts))
    with settings(spark, {BROADCAST_BYTES: "100000"}):
        assert "Broadcast" not in physical_plan(lookup.attach(facts))


def test_measured_size_includes_nested_values(spark):
    df = spark.range(10).selectExpr(
        "id", "array_repeat(struct(id, repeat('x', 100) AS text), 50) AS items"
    )
    assert (
        Lookup.measure(df, "id").n_bytes
        == Lookup.build(df, "id").n_bytes
        > 10 * 50 * 100
    )


@pytest.mark.parametrize("limit", ["1000000", "100", "0"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_is_null_safe_for_every_join_strategy(spark, limit, how):
    lookup = Lookup.build(
        inline_table(
            spark, [(None, "null"), (0, "zero"), (1, "one")], "key int, name string"
        ),
        "key",
    )
    facts = inline_table(spark, [(None,)] * 30 + [(0,)] * 30 + [(1,), (2,)], "key int")
    expected = (
        [(None, "null")] * 30
        + [(0, "zero")] * 30
        + [(1, "one")]
        + [(2, None)] * (how == "left")
    )
    with settings(spark, {BROADCAST_BYTES: limit, HOT_KEY_ROWS: "20"}):
        assert collect_sorted_rows(lookup.attach(facts, how)) == expected


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_identical_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    facts = spark.range(0, 600_000, 1, 32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 5000) AS key"
    )
    lookup = Lookup.build(
        spark.range(5000).selectExpr("id AS key", "-id AS value"), "key"
    )
    with settings(spark, {BROADCAST_BYTES: "0", **NO_COALESCE_SETTINGS}):
        assert SkewProfile(facts).hot("key") == [None if hot_key == "NULL" else 7]
        joined_df = lookup.attach(facts)
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert joined_df.where("NOT (value <=> -key)").isEmpty()
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        2,
    )
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "2, Partial" in physical_plan(top_df)


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(0, 1000, 1, 5).selectExpr("(id * 7919) % 1000 AS x")
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = add_row_numbers(df, [F.desc("x")], "n", start=0)
        totals_df = add_running_total(df, ["x"], "x", "total")
        assert numbered_df.rdd.getNumPartitions() > 1
        assert collect_sorted_rows(numbered_df) == [(x, 999 - x) for x in range(1000)]
        assert collect_sorted_rows(totals_df) == [
            (x, x * (x + 1) // 2) for x in range(1000)
        ]
        assert "SinglePartition" not in physical_plan(numbered_df) + physical_plan(
            totals_df
        )


@pytest.mark.parametrize("max_collected", [10_000, 2])
@pytest.mark.parametrize("n_values", [1, 4, 501])
def test_quantiles_are_exact_whether_or_not_values_are_collected(
    spark, max_collected, n_values
):
    rng = random.Random(n_values)
    values = [rng.choice([3.0, rng.uniform(-5, 5)]) for _ in range(n_values)]
    df = inline_table(spark, [(value,) for value in [*values, None]], "x double")
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    with settings(spark, NO_COALESCE_SETTINGS):
        assert exact_quantiles(df, "x", probabilities, max_collected) == pytest.approx(
            np.quantile(values, probabilities)
        )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(8)]) == list(
        range(8)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_get_shared_dir_requires_checkpoint_dir_on_a_cluster():
    def mock_cluster_session(conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError):
        get_shared_dir(mock_cluster_session({}))
