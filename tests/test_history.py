"""Tests that point-in-time tables match a sequential replay, never leak future data, and handle key and time skew."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from starfit.operators.replay import compute_point_in_time_features
from starfit.operators.timeline import Timeline
from starfit.operators.versions import join_as_of
from starfit.plans import history, history_sql
from starfit.runtime import HOT_KEY_ROWS, inline_table
from starfit.sources.store import Store
from starfit.sources.tables import RATING_SCHEMA, SourceTables
from tests.awkward import START_TIME, ONE_MICROSECOND
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)

PLAN_SETTINGS = {
    "plain": {},
    "hot keys": {HOT_KEY_ROWS: "25"},
    "no broadcasts": LARGE_DATA_SETTINGS,
}


@pytest.fixture(params=PLAN_SETTINGS)
def any_plan(request, spark):
    with settings(spark, PLAN_SETTINGS[request.param]):
        yield


@pytest.mark.parametrize("key", ["shop", None])
def test_running_aggregates_cover_strictly_earlier_rows(spark, any_plan, key):
    rng = random.Random(3)
    shops = [None, None, 1, 1, 1, *range(2, 8)]
    prices = [None, *range(-5, 20)]
    sales = [
        (
            n,
            rng.choice(shops),
            rng.choice([7, rng.randint(-90, 90)]),
            rng.choice(prices),
        )
        for n in range(300)
    ]
    expected = []
    for sale in sales:
        prior_sales = [
            other
            for other in sales
            if other[2] < sale[2] and (key is None or other[1] == sale[1])
        ]
        prior_prices = [price for *_, price in prior_sales if price is not None]
        expected.append(
            (
                *sale,
                len(prior_prices),
                sum(prior_prices),
                min(prior_prices, default=None),
                max(prior_prices, default=None),
            )
        )
    df = inline_table(spark, sales, "id bigint, shop int, time bigint, price bigint")
    aggregations = {
        f"past_{aggregate}": (aggregate, "price")
        for aggregate in ("count", "sum", "min", "max")
    }
    assert (
        collect_sorted_rows(Timeline(df, "time").with_past(df, key, **aggregations))
        == expected
    )


@pytest.mark.parametrize("key", ["shop", None])
def test_hot_keys_and_hot_timestamps_are_spread_across_partitions(spark, key):
    df = spark.range(120_000).selectExpr(
        "id", "IF(id % 2 = 0, -1, id % 999) AS shop", "IF(id % 3 = 0, 5, id) AS at"
    )
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {**fixed_partitions_conf, HOT_KEY_ROWS: "10000"}):
        counts_df = Timeline(df, "at").with_past(df, key, n=("count", "id"))
        partition_stats = (
            counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 120_000 / 12


def test_rejects_aggregates_that_cannot_be_merged_across_time_slices(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="median"):
        Timeline(df, "id").with_past(df, None, middle=("median", "id"))


def test_point_in_time_features_match_hand_computed_values(spark):
    ratings = [
        (1, 1, 5.0, 10),
        (2, 1, 3.0, 10),
        (1, 2, 1.0, 20),
        (1, 1, 2.0, 30),
        (1, 1, 4.0, None),
        (1, 1, 4.0, -1),
    ]
    assert collect_sorted_rows(
        compute_point_in_time_features(
            inline_table(spark, ratings, RATING_SCHEMA), penalty=2
        )
    ) == [
        (1, 1, 2.0, 30, 2, 2, 3.0, (8 + 2 * 3) / 4, 3.5 + (1 - 4) / 4),
        (1, 1, 5.0, 10, 0, 0, None, None, None),
        (1, 2, 1.0, 20, 0, 1, 4.0, 4.0, 4.0),
        (2, 1, 3.0, 10, 0, 0, None, None, None),
    ]


def test_future_ratings_do_not_leak_into_earlier_rows(spark, awkward_dir):
    ratings = SourceTables(spark, awkward_dir).history
    cutoff_filter = "rated_epoch <= 1350000000"
    with settings(spark, PLAN_SETTINGS["hot keys"]):
        full_df = compute_point_in_time_features(ratings.repartition(5))
        early_df = compute_point_in_time_features(ratings.where(cutoff_filter))
        assert_same_rows(full_df.where(cutoff_filter), early_df)


def test_point_in_time_features_use_three_shuffles_and_predicate_pushdown(
    spark, awkward_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            compute_point_in_time_features(SourceTables(spark, awkward_dir).history)
        )
    assert plan.count("Exchange hashpartitioning") == 3
    assert "SinglePartition" not in plan
    assert "GreaterThanOrEqual(rated_epoch,0)" in plan


def test_as_of_join_uses_half_open_validity_intervals(spark):
    next_day = START_TIME + timedelta(days=1)
    prices = [
        ("a", None, "first"),
        ("a", START_TIME, "second"),
        ("a", next_day, "third"),
        ("b", START_TIME, "only"),
    ]
    cases = {
        ("a", None): "first",
        ("a", START_TIME - ONE_MICROSECOND): "first",
        ("a", START_TIME): "second",
        ("a", next_day - ONE_MICROSECOND): "second",
        ("a", next_day): "third",
        ("b", START_TIME - ONE_MICROSECOND): None,
        ("b", next_day): "only",
        ("c", next_day): None,
        (None, next_day): None,
    }
    versions = inline_table(
        spark, prices, "item string, valid_from timestamp, price string"
    )
    facts = inline_table(
        spark,
        [(n, *fact) for n, fact in enumerate(cases)],
        "id int, item string, at timestamp",
    )
    assert collect_sorted_rows(
        join_as_of(facts, versions, "item", "at").select("id", "price")
    ) == list(enumerate(cases.values()))


def test_catalogue_history_join_handles_skewed_updates_and_ratings(
    spark, any_plan, tmp_path
):
    rng = random.Random(4)

    def random_movie_id() -> int:
        return rng.choice([1, rng.randrange(40)])

    def random_timestamp():
        return START_TIME + rng.randrange(150) * ONE_MICROSECOND

    data_dir = write_tables(
        tmp_path,
        movies=[(n, f"Original ({1950 + n})", "Drama") for n in range(1, 60, 2)],
        movie_updates=[
            (
                n,
                random_movie_id(),
                f"Cut ({1700 + n})",
                None,
                rng.random() < 0.2,
                random_timestamp(),
            )
            for n in range(150)
        ],
        rating_feed=[
            (
                n,
                n,
                random_movie_id(),
                3.0,
                rng.choice([None, random_timestamp()]),
                random_timestamp(),
            )
            for n in range(400)
        ]
        * 2,
    )
    store = Store(spark, tmp_path / "out")
    joined_df = history.ratings_with_catalogue_history(spark, data_dir, store.folder)
    assert_same_rows(
        joined_df, run_sql(data_dir, history_sql.RATINGS_WITH_CATALOGUE_HISTORY)
    )
    assert_same_rows(
        store.read("catalogue_versions"),
        run_sql(data_dir, history_sql.CATALOGUE_VERSIONS),
    )
    assert store.read("ratings_as_listed").count() == 400
