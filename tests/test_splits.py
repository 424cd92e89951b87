"""Tests that holdout and k-fold splits are exact, complete, unbiased and deterministic."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from starfit.functions.ratings import RATING_COLUMNS
from starfit.operators import splits
from starfit.plans import splitting
from starfit.runtime import inline_table
from starfit.sources.tables import SourceTables
from tests.brute_force import (
    assert_exact_stratified_sample,
    assert_valid_three_way_split,
    assign_strata,
)
from tests.support import physical_plan, collect_sorted_rows, sample_tables_dir


@examples(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0.5, 1.0, 3.0, 3.7, 5.0]), min_size=1, max_size=200),
    st.sampled_from(["0", "0.07", "0.1", "0.5", "1"]),
)
def test_holdout_samples_exact_fraction_per_stratum(spark, labels, fraction):
    df = inline_table(spark, [(label,) for label in labels], "rating double")
    result = splits.stratified_holdout(df, "rating", float(fraction), seed=3).toPandas()
    assert sorted(result.rating) == sorted(labels)
    assert (result.stratum == assign_strata(result.rating)).all()
    assert_exact_stratified_sample(result.rating, result.is_drawn, fraction)


def test_sample_size_avoids_floating_point_error(spark):
    df = spark.range(100).selectExpr("id", "3D AS rating")
    assert math.ceil(100 * 0.07) == 8
    assert (
        splits.stratified_holdout(df, "rating", 0.07, seed=1).where("is_drawn").count()
        == 7
    )


@pytest.mark.parametrize("ticket_bits", [60, 15], ids=["many passes", "equal tickets"])
def test_sample_is_exact_with_few_buckets_and_hash_collisions(
    spark, monkeypatch, ticket_bits
):
    monkeypatch.setattr(splits, "TICKET_BITS", ticket_bits)
    monkeypatch.setattr(splits, "BUCKET_BITS", 3)
    df = spark.range(20_000).selectExpr("double(id % 7) AS rating")
    result = splits.stratified_holdout(df, "rating", 0.1, seed=1).toPandas()
    assert_exact_stratified_sample(result.rating, result.is_drawn, "0.1")


def test_holdout_is_unbiased_and_avoids_window_sort(spark):
    holdout_df = splitting.stratified_holdout(spark, sample_tables_dir("sf0.01"))
    assert "Window" not in physical_plan(holdout_df)
    result = holdout_df.toPandas()
    assert_exact_stratified_sample(result.rating, result.is_drawn, "0.1")
    for column in RATING_COLUMNS:
        for _, is_sampled in result.is_drawn.groupby(
            pd.qcut(result[column], 8, labels=False, duplicates="drop")
        ):
            assert abs(is_sampled.mean() - 0.1) < 4 * math.sqrt(0.09 / len(is_sampled))


@pytest.mark.parametrize(
    "split",
    [
        lambda df, seed: splits.stratified_holdout(df, "rating", 0.1, seed),
        lambda df, seed: splits.assign_folds(df, 5, seed),
    ],
    ids=["holdout", "folds"],
)
def test_split_depends_only_on_data_and_seed(spark, awkward_dir, split):
    history_df = SourceTables(spark, awkward_dir).history
    baseline_df = split(history_df, 1)
    assert collect_sorted_rows(
        baseline_df.select(*RATING_COLUMNS)
    ) == collect_sorted_rows(history_df)
    assert collect_sorted_rows(
        split(history_df.repartition(7).sortWithinPartitions("rating"), 1)
    ) == collect_sorted_rows(baseline_df)
    assert collect_sorted_rows(split(history_df, 2)) != collect_sorted_rows(baseline_df)


def test_duplicate_rows_are_split_independently(spark):
    duplicates_df = spark.range(30_000).selectExpr("1L AS user_id", "4D AS rating")
    fold_sizes = Counter(
        row.fold for row in splits.assign_folds(duplicates_df, 5, seed=1).collect()
    )
    assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
    assert all(
        abs(size - 6000) <= 2 * math.sqrt(30_000) for size in fold_sizes.values()
    )
    assert (
        splits.stratified_holdout(duplicates_df, "rating", 0.1, seed=1)
        .where("is_drawn")
        .count()
        == 3000
    )


def test_folds_are_balanced_overall_and_for_top_movie_and_user(spark):
    folds = splitting.kfold_assignment(spark, sample_tables_dir("sf0.01")).toPandas()
    for group in (
        folds,
        folds[folds.movie_id == folds.movie_id.mode()[0]],
        folds[folds.user_id == folds.user_id.mode()[0]],
    ):
        fold_sizes = group.fold.value_counts()
        assert len(fold_sizes) == 5
        assert (abs(fold_sizes - len(group) / 5) <= 2 * math.sqrt(len(group))).all()


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    df = inline_table(
        spark, [(n,) for n in range(1, 12) for _ in range(n)] + [(None,)] * 2, "x int"
    )
    expected = [(None, 1), (None, 2)] + [
        (n, i + 1) for n in range(1, 12) for i in range(n)
    ]
    assert collect_sorted_rows(splits.number_duplicates(df, chunk=4)) == expected


def test_repair_coverage_checks_all_rows_against_original_training_set(spark):
    train_rows = [(1, 10, False), (2, 20, False)]
    sampled_rows = [(1, 20, True), (1, 30, True), (2, 30, True), (3, 10, True)]
    df = inline_table(
        spark, train_rows + sampled_rows, "user_id int, movie_id int, drawn boolean"
    )
    repaired_df = splits.repair_coverage(df, "drawn", ["movie_id", "user_id"])
    assert collect_sorted_rows(repaired_df.drop("is_held_out")) == sorted(
        train_rows + sampled_rows
    )
    assert collect_sorted_rows(repaired_df.where("is_held_out")) == [
        (1, 20, True, True)
    ]


def test_three_way_split_with_large_data_settings(spark, awkward_dir, as_if_large):
    result = splitting.split_history(spark, awkward_dir)
    assert collect_sorted_rows(result.select(*RATING_COLUMNS)) == collect_sorted_rows(
        SourceTables(spark, awkward_dir).history
    )
    assert_valid_three_way_split(result.toPandas())


@pytest.mark.parametrize(
    ("label", "share"), [(None, 0.1), (float("nan"), 0.1), (1.0, 1.5)]
)
def test_holdout_rejects_invalid_labels_and_fractions(spark, label, share):
    with pytest.raises(ValueError, match="stratify|share"):
        splits.stratified_holdout(
            inline_table(spark, [(2.0,), (label,)], "rating double"),
            "rating",
            share,
            seed=1,
        )
