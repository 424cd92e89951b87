"""Tests that source mixing meets its targets and the splitting tree assigns each block to exactly one shard."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pandas as pd
import pytest

from starfit.llm import corpus, mixing
from starfit.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    feistel_permute,
    compute_shard_draws,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, spark_xxhash64
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: (budget - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, target in targets.items()
            if target > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def reference_source_sample(
    sizes: dict[int, int], target: float, seed: int
) -> list[tuple[int, int]]:
    """Return (doc_id, midpoint word offset) for each copy sampled from a source, cycling in seeded order."""
    shuffled_ids = sorted(
        sizes,
        key=lambda doc_id: spark_xxhash64(
            seed.to_bytes(4, "little"), doc_id.to_bytes(8, "little")
        ),
    )
    copies, n_words = [], 0
    for doc_id in cycle(shuffled_ids):
        if n_words + sizes[doc_id] // 2 >= target:
            return copies
        copies.append((doc_id, n_words + sizes[doc_id] // 2))
        n_words += sizes[doc_id]


def reference_shard_assignment(
    source_blocks: list[list[int]],
    total: int,
    n_shards: int,
    seed: int,
    low: int,
    high: int,
) -> dict:
    """Map each (source, block) to its shard by building the full splitting tree."""
    if high - low == 1:
        return {
            (source, block): low
            for source, blocks in enumerate(source_blocks)
            for block in blocks
        }
    middle = (low + high) // 2
    n_left = total * middle // n_shards - total * low // n_shards
    left_counts = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
        list(map(len, source_blocks)), n_left
    )
    left = [blocks[:n] for blocks, n in zip(source_blocks, left_counts)]
    right = [blocks[n:] for blocks, n in zip(source_blocks, left_counts)]
    return reference_shard_assignment(
        left, total, n_shards, seed, low, middle
    ) | reference_shard_assignment(right, total, n_shards, seed, middle, high)


def test_sampled_copies_and_shards_match_reference(spark):
    sizes = {
        name: {i: 1 + i * 7 % 23 for i in ids}
        for name, ids in {"a": range(150), "b": range(150, 190)}.items()
    }
    rows = [
        (i, generate_text(i, n), name)
        for name, doc_sizes in sizes.items()
        for i, n in doc_sizes.items()
    ]
    totals = {name: sum(doc_sizes.values()) for name, doc_sizes in sizes.items()}
    weights = {"a": 2, "b": 1}
    targets = reference_budget_allocation(totals, weights, sum(totals.values()))
    copies = [
        (source_index, *sample)
        for source_index, name in enumerate("ab")
        for sample in reference_source_sample(sizes[name], targets[name], 9)
    ]

    quotas = [int(np.ceil(targets[name] / 30)) for name in "ab"]
    keys = np.random.SeedSequence(9).generate_state(2, np.uint64)
    source_blocks = [
        feistel_permute(np.arange(n), np.full(n, n), np.full(n, key)).tolist()
        for n, key in zip(quotas, keys)
    ]
    shards = reference_shard_assignment(source_blocks, sum(quotas), 5, 9, 0, 5)
    mix = mix_sources(
        documents(spark, rows, SCHEMA),
        weights,
        1.0,
        2,
        seed=9,
        block_words=30,
        shard_words=500,
    )
    expected_schedule = [
        (shards[source_index, midpoint // 30], doc_id)
        for source_index, doc_id, midpoint in copies
    ]
    assert collect_sorted_rows(mix.schedule().drop("position")) == sorted(
        expected_schedule
    )
    copy_counts = Counter(doc_id for _, doc_id, _ in copies)
    expected_usage = [
        (i, n * copy_counts[i])
        for doc_sizes in sizes.values()
        for i, n in doc_sizes.items()
    ]
    assert collect_sorted_rows(mix.usage().select("doc_id", "taken")) == expected_usage


@pytest.mark.parametrize(("budget_share", "n_taken"), [(0.35, 30), (0.36, 40)])
def test_excludes_copy_whose_midpoint_equals_target(spark, budget_share, n_taken):
    mix = mix_sources(
        documents(spark, [(i, generate_text(i, 10), "a") for i in range(10)], SCHEMA),
        {"a": 1},
        budget_share,
    )
    assert sum(row.taken for row in mix.usage().collect()) == n_taken


def test_exceeding_max_blocks_warns_and_increases_block_size_without_changing_usage(
    spark, monkeypatch
):
    docs = documents(
        spark, [(i, generate_text(i, 10), "a") for i in range(100)], SCHEMA
    )
    baseline_usage = collect_sorted_rows(
        mix_sources(docs, {"a": 1}, 0.7, block_words=5).usage()
    )
    monkeypatch.setattr(mixing, "MAX_BLOCKS", 10)
    with pytest.warns(UserWarning, match="blocks of 70 words"):
        assert (
            collect_sorted_rows(mix_sources(docs, {"a": 1}, 0.7, block_words=5).usage())
            == baseline_usage
        )


def test_shards_are_balanced_mixed_and_independent_of_partitioning(spark, as_if_large):
    docs = documents(
        spark,
        [(i, generate_text(i, 10), "hot" if i % 3 else None) for i in range(1200)],
        SCHEMA,
    )
    mixes = [
        mix_sources(df, {"hot": 1, None: 1}, 1.0, 2, block_words=10, shard_words=2400)
        for df in (docs, docs.repartition(7))
    ]
    schedule = collect_sorted_rows(mixes[0].schedule())
    assert schedule == collect_sorted_rows(mixes[1].schedule())
    assert [row[:2] for row in schedule] == [
        (shard, position) for shard in range(5) for position in range(240)
    ]
    assert all(
        90 < n < 150
        for n in Counter(
            (shard, doc_id % 3 > 0) for shard, _, doc_id in schedule
        ).values()
    )
    mixed_df = mixes[0].documents()
    assert mixed_df.columns == docs.columns
    doc_ids_by_shard = np.reshape(
        [row.doc_id for row in mixed_df.collect()], (5, 240)
    ).tolist()
    assert sorted(doc_ids_by_shard) == sorted(
        np.reshape([row[2] for row in schedule], (5, 240)).tolist()
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    rows = [
        (i or None, text, None)
        for i, text in enumerate([generate_text(1, 200_000), *EDGE_CASE_TEXTS])
    ]
    docs = documents(
        spark,
        [*rows, *rows[-3:], (50, "", "empty"), (51, "no weight", "unlisted")],
        SCHEMA,
    )
    usage_df = mix_sources(
        docs, {None: 1, "empty": 5, "absent": 5}, budget_share=9, max_epochs=2
    ).usage()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    expected = [(doc_id, n, 2 * n) for doc_id, n in sizes] + [(50, 0, 0), (51, 2, 0)]
    assert collect_sorted_rows(usage_df.select("doc_id", "size", "taken")) == expected


def test_redistributes_excess_budget_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 1000, "d": 0, "e": 500}
    weights = {"a": 3, "b": 1, "c": 2, "d": 3, "e": 1}
    assert compute_capped_targets(sizes, weights, Fraction(700), 2) == pytest.approx(
        reference_budget_allocation(sizes, weights, 700)
    )


@pytest.mark.parametrize("n_shards", [1, 2, 7, 64])
def test_shard_draws_are_contiguous_and_cover_each_quota(n_shards):
    quotas = np.array([40, 0, 1, 9])
    starts, counts = np.stack(
        [compute_shard_draws(quotas, n_shards, shard, 5) for shard in range(n_shards)],
        axis=1,
    )
    assert np.array_equal(
        np.vstack([starts, quotas]), np.vstack([0 * quotas, starts + counts])
    )
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_draw_mean_and_variance_match_uniform_shuffle():
    counts = [
        compute_shard_draws(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.15)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 64, 1000])
def test_feistel_permute_is_bijective(n):
    assert sorted(
        feistel_permute(np.arange(n), np.full(n, n), np.full(n, 9, np.uint64))
    ) == list(range(n))
