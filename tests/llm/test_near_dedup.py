"""Tests that the metric-space join finds the same near-duplicate links as an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm import differences, jobs_sql, voronoi
from starfit.llm.arrays import mix_bits
from starfit.llm.metric_join import join_regions
from starfit.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from starfit.llm.shingles import signatures
from starfit.runtime import inline_table
from starfit.sources.tables import SourceTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    sample_tables_dir,
)


def brute_force_jaccard_neighbors(
    sets: list[set], threshold: Fraction
) -> list[list[int]]:
    return [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]


def reference_near_dedup(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    neighbors = brute_force_jaccard_neighbors(shingle_sets, threshold)
    component_ids = {}
    for start in range(len(shingle_sets)):
        frontier = [start]
        while frontier:
            if (doc := frontier.pop()) not in component_ids:
                component_ids[doc] = start
                frontier += neighbors[doc]
    return [
        (i, len(shingles), component_ids[i], len(neighbors[i]))
        for i, shingles in enumerate(shingle_sets)
    ]


def hashed(values) -> np.ndarray:
    return np.sort(mix_bits(np.array(sorted(values), np.uint64)))


def test_handles_edge_case_long_and_borderline_texts(spark):
    long_text = generate_text(1, 100_000)
    ten_shingle_text = "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"
    borderline = [
        ten_shingle_text,
        ten_shingle_text[:-4],
        ten_shingle_text[:-8],
        "Two\tWORDS",
        "two words",
        "two",
        "É",
        "é",
        "so " * 9,
        "so " * 99,
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + borderline
        + [
            long_text,
            replace_random_words(long_text, 1, 1000),
            replace_random_words(long_text, 2, 3000),
        ]
    )
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), width=3, threshold=0.9, count_links=True
    )
    assert collect_sorted_rows(result_df) == reference_near_dedup(
        texts, 3, Fraction(9, 10)
    )


def test_link_counts_match_reference_sql(spark):
    data_dir = sample_tables_dir("sf0.01")
    result_df = find_near_duplicates(
        SourceTables(spark, data_dir).read("documents"), 3, 0.9, count_links=True
    )
    assert_same_rows(
        result_df, run_sql(data_dir, jobs_sql.NEAR_DUPLICATES_WITH_LINKS_SQL)
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_dense_regions_exceeding_task_size(spark, as_if_large, count_links):
    base_text = generate_text(1, 160)
    passage = generate_text(2, 120)
    texts = [replace_random_words(base_text, seed, seed % 5) for seed in range(90)] + [
        f"{passage} {generate_text(s, s % 40)}" for s in range(50)
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), task_shingles=3000, count_links=count_links
    )
    assert collect_sorted_rows(result_df) == [
        row[: 3 + count_links] for row in reference_near_dedup(texts, 5, Fraction(4, 5))
    ]


@pytest.mark.parametrize(
    ("n_edits", "task_shingles"),
    [((5, 6, 7), 40), ((1, 4, 5, 6, 8), 40), ((5, 6, 7), 10**6)],
)
def test_difference_join_finds_all_links_for_any_dense_region_split(
    spark, n_edits, task_shingles
):
    rng, threshold = random.Random(1), Fraction(9, 10)
    sets = [
        set(range(60)) ^ set(rng.sample(range(30, 90), rng.choice(n_edits)))
        for _ in range(400)
    ]
    excess, diff_lists = differences.diff_from_centre(
        list(map(hashed, sets)), hashed(range(60)), threshold
    )
    rows = zip(range(400), excess.tolist(), diff_lists.to_pylist())
    members_df = inline_table(
        spark, rows, "key long, excess long, differences array<long>"
    )
    members_df = members_df.selectExpr(
        "*",
        "7L AS region",
        "true AS home",
        "1L AS copies",
        "array_repeat(0L, 0) AS earlier",
    )

    neighbors = brute_force_jaccard_neighbors(sets, threshold)
    expected = voronoi.connected_components(
        400,
        *np.array(
            [(i, j) for i, neighbor_ids in enumerate(neighbors) for j in neighbor_ids]
        ).T,
    )
    edges = (
        differences.connect_crowds(members_df, threshold, task_shingles)
        .select("key", "root")
        .collect()
    )
    assert 10 < len(set(expected)) < 390
    assert np.array_equal(
        voronoi.connected_components(400, *np.array(edges).T), expected
    )
    link_counts_df = differences.count_in_crowds(
        members_df, threshold, 20 * task_shingles
    ).where("n_links > 0")
    assert collect_sorted_rows(link_counts_df.groupBy("key").sum("n_links")) == [
        (i, len(neighbor_ids))
        for i, neighbor_ids in enumerate(neighbors)
        if neighbor_ids
    ]


@pytest.mark.parametrize("n_edits", [2, 5], ids=["linked", "not linked"])
def test_tile_shuffle_size_scales_about_linearly_with_templated_pages(
    spark, monkeypatch, n_edits
):
    shuffle_sizes = []
    original_tiles = differences._tiles

    def tiles_spy(members, task_shingles):
        tiled_df = original_tiles(members, task_shingles)
        shuffle_sizes[-1] += tiled_df.selectExpr(
            f"coalesce(sum(size(differences) + {differences.ROW_COST}), 0)"
        ).first()[0]
        return tiled_df

    monkeypatch.setattr(differences, "_tiles", tiles_spy)
    template = generate_text(1, 300)
    for n_pages in (5000, 10_000):
        shuffle_sizes.append(0)
        result_df = find_near_duplicates(
            documents(
                spark,
                [
                    (i, replace_random_words(template, i, n_edits))
                    for i in range(n_pages)
                ],
            ),
            3,
            0.9,
        )
        assert (result_df.select("component_id").distinct().count() == 1) == (
            n_edits == 2
        )
    assert shuffle_sizes[1] <= min(2.6 * shuffle_sizes[0], 10_000 * 300)


def test_distributed_pivot_partitioning_of_large_region_matches_brute_force(spark):
    sets = [
        set(range(1000 * (key % 6) + key // 6, 1000 * (key % 6) + key // 6 + 50))
        for key in range(240)
    ]
    rows = [
        (key, 1, 50, hashed(shingles).tobytes(), [7])
        for key, shingles in enumerate(sets)
    ]
    shingles_df = inline_table(
        spark,
        rows,
        "key long, copies long, size long, shingles binary, regions array<long>",
    )
    link_counts_df = (
        join_regions(shingles_df, Fraction(9, 10), 1600, count_links=True)
        .groupBy("key")
        .sum("n_links")
    )
    assert collect_sorted_rows(link_counts_df) == list(
        enumerate(map(len, brute_force_jaccard_neighbors(sets, Fraction(9, 10))))
    )


def test_voronoi_cells_yield_each_similar_pair_once_and_prune_comparisons():
    sets = [set(range(key // 4, key // 4 + 100)) for key in range(600)]
    threshold = Fraction(19, 20)
    leaves = list(
        voronoi.find_similar_pairs(
            list(map(hashed, sets)), np.arange(600), np.arange(600), threshold
        )
    )
    pairs = [
        (a[i], b[j])
        for a, b, is_similar in leaves
        for i, j in zip(*np.nonzero(is_similar))
        if a[i] != b[j]
    ]
    assert sorted(pairs) == [
        (i, j)
        for i, neighbor_ids in enumerate(brute_force_jaccard_neighbors(sets, threshold))
        for j in neighbor_ids
    ]
    assert sum(is_similar.size for _, _, is_similar in leaves) < 600**2 / 4


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400), st.integers(30, 100), st.floats(0, 1), st.integers(0, 10**9)
)
def test_signature_overlap_exceeds_slack_for_sets_at_threshold(
    n_shared, threshold_percent, left_fraction, offset
):
    threshold = Fraction(threshold_percent, 100)
    n_union = int(n_shared / threshold)
    n_left_only = round(left_fraction * (n_union - n_shared))
    left = dict(
        signatures(hashed(range(offset, offset + n_left_only + n_shared)), threshold)
    )
    right = dict(
        signatures(hashed(range(offset + n_left_only, offset + n_union)), threshold)
    )
    assert any(
        len(np.intersect1d(left[slack], right[slack])) > slack
        for slack in left.keys() & right.keys()
    )


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            (None, text),
            (5, text),
            (5, text),
            (3, replace_random_words(text, 1, 1)),
            (3, "other"),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(collect_sorted_rows(deduplicated_df.select("doc_id", "text"))) == {
        (3, replace_random_words(text, 1, 1)),
        (3, "other"),
        (4, None),
    }


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, []), threshold=0)
