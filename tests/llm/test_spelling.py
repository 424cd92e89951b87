"""Tests that the sorted-list scan groups spelling variants the same way as an all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starfit.llm.edit_scan import SortedList
from starfit.llm.spelling import find_spelling_variants, extract_word_occurrences
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def are_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_corrections(
    counts: dict[str, int], min_ratio: int
) -> list[tuple]:
    neighbors = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if are_one_edit_apart(word, other)
        )
        for word in counts
    }
    corrections = {
        word: candidates[0][1]
        for word, candidates in neighbors.items()
        if candidates and -candidates[0][0] >= min_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w in sorted(counts)
    ]


def words_from_counts(spark, counts: dict[str, int]):
    return documents(
        spark, [(word,) for word, n in counts.items() for _ in range(n)], "word string"
    )


@pytest.mark.parametrize("bucket_words", [2, 10_000])
def test_dense_vocabulary_matches_reference_for_any_bucket_size(
    spark, as_if_large, bucket_words
):
    rng = random.Random(0)
    words = ["".join(rng.choices("aaé😀", k=rng.randint(1, 7))) for _ in range(900)]
    counts = {
        word: rng.choice([1, 1, 2, 4, 8, 16])
        for word in [*words, *(f"commonstem{w}" for w in words[:200])]
    }
    variants_df = find_spelling_variants(
        words_from_counts(spark, counts), 1, 1, min_ratio=2, bucket_words=bucket_words
    )
    assert collect_sorted_rows(variants_df) == reference_spelling_corrections(counts, 2)


def test_handles_correction_chains_ties_and_min_ratio_boundary(spark):
    counts = {"chain" + "s" * (2 + step): 2 * 3**step for step in range(6)}
    counts |= {"bracket": 2, "brackez": 6, "brackeÿ": 6, "cricket": 2, "crickets": 5}
    excluded_counts = {"bricket": 1, "racket": 99, None: 5}
    assert collect_sorted_rows(
        find_spelling_variants(
            words_from_counts(spark, counts | excluded_counts), min_ratio=3
        )
    ) == reference_spelling_corrections(counts, 3)


def test_handles_very_long_words(spark):
    long_word = generate_text(1, 100).replace(" ", "")
    counts = {
        long_word: 20,
        long_word[1:]: 2,
        long_word + "x": 2,
        f"{long_word[:200]}x{long_word[201:]}": 2,
        "z" * 200_000: 2,
    }
    assert collect_sorted_rows(
        find_spelling_variants(words_from_counts(spark, counts))
    ) == reference_spelling_corrections(counts, 10)


def test_extracts_words_from_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:6]),
        (None, "ÉTÉ-Grüße9a×b"),
        (None, "ÉTÉ-Grüße9a×b"),
        (9, "Long\n" * 200_000),
    ]
    word_counts_df = (
        extract_word_occurrences(documents(spark, rows)).groupBy("word").count()
    )
    assert collect_sorted_rows(word_counts_df) == [
        ("a", 1),
        ("a×b", 2),
        ("grüße", 2),
        ("long", 200_000),
        ("nul", 1),
        ("ÉtÉ", 2),
    ]


def test_handles_empty_input(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(documents(spark, []))).collect()
        == []
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        find_spelling_variants(words_from_counts(spark, {}), min_ratio=1)


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 5).flatmap(
        lambda n: st.sets(st.text("\x00aü", min_size=n, max_size=n + 1), min_size=1)
    )
)
def test_scan_finds_each_one_edit_neighbor_exactly_once(strings):
    strings = sorted(strings)
    queries = [
        i for i, string in enumerate(strings) if len(string) == min(map(len, strings))
    ]
    batches = SortedList(np.zeros(len(strings)), pa.array(strings)).near(
        np.array(queries)
    )
    neighbor_pairs = [
        (i, j)
        for i in queries
        for j, other in enumerate(strings)
        if are_one_edit_apart(strings[i], other)
    ]
    expected = [(i, j, strings[j].startswith(strings[i])) for i, j in neighbor_pairs]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


def test_row_reuse_and_range_pruning_skip_most_edit_distance_rows():
    words = list(map("".join, itertools.product("abcdefgh", repeat=4)))
    sorted_list = SortedList(np.zeros(len(words)), pa.array(words))
    assert (
        sum(len(matches) for matches, _, _ in sorted_list.near(np.arange(len(words))))
        == len(words) * 4 * 7
    )
    assert sorted_list.n_rows_computed < 4 * len(words) ** 2 / 20
