"""Tests that the partitioned suffix array removes the same substrings as a brute-force sliding-window lookup."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm import fragments
from starfit.llm.substring_dedup import (
    SHUFFLE_CLEANUP_CONFIG_KEY,
    remove_duplicate_substrings,
)
from starfit.llm.suffix_buckets import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.plan_audit import recorded_plans
from tests.support import collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        windows, removal_mask = [
            data[i : i + window] for i in range(len(data) - window + 1)
        ], bytearray(len(data))
        for start, content in enumerate(windows):
            if content in seen:
                removal_mask[start : start + window] = b"\1" * window
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def test_handles_edge_case_long_and_borderline_texts(spark):
    long_text = generate_text(1, 60_000)
    window_text = "".join(map(chr, range(65, 115)))
    borderline = [
        window_text[:25],
        window_text[25:],
        window_text * 2,
        window_text[:49],
        f"<{window_text}>",
        window_text[1:] + "!",
    ]
    borderline += ["a" * 49, "a" * 900, "a" * 70]
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS * 2
            + borderline
            + [
                long_text,
                replace_random_words(long_text, 1, 4000),
                "ab" * 70_000,
                "ba" * 40,
            ],
            -5,
        )
    )
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows))
    ) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize("window", [1, 7, 50])
def test_handles_frequent_passages_across_buckets_and_multi_stage_shuffles(
    spark, as_if_large, window
):
    passage = generate_text(0, 30)
    rng = random.Random(0)
    shared_parts = (passage[rng.randrange(30) :] * (i % 3 > 0) for i in range(1, 150))
    rows = [
        (i, generate_text(i, 20) + shared_part + generate_text(i + 999, 20))
        for i, shared_part in enumerate(shared_parts)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), window, bucket_bytes=2000, fan_out=4
    )
    assert collect_sorted_rows(result_df) == reference_substring_dedup(rows, window)


@pytest.mark.parametrize("fan_out, n_waves", [(16, 1), (4, 2), (3, 3)])
def test_wave_count_equals_shuffle_stage_count(spark, fan_out, n_waves):
    # All windows share the same anchor, so only one wave contains data.
    rows = [(1, "a" * 500), (2, "a" * 500)]
    with recorded_plans() as plans:
        result_df = remove_duplicate_substrings(
            documents(spark, rows), bucket_bytes=100, fan_out=fan_out
        )
    assert sum("FlatMapGroupsInArrow" in plan for plan in plans) == n_waves
    assert collect_sorted_rows(result_df) == reference_substring_dedup(rows, 50)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY) == "false"


def test_hot_anchor_windows_are_spread_across_routing_keys():
    keys = np.arange(500)
    texts = pa.array(
        [
            f"{generate_text(i, 9)} a line that all texts share {generate_text(i + 500, 9)}"
            for i in range(500)
        ]
    )

    def count_routing_keys(hot_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        all_fragments = fragments.Fragments.concatenate(
            list(fragments.split_into_fragments(keys, texts, 50, hot_anchors))
        )
        return np.unique(all_fragments.distinct()[0].routes(), return_counts=True)

    routing_keys, counts = count_routing_keys(np.zeros(0, np.int64))
    assert count_routing_keys(routing_keys[counts > 50])[1].max() < 100 < counts.max()


@settings(deadline=None)
@given(st.text("ab\0", max_size=120), st.integers(1, 60))
def test_suffixes_are_sorted_and_share_a_pointer_iff_prefixes_match(text, depth):
    suffixes, pointers = sort_suffixes(np.frombuffer(text.encode(), np.uint8), depth)
    prefix_pointers = [
        (text[i : i + depth], pointers[i]) for i in suffixes if i + depth <= len(text)
    ]
    assert sorted(suffixes) == list(range(len(text)))
    assert prefix_pointers == sorted(prefix_pointers)
    assert (
        len(set(prefix_pointers))
        == len(dict(prefix_pointers))
        == len(set(dict(prefix_pointers).values()))
    )


def test_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(None, "abcdef"), (2, "abcd"), (2, "abcd"), (2, "wxyz"), (3, None)]
    )
    deduplicated_df = remove_duplicate_substrings(docs, 3).select("doc_id", "kept")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, b"ef"),
        (2, b"abcd"),
        (2, b"wxyz"),
        (3, b""),
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
