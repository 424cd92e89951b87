"""Tests that block-based exact deduplication groups two texts if and only if they are equal."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from starfit.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def reference_exact_dedup(texts: list[str | None]) -> list[tuple]:
    normalized = [text or "" for text in texts]
    last_id_by_text = {text: doc_id for doc_id, text in enumerate(normalized)}
    return [
        (
            i,
            last_id_by_text[t],
            normalized.count(t),
            i == last_id_by_text[t],
            sha256(t.encode()).hexdigest(),
        )
        for i, t in enumerate(normalized)
    ]


def test_matches_reference_on_edge_cases_shared_blocks_and_skew(spark, as_if_large):
    shared_block_texts = [
        "aaaa" * n + suffix for n in range(6) for suffix in ("", "a", "b", "\x00")
    ]
    shared_block_texts += [
        "aaaabbbb",
        "bbbbaaaa",
        "\xe9",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    texts = (
        [text and text[:14] for text in EDGE_CASE_TEXTS] * 2
        + shared_block_texts
        + ["a hot group of copies"] * 60
    )
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, enumerate(texts)), block_bytes=4)
    ) == reference_exact_dedup(texts)


def test_distinguishes_long_texts_that_differ_by_one_byte(spark):
    long_text = generate_text(1, 400_000)
    texts = [
        long_text + "x",
        long_text + "y",
        "z" + long_text[1:] + "x",
        long_text + "x",
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, enumerate(texts)), block_bytes=2**18)
    ) == reference_exact_dedup(texts)


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (None, "a"),
            (None, "c"),
            (0, "b"),
            (2, None),
            (2, ""),
        ],
    )
    assert collect_sorted_rows(find_exact_duplicates(docs).drop("text_sha256")) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (0, 1, 2, False),
        (1, 1, 2, True),
        (1, 1, 2, True),
        (2, 2, 2, False),
        (2, 2, 2, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated.where("text > ''").select("doc_id", "text")
    ) == [(None, "c"), (1, "a"), (1, "b")]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        find_exact_duplicates(documents(spark, []), block_bytes=0)
