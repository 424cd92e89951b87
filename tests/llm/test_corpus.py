"""Tests that null and duplicate ids get order-preserving surrogate keys without shuffling other documents."""

from __future__ import annotations

import pytest

from starfit.llm.corpus import Corpus
from starfit.runtime import materialize_columns
from tests.llm.corpora import documents
from tests.support import physical_plan, collect_sorted_rows


@pytest.mark.parametrize("highest", [9, 2**63 - 1], ids=["narrow ids", "wide ids"])
@pytest.mark.parametrize("nulls_first", [False, True])
def test_keys_are_unique_and_preserve_id_order(
    spark, as_if_large, highest, nulls_first
):
    rows = [
        (-highest, "a"),
        (2, "b"),
        (2, None),
        (2, ""),
        (3, "c"),
        (highest, "d"),
        (highest, "e"),
    ]
    rows = (
        [(None, "f"), (None, "g")] + rows
        if nulls_first
        else rows + [(None, "f"), (None, "g")]
    )
    corpus = Corpus.of(documents(spark, rows + rows[1::2]), nulls_first=nulls_first)
    actual = collect_sorted_rows(corpus.with_ids(corpus.select("text"), doc_id="key"))
    assert len({key for key, _, _ in actual}) == len(rows)
    assert [doc_id for _, _, doc_id in actual] == [doc_id for doc_id, _ in rows]
    assert {(doc_id, text) for _, text, doc_id in actual} == set(rows)


def test_duplicate_id_does_not_shuffle_other_documents(spark):
    docs = materialize_columns(
        documents(spark, [*((i, f"text {i}") for i in range(1000)), (7, "another")])
    )
    texts = Corpus.of(docs).texts
    assert "hashpartitioning" not in physical_plan(
        texts
    ) and "Window" not in physical_plan(texts)
    assert physical_plan(texts).count("BroadcastExchange") == 1
    assert texts.count() == 1001
