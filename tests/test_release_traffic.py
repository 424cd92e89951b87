"""Tests that merging a large change set and comparing two releases shuffle few rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starfit.runtime import BROADCAST_BYTES
from starfit.sources.store import Store
from starfit.sources.upserts import UpsertTable
from tests.support import settings


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_most_rows_skip_merge_when_changes_exceed_broadcast_threshold(
    spark, monkeypatch, key_type
):
    table = UpsertTable(Store(spark), "numbers", ["id"], ["version"], sticky=["is_old"])
    table.upsert(
        spark.range(-1, 5000).selectExpr(
            "nullif(id, -1) AS id", "1 AS version", "true AS is_old"
        )
    )
    key_col = F.expr("nullif(id, 5100)").cast(key_type).alias("id")
    table.upsert(
        spark.range(4600, 5101).select(
            key_col, F.lit(2).alias("version"), F.lit(False).alias("is_old")
        )
    )
    row_counts = []
    original_merge = UpsertTable._merged

    def merge_spy(self, *dfs):
        row_counts.extend(df.count() for df in dfs)
        return original_merge(self, *dfs)

    monkeypatch.setattr(UpsertTable, "_merged", merge_spy)
    with settings(spark, {BROADCAST_BYTES: "2400"}):
        rows = table.read().collect()
    expected = {(None, 2, True), *((i, 1 + (i >= 4600), i < 5000) for i in range(5100))}
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert sum(row_counts) < 1200
