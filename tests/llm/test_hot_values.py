"""Tests that hot values are ranked by frequency and capped at the broadcast size limit."""

from __future__ import annotations

import pytest

from starfit.llm.hot_values import MAX_HOT_LIST_BYTES, ROW_BYTES, find_hot_values
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("value_bytes", "n_listed"), [(8, 3), (MAX_HOT_LIST_BYTES // 2 - ROW_BYTES, 2)]
)
def test_returns_most_frequent_values_within_size_limit(spark, value_bytes, n_listed):
    value_expr = "CASE WHEN id < 5000 THEN -1 WHEN id < 7500 THEN -2 WHEN id < 8500 THEN -3 ELSE id END AS value"
    hot_values = find_hot_values(
        spark.range(10_000).selectExpr("id", value_expr),
        "value",
        10_000,
        value_bytes=value_bytes,
    )
    assert (
        collect_sorted_rows(hot_values.select("place", "value"))
        == [(1, -1), (2, -2), (3, -3)][:n_listed]
    )
