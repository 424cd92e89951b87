"""Tests that k-d tree shards are balanced, span narrow ranges, cover every row and are deterministic."""

from __future__ import annotations

import random
import re
import zlib
from itertools import accumulate

import pandas as pd
import pyarrow.parquet as pq
import pytest
from starfit.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, spark_xxhash64
from tests.support import collect_sorted_rows, settings


def assert_contiguous_slots(shards: pd.DataFrame) -> None:
    for _, slots in shards.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def reference_kd_tree_shards(
    rows: list[tuple], n_shards: int, tolerance: float
) -> list[tuple]:
    """Return (doc_id, shard) for each (doc_id, text, *coordinates) row, building the k-d tree one node at a time."""
    total_size, groups, all_units = sum(len(text) + 1 for _, text, *_ in rows), {}, []
    for doc_id, text, *point in sorted(rows):
        groups.setdefault(text, (point, []))[1].append(doc_id)
    for text, (point, ids) in groups.items():
        id_groups = (
            [ids]
            if len(ids) * (len(text) + 1) <= total_size / n_shards
            else [[doc_id] for doc_id in ids]
        )
        all_units += [
            (
                point,
                spark_xxhash64(text.encode()),
                unit_ids,
                len(unit_ids) * (len(text) + 1),
            )
            for unit_ids in id_groups
        ]

    def axis_ranges(units: list[tuple]) -> list[float]:
        return [
            max(values) - min(values) for values in zip(*(point for point, *_ in units))
        ]

    def sum_sizes(units: list[tuple]) -> int:
        return sum(unit[-1] for unit in units)

    def take_to_capacity(units: list[tuple], capacity: int) -> list[tuple]:
        return [
            candidate
            for candidate, end in zip(units, accumulate(unit[-1] for unit in units))
            if end - candidate[-1] / 2 < capacity
        ]

    def split_node(units: list[tuple], low: int, high: int, offset: int) -> list[tuple]:
        if high - low == 1 or not units:
            return [(doc_id, low) for _, _, ids, _ in units for doc_id in ids]
        relative_ranges = [
            node_range / full_range
            for node_range, full_range in zip(
                axis_ranges(units), axis_ranges(all_units)
            )
        ]
        units = sorted(
            units,
            key=lambda unit: (
                unit[0][relative_ranges.index(max(relative_ranges))],
                *unit[1:],
            ),
        )
        middle = (low + high + 1) // 2
        split_point = total_size * middle // n_shards - offset
        large_units = [
            unit for unit in units if unit[-1] > tolerance * total_size / n_shards
        ]
        large_size_before_split = sum(
            min(unit[-1], max(split_point - sum_sizes(units[: units.index(unit)]), 0))
            for unit in large_units
        )
        capacity = max(sum_sizes(large_units), sum_sizes(units) // 2)
        left_capacity = capacity * (middle - low) // (high - low)
        left = take_to_capacity(
            large_units,
            min(
                max(
                    large_size_before_split,
                    sum_sizes(large_units) - (capacity - left_capacity),
                ),
                left_capacity,
            ),
        )
        left += take_to_capacity(
            [unit for unit in units if unit not in large_units],
            split_point - sum_sizes(left),
        )
        right = [unit for unit in units if unit not in left]
        return split_node(left, low, middle, offset) + split_node(
            right, middle, high, offset + sum_sizes(left)
        )

    return sorted(split_node(all_units, 0, n_shards, 0))


@pytest.mark.parametrize(
    ("n_shards", "copies"),
    [
        (7, []),
        (8, [340, 399, 12]),
        (8, [240] * 4),
        (8, [160] * 7),
        (8, [1100, 300, 30]),
    ],
    ids=[
        "no groups",
        "nearly a shard",
        "several halves",
        "many thirds",
        "over a shard",
    ],
)
def test_shards_match_reference_are_balanced_and_split_only_oversized_groups(
    spark, n_shards, copies
):
    rng = random.Random(0)
    texts = [
        f"group {group_id:13}" for group_id, n in enumerate(copies) for _ in range(n)
    ]
    rows = [(i, text, 50 + rng.randrange(2), 50) for i, text in enumerate(texts)]
    rows += [
        (i, f"{i:{9 + i % 21}}", rng.randrange(101), rng.randrange(97))
        for i in range(len(texts), 3200)
    ]
    docs = documents(spark, rows, "doc_id long, text string, x int, y int")
    shards = assign_shards(docs, ["x", "y"], n_shards).toPandas()
    assert sorted(zip(shards.doc_id, shards.shard)) == reference_kd_tree_shards(
        rows, n_shards, 0.02
    )
    sizes = shards.groupby("shard")["size"].sum()
    groups = shards.groupby("text_crc32")
    assert len(sizes) == n_shards and (sizes / sizes.mean() - 1).abs().max() <= 0.02
    assert (groups.shard.nunique() > 1).equals(groups["size"].sum() > sizes.mean())


def test_splits_grid_into_squares_along_widest_normalized_axis(spark):
    rows = [(8 * x + y, f"{x}{y}!", x, 1000.0 * y) for x in range(8) for y in range(8)]
    docs = documents(spark, rows, "doc_id long, text string, x int, y double")
    shards = assign_shards(docs, ["x", "y"], target_bytes=64).select("doc_id", "shard")
    assert collect_sorted_rows(shards) == [
        (8 * x + y, 2 * (x // 4) + y // 4) for x in range(8) for y in range(8)
    ]


def test_splits_skewed_group_independently_of_partitioning(spark, as_if_large):
    rows = [
        (
            i,
            "a hot group of copies" * 3 if i % 2 else generate_text(i, 10),
            "hot" if i % 3 else None,
        )
        for i in range(600)
    ]
    docs = documents(spark, rows, "doc_id long, text string, source string")
    shards = assign_shards(docs, ["source"], n_shards=3)
    sizes = shards.toPandas().groupby("shard")["size"].sum()
    assert len(sizes) == 3 and sizes.max() < 1.03 * sizes.min()
    assert collect_sorted_rows(shards) == collect_sorted_rows(
        assign_shards(docs.repartition(7), ["source"], n_shards=3)
    )


def test_writes_edge_case_rows_exactly_once(spark, tmp_path):
    lengths = [None, float("nan"), float("inf"), -1.7e308, 1.7e308]
    rows = [
        (i or None, text, lengths[i % 5])
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)])
    ]
    docs = documents(spark, rows + rows[:3], "doc_id long, text string, length double")
    write_shards(docs, f"{tmp_path}/shards", ["length"], n_shards=2)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(written_df.select("doc_id", "text", "key")) == [
        (i, text, "own key") for i, text, _ in rows
    ]
    assert_contiguous_slots(written_df.toPandas())


def test_preserves_slot_order_when_multiple_tasks_write_a_shard(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            documents(spark, [(i, generate_text(i, 5)) for i in range(400)]),
            f"{tmp_path}/shards",
            ["doc_id"],
            1,
        )
    files = sorted((tmp_path / "shards" / "shard=0").glob("part-*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(400))


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), ["doc_id"], n_shards=2).collect() == []


def test_n_shards_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="not both"):
        assign_shards(documents(spark, []), ["doc_id"], n_shards=2, target_bytes=2)
