"""Exact Jaccard similarity join using recursive Voronoi partitioning (Silva and Reed, 2012).

A region's ``home`` members are compared with all of its members. A region too large for one task is
split by sampling pivots: each home member is assigned to its nearest pivot's cell, and every member is
replicated to the cells whose triangle-inequality window contains it. Cells are partitioned recursively,
across the cluster while they are large and within a task once they fit (see :mod:`voronoi`).

Pivots cannot separate members that are all roughly equidistant. Such a dense region is instead joined
on its members' :mod:`differences` from the pivots' consensus set. Tasks emit links as a spanning
forest, plus link counts if requested, and never as a full list of pairs.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starfit.llm import voronoi
from starfit.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    release_memory,
    unpack_bytes,
)
from starfit.llm.differences import (
    LINK_SCHEMA,
    connect_crowds,
    count_in_crowds,
    diff_from_centre,
)
from starfit.operators.joins import Lookup
from starfit.operators.ranking import top_k_per_group
from starfit.runtime import materialize_columns, union_all

SHINGLES_PER_TASK = 2**20

# Approximate maximum number of sets per task, regardless of how small they are.
SETS_PER_TASK = 2**10

MEMBER_COLUMNS = ["key", "copies", "earlier", "weight", "shingles"]
PIVOT_ASSIGNMENT_SCHEMA = (
    "nearest long, cells array<long>, excess long, differences array<long>"
)


def join_regions(
    sets: DataFrame,
    threshold: Fraction,
    task_shingles: int = SHINGLES_PER_TASK,
    count_links: bool = False,
) -> DataFrame:
    """Similarity-join rows of ``key, copies, size, shingles, regions`` that share a region; ``regions`` must be sorted.

    Returns rows of ``key, root, n_links``. The ``key, root`` edges have the same connected components as
    the full similarity graph. With ``count_links``, a key's ``n_links`` sum to the total ``copies`` of its
    neighbours, because each pair is counted only in the first region it shares.
    """
    members = sets.selectExpr(
        "*", "posexplode(regions) AS (n_earlier, region)"
    ).selectExpr(
        "key",
        "copies",
        "slice(regions, 1, n_earlier) AS earlier",
        f"least(greatest(size, {task_shingles // SETS_PER_TASK}), {task_shingles}) AS weight",
        "shingles",
        "region",
        "true AS home",
    )
    small_dfs, dense_dfs = [], []
    for depth in count():
        large_regions = Lookup.build(
            _compute_region_loads(members, "region").where(f"load > {task_shingles}"),
            "region",
        )
        small_dfs.append(large_regions.attach(members, "left_anti"))
        if large_regions.n_rows == 0:
            break
        members, dense_members = _split_regions(
            _assign_to_pivots(
                large_regions.attach(members, "inner"), depth, threshold, task_shingles
            ),
            large_regions,
        )
        dense_dfs.append(
            dense_members.select(
                "region", "key", "copies", "earlier", "home", "excess", "differences"
            )
        )
    links = (
        union_all(small_dfs)
        .groupBy("region")
        .applyInArrow(lambda region: _join_region(region, threshold), LINK_SCHEMA)
    )
    join_dense_regions = count_in_crowds if count_links else connect_crowds
    return (
        union_all(
            [links, join_dense_regions(union_all(dense_dfs), threshold, task_shingles)]
        )
        if dense_dfs
        else links
    )


def _compute_region_loads(members: DataFrame, *group_cols: str) -> DataFrame:
    """Return each region's total weight (``load``) and the cost of comparing home members with all members (``work``)."""
    work = F.expr("CAST(sum(weight) AS DOUBLE) * sum(IF(home, weight, 0)) AS work")
    return members.groupBy(*group_cols).agg(F.sum("weight").alias("load"), work)


def _assign_to_pivots(
    members: DataFrame, depth: int, threshold: Fraction, task_shingles: int
) -> DataFrame:
    """Add each member's ``nearest`` pivot, the ``cells`` to replicate it to, and its ``excess`` and ``differences``."""
    members = members.withColumn("n_chunks", F.ceil(F.col("load") / task_shingles))
    sample_order = [F.xxhash64("key", F.lit(depth)), "key"]
    pivots = top_k_per_group(
        members.where("home"), ["region"], sample_order, voronoi.N_PIVOTS
    ).selectExpr(
        "region",
        "place",
        "shingles AS pivot",
        "explode(sequence(0L, n_chunks - 1)) AS chunk",
    )
    chunks = members.selectExpr(
        *MEMBER_COLUMNS, "region", "home", "pmod(xxhash64(key), n_chunks) AS chunk"
    )
    schema = StructType([*chunks.schema, *StructType.fromDDL(PIVOT_ASSIGNMENT_SCHEMA)])

    def assign_chunk(chunk: pa.Table, chunk_pivots: pa.Table) -> pa.Table:
        member_sets = _unpack_shingle_sets(chunk["shingles"])
        pivot_sets = _unpack_shingle_sets(chunk_pivots.sort_by("place")["pivot"])
        shingles, shingle_counts = np.unique(
            np.concatenate(pivot_sets), return_counts=True
        )
        rows = np.arange(len(member_sets))
        sets = [*member_sets, *pivot_sets]
        nearest, in_window = voronoi.cells(
            sets, rows, len(member_sets) + np.arange(len(pivot_sets)), threshold
        )
        cells = pack_lists(
            np.nonzero(in_window)[1], lengths_to_offsets(in_window.sum(axis=1))
        )
        diff_columns = diff_from_centre(
            member_sets, shingles[2 * shingle_counts > len(pivot_sets)], threshold
        )
        return pa.table([*chunk.columns, nearest, cells, *diff_columns], schema.names)

    cogrouped = chunks.groupBy("region", "chunk").cogroup(
        pivots.toDF(*pivots.columns).groupBy("region", "chunk")
    )
    return materialize_columns(
        cogrouped.applyInArrow(assign_chunk, schema.toNullable())
    )


def _split_regions(
    assignments: DataFrame, large_regions: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the new cells and the members of dense regions that the pivots could not split."""
    cell_members = assignments.selectExpr("*", "explode(cells) AS cell").withColumn(
        "home", F.expr("home AND cell = nearest")
    )
    cells = Lookup.build(
        _compute_region_loads(cell_members, "region", "cell")
        .where("work > 0")
        .drop("load"),
        "region",
        "cell",
    )
    remaining_work = cells.rows.groupBy("region").agg(F.sum("work").alias("work_left"))
    splittable = large_regions.attach(remaining_work).where(
        f"work_left <= {voronoi.MAX_REMAINING_WORK_RATIO} * work"
    )
    splittable = Lookup.build(splittable.select("region"), "region")
    members = splittable.attach(cells.attach(cell_members, "left_semi"), "left_semi")
    return members.selectExpr(
        *MEMBER_COLUMNS, "xxhash64(region, cell) AS region", "home"
    ), splittable.attach(assignments, "left_anti")


def _join_region(region: pa.Table, threshold: Fraction) -> pa.Table:
    # Sort by key so that pivots and roots are deterministic regardless of input row order.
    region = region.sort_by("key")
    sets = _unpack_shingle_sets(region["shingles"])
    keys, copies, earlier_regions, is_home = (
        region[name].to_numpy() for name in ("key", "copies", "earlier", "home")
    )
    n_links = np.zeros(len(sets), np.int64)
    edges = [np.zeros((2, 0), np.int64)]
    for left, right, is_linked in voronoi.find_similar_pairs(
        sets, np.flatnonzero(is_home), np.arange(len(sets)), threshold
    ):
        is_linked &= (left[:, None] != right) & (
            voronoi.compute_overlap_sizes(earlier_regions, left, right)[0] == 0
        )
        n_links[left] += is_linked @ copies[right]
        rows, columns = np.nonzero(is_linked)
        edges.append(np.stack([left[rows], right[columns]]))
    roots = keys[voronoi.connected_components(len(sets), *np.hstack(edges))]
    if len(sets) > SETS_PER_TASK // 4:
        release_memory()
    return pa.table({"key": keys, "root": roots, "n_links": n_links}).filter(
        (n_links > 0) | (roots != keys)
    )


def _unpack_shingle_sets(packed: pa.ChunkedArray) -> list[np.ndarray]:
    data, offsets = unpack_bytes(packed.combine_chunks())
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)
