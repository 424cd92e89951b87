"""Distributed dual-tree search, with the segments of a forward index as the upper document nodes.

Each segment has a *summary*: the maximum impact of each of its terms. A batch of items first traverses a
tree whose leaves are summaries. Each item is then routed only to the *shards* of adjacent segments where an
upper bound reaches its k-th score, and only the segments with such a bound are searched (see :mod:`dual_tree`).
Segments are searched in waves of increasing size, each pruned by the k-th scores from earlier waves.

In column and parameter names, ``pile`` is a shard, ``shelf`` a group of shards, ``load`` a group of
batches, ``floor`` an item's minimum score, and ``parcels`` the payloads routed to shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starfit.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    is_run_start,
    with_memory_release,
)
from starfit.llm.dual_tree import DualTreeSearch, SparseRows
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_row_numbers, top_k_per_group
from starfit.operators.skew import NO_SKEW
from starfit.runtime import inline_table, materialize

POSTINGS_PER_SHARD = 2**21

# Number of shards whose summaries are read by one task.
SHARDS_PER_GROUP = 8

# A segment is shuffled once for each group of this many batches that needs it.
BATCHES_PER_GROUP = 8

# Each wave multiplies the total number of searched segments by this factor.
WAVE_GROWTH = 32

SUMMARY_SCHEMA = "segment long, vocabulary array<string>, maxima array<int>"
ITEM_COLUMNS = {
    "item": pa.int64(),
    "term": pa.string(),
    "weight": pa.int64(),
    "floor": pa.int64(),
}
PAYLOAD_SCHEMA = pa.schema(
    {"pile": pa.int64(), "batch": pa.int64(), "segments": pa.list_(pa.int64())}
    | {name: pa.list_(dtype) for name, dtype in ITEM_COLUMNS.items()}
)
HIT_SCHEMA = pa.schema({"item": pa.int64(), "key": pa.int64(), "score": pa.int64()})

# Maps a segment's ``counts, offsets, lengths`` to the impact of each count.
ImpactFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class ForwardIndex(NamedTuple):
    """Stored segments of ``keys, lengths, offsets, vocabulary, terms, counts``, each identified by its first key."""

    segments: DataFrame
    n_segments: int
    n_postings: int


def search_top_k(
    index: ForwardIndex, impacts: ImpactFn, weights: DataFrame, n_batches: int, k: int
) -> DataFrame:
    """Return ``item, key, score, rank`` for each item's ``k`` highest positive scores.

    A score is the dot product of a document's impacts with the item's ``item, term, weight`` rows.
    """
    segments, n_segments, n_postings = index
    spark = segments.sparkSession
    segments = segments.withColumn("segment", F.col("keys")[0])
    summaries = materialize(
        segments.mapInArrow(partial(_summarize_segments, impacts), SUMMARY_SCHEMA)
    )
    summaries = add_row_numbers(summaries, ["segment"], "place", start=0)

    top_k = inline_table(spark, [], "item long, key long, score long, rank int")
    for stride, wave_filter in _plan_waves(n_segments):
        min_shards = min(
            ceil(n_segments / stride), 2 * spark.sparkContext.defaultParallelism
        )
        n_shards = max(1, min_shards, ceil(n_postings / stride / POSTINGS_PER_SHARD))
        wave = summaries.where(wave_filter).selectExpr(
            "*", f"place * {n_shards} DIV {n_segments or 1} AS pile"
        )
        thresholds = Lookup.measure(
            top_k.where(f"rank = {int(k)}").selectExpr("item", "score AS floor"), "item"
        )
        payloads = materialize(
            _route(
                wave,
                n_shards,
                thresholds.attach(weights).fillna({"floor": 1}),
                n_batches,
            )
        )
        hits = _visit(
            segments,
            payloads,
            n_shards,
            ceil(n_batches / BATCHES_PER_GROUP),
            impacts,
            k,
        )
        top_k = materialize(
            top_k_per_group(
                hits.union(top_k.drop("rank")),
                ["item"],
                [F.desc("score"), "key"],
                k,
                "rank",
            )
        )
    return top_k


def _plan_waves(n_segments: int) -> Iterator[tuple[int, str]]:
    """Yield each wave's stride over the segment positions and the SQL predicate that selects its new segments."""
    stride, not_searched = 1, "true"
    while n_segments > stride * WAVE_GROWTH:
        stride *= WAVE_GROWTH
    while stride:
        yield stride, f"place % {stride} = 0 AND {not_searched}"
        stride, not_searched = stride // WAVE_GROWTH, f"place % {stride} != 0"


def _route(
    summaries: DataFrame, n_piles: int, items: DataFrame, n_batches: int
) -> DataFrame:
    """Build one payload row per batch and shard, with the items routed there and the ``segments`` they need."""
    shard_groups = summaries.selectExpr(
        "*",
        f"pile DIV {SHARDS_PER_GROUP} AS shelf",
        f"explode(sequence(0L, {n_batches - 1})) AS batch",
    )
    n_groups = ceil(n_piles / SHARDS_PER_GROUP)
    batches = items.selectExpr(
        "*",
        f"explode(sequence(0L, {n_groups - 1})) AS shelf",
        f"pmod(xxhash64(item), {n_batches}) AS batch",
    )
    return _apply_cogrouped(
        shard_groups,
        batches,
        {"shelf": n_groups, "batch": n_batches},
        _parcels,
        PAYLOAD_SCHEMA,
    )


def _visit(
    segments: DataFrame,
    parcels: DataFrame,
    n_piles: int,
    n_loads: int,
    impacts: ImpactFn,
    k: int,
) -> DataFrame:
    """Return ``item, key, score`` for each item's top ``k`` hits per routed shard that reach its minimum score."""
    parcels = parcels.selectExpr("*", f"batch DIV {BATCHES_PER_GROUP} AS load")
    requests = parcels.selectExpr(
        "explode(segments) AS segment", "pile", "load"
    ).groupBy("segment", "pile")
    requested_segments = Lookup.build(
        requests.agg(F.collect_set("load").alias("loads")), "segment"
    ).attach(segments, "inner", NO_SKEW)
    shards = requested_segments.selectExpr("* EXCEPT (loads)", "explode(loads) AS load")
    grid = {"pile": n_piles, "load": n_loads}
    return _apply_cogrouped(
        shards, parcels, grid, partial(_search_shard, impacts, k), HIT_SCHEMA
    )


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    grid: dict[str, int],
    func: Callable,
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group present on both sides and concatenate the tables it yields.

    ``grid`` maps each of two zero-based grouping keys to its cardinality. Every group gets its own task:
    hash partitioning would give some tasks several, and AQE would underestimate their cost from their byte size.
    """
    (major_key, n_major), (minor_key, n_minor) = grid.items()

    def apply_to_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        tables = (
            list(func(left_table, right_table))
            if left_table.num_rows and right_table.num_rows
            else []
        )
        return pa.concat_tables(tables) if tables else schema.empty_table()

    with_task_ids = (
        df.selectExpr("*", f"int({major_key} * {n_minor} + {minor_key}) AS task")
        for df in (left, right)
    )
    groups = [
        df.toDF(*df.columns).repartitionById(n_major * n_minor, "task").groupBy("task")
        for df in with_task_ids
    ]
    return (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(apply_to_group, from_arrow_schema(schema))
    )


class _ItemBatch:
    """The search tree for a batch of items, built from ``item, term, weight, floor`` rows sorted by item."""

    def __init__(self, rows: pa.Table, k: int):
        keys = rows["item"].to_numpy()
        encoded_terms = rows["term"].combine_chunks().dictionary_encode()
        starts = np.flatnonzero(is_run_start(keys))
        items = SparseRows(
            np.append(starts, len(keys)),
            encoded_terms.indices.to_numpy(),
            rows["weight"].to_numpy(),
        )
        self.keys = keys[starts]
        self.sizes = np.diff(items.offsets)
        self._terms = encoded_terms.dictionary
        self.trees = DualTreeSearch(
            items, len(encoded_terms.dictionary), rows["floor"].to_numpy()[starts], k
        )

    def in_own_terms(self, rows: SparseRows, vocabulary: pa.Array) -> SparseRows:
        """Remap ``rows`` from ``vocabulary`` to this batch's term ids, dropping terms that no item uses."""
        terms = (
            pc.index_in(vocabulary, self._terms).fill_null(-1).to_numpy()[rows.terms]
        )
        in_batch = terms >= 0
        return SparseRows(
            lengths_to_offsets(in_batch)[rows.offsets],
            terms[in_batch],
            rows.values[in_batch],
        )


def _summarize_segments(
    impacts: ImpactFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in with_memory_release(batches):
        starts = lengths_to_offsets(
            pc.list_value_length(segments["vocabulary"]).to_numpy()
        )
        maxima = np.zeros(starts[-1], np.int32)
        for row in range(segments.num_rows):
            documents = _load_document_vectors(segments, row, impacts)
            np.maximum.at(maxima[starts[row] :], documents.terms, documents.values)
        yield segments.select(["segment", "vocabulary"]).append_column(
            "maxima", pack_lists(maxima, starts)
        )


def _parcels(shelf: pa.Table, items: pa.Table) -> Iterator[pa.Table]:
    items = items.sort_by("item")
    batch = _ItemBatch(items, k=1)
    maxima = pc.list_flatten(shelf["maxima"]).to_numpy()
    leaves = SparseRows(
        lengths_to_offsets(pc.list_value_length(shelf["maxima"]).to_numpy()),
        np.arange(len(maxima)),
        maxima,
    )
    leaves = batch.in_own_terms(leaves, pc.list_flatten(shelf["vocabulary"]))

    shards, row_to_shard = np.unique(shelf["pile"].to_numpy(), return_inverse=True)
    is_routed = np.zeros((len(shards), len(batch.keys)), bool)
    is_needed = np.zeros(shelf.num_rows, bool)
    for item_indices, rows in batch.trees.reaching(leaves, np.arange(shelf.num_rows)):
        is_routed[row_to_shard[rows], item_indices] = is_needed[rows] = True
    for shard_idx in np.unique(row_to_shard[is_needed]):
        routed_items = items.select(list(ITEM_COLUMNS)).filter(
            np.repeat(is_routed[shard_idx], batch.sizes)
        )
        columns = (
            shelf["segment"].filter(is_needed & (row_to_shard == shard_idx)),
            *routed_items.columns,
        )
        list_columns = (
            pack_lists(column.combine_chunks(), np.array([0, len(column)]))
            for column in columns
        )
        yield pa.table(
            [shards[[shard_idx]], items["batch"][:1], *list_columns],
            schema=PAYLOAD_SCHEMA,
        )


def _search_shard(
    impacts: ImpactFn, k: int, pile: pa.Table, parcels: pa.Table
) -> Iterator[pa.Table]:
    for payload_idx in range(parcels.num_rows):
        batch = _ItemBatch(
            pa.table(
                {name: parcels[name][payload_idx].values for name in ITEM_COLUMNS}
            ),
            k,
        )
        for row in pc.index_in(
            parcels["segments"][payload_idx].values, pile["segment"]
        ).to_pylist():
            documents = batch.in_own_terms(
                _load_document_vectors(pile, row, impacts),
                pile["vocabulary"][row].values,
            )
            batch.trees.search(documents, pile["keys"][row].values.to_numpy())
        item_indices, keys, scores = batch.trees.results()
        yield pa.table([batch.keys[item_indices], keys, scores], schema=HIT_SCHEMA)


def _load_document_vectors(
    segments: pa.Table | pa.RecordBatch, row: int, impacts: ImpactFn
) -> SparseRows:
    names = "lengths", "offsets", "terms", "counts"
    lengths, offsets, terms, counts = (
        segments[name][row].values.to_numpy() for name in names
    )
    return SparseRows(offsets, terms, impacts(counts, offsets, lengths))
