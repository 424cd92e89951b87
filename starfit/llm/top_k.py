"""Exact top-k search by inner product, with block-max pruning on the cluster and within each task.

Vectors are partitioned into segments of consecutive ids. Each segment has a small summary of its maxima,
which gives an upper bound on a query's scores in that segment. A query first searches the segment with its
highest bound. It is then routed only to the segments whose bound reaches its k-th score, and that score is
used as the initial threshold for pruning their blocks (see :mod:`block_max`). The more similar the vectors
of neighbouring ids are, the less data is shuffled and scored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.llm.arrays import lengths_to_offsets, pack_lists
from starfit.llm.block_max import (
    BlockMaxIndex,
    compute_block_upper_bounds,
    compute_block_maxima,
    select_exact_dtype,
)
from starfit.llm.corpus import Corpus
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_row_numbers, top_k_per_group
from starfit.operators.skew import NO_SKEW
from starfit.runtime import (
    materialize,
    materialize_with_aggregates,
    get_shuffle_partitions,
)

SEGMENT_CELLS = 2**20
BATCH_CELLS = 2**18
BLOCK_ROWS = 128

# The number of row ranges in a segment's summary, and the number of segment summaries that a task reads.
RANGES_PER_SEGMENT = 16
SEGMENTS_PER_GROUP = 64

# A segment is shuffled once per group of this many query batches, if any of them searches it.
BATCHES_PER_LOAD = 16

# Exclusive magnitude limit of each integer type. Vector components are shuffled in the narrowest type that fits.
INTEGER_TYPE_BOUNDS = {
    "tinyint": 2**7,
    "smallint": 2**15,
    "int": 2**31,
    "bigint": 2**63,
}

MATCH_SCHEMA = "query long, key long, score long"


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    block_rows: int = BLOCK_ROWS,
    segment_cells: int = SEGMENT_CELLS,
    batch_cells: int = BATCH_CELLS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` matches of each query row, excluding itself.

    The input has columns ``vec_id, vector``. Vectors are arrays of integers, and a score is their exact
    inner product; a top score that overflows 64 bits raises an error. Ties are broken by the smaller id.
    Vectors that are null or contain a null are skipped, and shorter or empty ones are padded with zeros.
    Duplicate rows count as one vector and a null id sorts last (see :class:`Corpus`). Other columns are
    ignored, and empty input gives empty output. The last three parameters do not affect the result.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and block_rows must be positive.")
    corpus = Corpus.of(vectors, "vec_id", "vector")
    rows = corpus.select(
        F.col("vector").cast("array<long>"), is_query.alias("is_query")
    )
    size_exprs = (
        "greatest(max(size(vector)), 1)",
        "greatest(max(array_max(vector)), -min(array_min(vector)), 0)",
    )
    rows, (n_rows, n_queries, width, max_abs) = materialize_with_aggregates(
        rows.where(F.forall("vector", F.isnotnull)),
        ["count(1)", "count_if(is_query)", *size_exprs],
    )
    array_type = f"array<{next(name for name, limit in INTEGER_TYPE_BOUNDS.items() if max_abs < limit)}>"
    rows = rows.withColumn(
        "vector",
        F.expr(f"concat(vector, array_repeat(0L, {width} - size(vector)))").cast(
            array_type
        ),
    )
    n_segments = ceil(n_rows * width / segment_cells) or 1
    n_batches = ceil(n_queries * width / batch_cells) or 1

    def assign_ranges(
        df: DataFrame, row_count: int, n_ranges: int, output_col: str
    ) -> DataFrame:
        numbered = add_row_numbers(
            df.select("key", "vector"), ["key"], "place", start=0
        )
        return numbered.selectExpr(
            "key",
            "vector",
            f"place DIV {ceil(row_count / n_ranges) or 1} AS {output_col}",
        )

    search = _TopKSearch(k, width, array_type, block_rows, n_segments, n_batches)
    matches = search.run(
        assign_ranges(rows, n_rows, n_segments, "segment"),
        assign_ranges(rows.where("is_query"), n_queries, n_batches, "batch"),
    )
    return corpus.with_ids(matches, query_id="query", vec_id="key").select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _TopKSearch:
    """The parameters and stages of a search. A *request* is one row with a batch's queries for one segment."""

    k: int
    width: int
    cells: str
    block_rows: int
    n_segments: int
    n_batches: int

    def run(self, rows: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query, key, score, rank`` for rows ``key, vector, segment`` and queries ``key, vector, batch``."""
        schema = (
            f"segment long, keys array<long>, cells {self.cells}, maxima {self.cells}"
        )
        segments = materialize(
            rows.groupBy("segment").applyInArrow(
                lambda group: self._pack(group), schema
            )
        )
        summaries = materialize(
            segments.selectExpr("segment", "keys[0] AS first_key", "maxima")
        )

        candidates = self._route(
            queries,
            summaries,
            self._best_segments,
            "key long, segment long, bound double",
        )
        seed_segments = candidates.groupBy("key").agg(
            F.expr("min_by(segment, struct(-bound, segment)) AS visited")
        )
        queries = materialize(queries.join(seed_segments.hint("merge"), "key"))
        seeds = queries.groupBy("visited", "batch").agg(
            F.collect_list(F.struct("key", "vector")).alias("own")
        )
        seeds = seeds.selectExpr(
            "visited AS segment",
            "batch",
            "own.key AS keys",
            "flatten(own.vector) AS cells",
        )
        seed_matches = materialize(self._best(self._visit(segments, seeds)))

        thresholds = seed_matches.where(F.col("rank") == self.k).selectExpr(
            "query AS key", "score AS floor", "key AS last_key"
        )
        schema = f"segment long, batch long, keys array<long>, cells {self.cells}, floors array<long>"
        requests = self._route(
            queries.join(thresholds.hint("merge"), "key", "left"),
            summaries,
            self._parcels,
            schema,
        )
        return self._best(
            self._visit(segments, requests).union(seed_matches.drop("rank"))
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        return top_k_per_group(
            matches, ["query"], [F.desc("score"), "key"], self.k, "rank"
        )

    def _route(
        self, queries: DataFrame, summaries: DataFrame, selector: Callable, schema: str
    ) -> DataFrame:
        """Apply ``selector`` to every pair of query batch and summary group, along with their score upper bounds."""
        summary_groups = summaries.selectExpr(
            "*",
            f"explode(sequence(0L, {self.n_batches - 1})) AS batch",
            f"segment DIV {SEGMENTS_PER_GROUP} AS shelf",
        )
        last_group = (self.n_segments - 1) // SEGMENTS_PER_GROUP
        batches = queries.selectExpr(
            "*", f"explode(sequence(0L, {last_group})) AS shelf"
        )

        def route_batch(batch: pa.Table, summary_group: pa.Table) -> pa.Table:
            summary_group = summary_group.sort_by("segment")
            vectors = self._matrix(batch["vector"])
            maxima = self._matrix(summary_group["maxima"], 2)
            dtype = select_exact_dtype(maxima.reshape(-1, self.width), vectors)
            offsets = lengths_to_offsets(
                pc.list_value_length(summary_group["maxima"]).to_numpy()
            )[:-1] // (2 * self.width)
            bounds = compute_block_upper_bounds(
                vectors.astype(dtype), maxima.astype(dtype)
            )
            return selector(
                batch, summary_group, np.maximum.reduceat(bounds, offsets, axis=1)
            )

        return _apply_cogrouped(
            batches, summary_groups, ["batch", "shelf"], route_batch, schema
        )

    def _visit(self, segments: DataFrame, requests: DataFrame) -> DataFrame:
        """Return ``query, key, score`` for the matches of each request. Segments with no requests are not shuffled."""
        requests = materialize(
            requests.selectExpr("*", f"batch DIV {BATCHES_PER_LOAD} AS load")
        )
        batch_groups = Lookup.build(
            requests.groupBy("segment").agg(F.collect_set("load").alias("loads")),
            "segment",
        )
        requested_segments = batch_groups.attach(segments, "inner", NO_SKEW)
        requested_segments = requested_segments.selectExpr(
            "segment", "keys", "cells", "explode(loads) AS load"
        )
        return _apply_cogrouped(
            requested_segments,
            requests,
            ["segment", "load"],
            self._search_segment,
            MATCH_SCHEMA,
        )

    def _pack(self, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        vectors = self._matrix(rows["vector"])
        maxima = compute_block_maxima(vectors, ceil(len(vectors) / RANGES_PER_SEGMENT))
        flat_arrays = {
            "keys": rows["key"].to_numpy(),
            "cells": vectors.ravel(),
            "maxima": maxima.ravel(),
        }
        list_columns = {
            name: pack_lists(values, np.array([0, len(values)]))
            for name, values in flat_arrays.items()
        }
        return pa.table({"segment": rows["segment"][:1], **list_columns})

    def _best_segments(
        self, batch: pa.Table, summary_group: pa.Table, bounds: np.ndarray
    ) -> pa.Table:
        best_segments = summary_group["segment"].take(bounds.argmax(axis=1))
        return pa.table(
            {
                "key": batch["key"],
                "segment": best_segments,
                "bound": bounds.max(axis=1).astype(float),
            }
        )

    def _parcels(
        self, batch: pa.Table, summary_group: pa.Table, bounds: np.ndarray
    ) -> pa.Table:
        """Build the requests. A segment whose bound ties with the k-th score is searched only if it has smaller keys."""
        thresholds, last_keys = (
            batch[name].fill_null(0).to_numpy()[:, None]
            for name in ("floor", "last_key")
        )
        needs_search = (bounds > thresholds) | (
            (bounds == thresholds) & (summary_group["first_key"].to_numpy() < last_keys)
        )
        needs_search |= batch["floor"].is_null().to_numpy()[:, None]
        needs_search &= (
            summary_group["segment"].to_numpy() != batch["visited"].to_numpy()[:, None]
        )
        routed = batch.select(["key", "vector", "floor"]).take(
            np.nonzero(needs_search.T)[1]
        )
        sizes = needs_search.sum(axis=0)
        columns = {
            "segment": summary_group["segment"],
            "batch": summary_group["batch"],
            "keys": pack_lists(routed["key"].to_numpy(), lengths_to_offsets(sizes)),
            "cells": pack_lists(
                self._matrix(routed["vector"]).ravel(),
                lengths_to_offsets(sizes * self.width),
            ),
            "floors": pack_lists(
                routed["floor"].combine_chunks(), lengths_to_offsets(sizes)
            ),
        }
        return pa.table(columns).filter(sizes > 0)

    def _search_segment(self, segment: pa.Table, requests: pa.Table) -> pa.Table:
        keys, query_keys = (
            pc.list_flatten(table["keys"]).to_numpy() for table in (segment, requests)
        )
        vectors = self._matrix(segment["cells"])
        queries = self._matrix(requests["cells"])
        thresholds = (
            pc.list_flatten(requests["floors"])
            if "floors" in requests.column_names
            else None
        )
        index = BlockMaxIndex(
            vectors.astype(select_exact_dtype(vectors, queries)), self.block_rows
        )
        # Fetch k + 1 results, since a query may match itself.
        query_indices, row_indices, scores = index.search(
            queries, self.k + 1, thresholds
        )
        is_not_self = keys[row_indices] != query_keys[query_indices]
        columns = (
            query_keys[query_indices[is_not_self]],
            keys[row_indices[is_not_self]],
            scores[is_not_self].astype(np.int64),
        )
        return pa.table(list(columns), ["query", "key", "score"])

    def _matrix(self, lists: pa.ChunkedArray, vectors_per_row: int = 1) -> np.ndarray:
        return (
            pc.list_flatten(lists).to_numpy().reshape(-1, vectors_per_row * self.width)
        )


def _apply_cogrouped(
    left: DataFrame, right: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to the groups present on both sides, in partitions that adaptive execution will not coalesce."""

    def apply_if_matched(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            func(left_group, right_group)
            if left_group.num_rows and right_group.num_rows
            else pa.table({})
        )

    n_partitions = get_shuffle_partitions(left.sparkSession)
    groups = [
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (left, right)
    ]
    return groups[0].cogroup(groups[1]).applyInArrow(apply_if_matched, schema)
