"""Partition similar documents into shards of equal byte size, as the leaves of a k-d tree (Bentley, 1975).

Every node is split at the byte-weighted median of its widest metadata dimension. One distributed
sort of the metadata finds the exact medians of all nodes in a level; texts are shuffled only when the
shards are written. No Python runs on the executors.

A group of identical texts is a single point in the tree, so it is never split. Large points are assigned
to a side of the median first. The split among the small points then shifts to fill the remaining capacity
with their nearest neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from starfit.functions.sql_text import array_sql
from starfit.llm.corpus import Corpus, ticket, text_or_empty
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_row_numbers, add_running_totals
from starfit.runtime import materialize, materialize_with_aggregates

TOLERANCE = 0.02


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each ``doc_id, text`` document to a shard, returning ``doc_id, size, text_crc32, shard, slot``.

    Pass either ``n_shards`` or ``target_bytes`` per shard. ``size`` is the text's UTF-8 byte length
    plus one for a separator. ``slot`` is the zero-based position within the shard, ordered by id.

    Identical texts are colocated in one shard, chosen by the metadata of the one with the lowest id.
    Only a group too large for one shard is spread over several. Shard sizes deviate from the mean by at
    most the fraction ``tolerance``, provided enough groups below that size are available to fill the
    gaps left by larger ones. A document is never split, regardless of length.

    Numeric dimensions use their value and other types use a hash, which keeps equal values adjacent.
    Widths are normalized by the whole table's range, and ties go to the first dimension. Null and
    non-finite values sort first, and a digest of the text breaks ties. A null text is treated as empty,
    duplicate rows count as one document (see :class:`Corpus`), and other columns are ignored. Some
    shards are empty if there are too few documents.
    """
    corpus = Corpus.of(docs)
    assignments = corpus.with_ids(
        _assign_shard_slots(corpus, dimensions, n_shards, target_bytes, tolerance),
        doc_id="key",
    )
    return assignments.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[Column | str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    tolerance: float = TOLERANCE,
) -> None:
    """Write each shard from :func:`assign_shards` as Parquet to a new directory ``path/shard=N``.

    Reading a shard's files in name order gives its rows in ``slot`` order; large shards are written by
    several tasks. All columns are written, but existing ``shard`` and ``slot`` columns are replaced.
    """
    corpus = Corpus.of(docs)
    assignments = _assign_shard_slots(
        corpus, dimensions, n_shards, target_bytes, tolerance
    )
    sharded_docs = corpus.joined(assignments.select("key", "shard", "slot"))
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_shard_slots(
    corpus: Corpus,
    dimensions: Sequence[Column | str],
    n_shards: int | None,
    target_bytes: int | None,
    tolerance: float,
) -> DataFrame:
    if (
        (n_shards is None) == (target_bytes is None)
        or (n_shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive n_shards or target_bytes but not both."
        )
    columns = [
        F.col(dimension) if isinstance(dimension, str) else dimension
        for dimension in dimensions
    ]
    data_types = [field.dataType for field in corpus.rows.select(*columns).schema]
    metadata = corpus.select(
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("digest"),
        F.array(*map(_to_coordinate, columns, data_types)).alias("point"),
    )
    metadata, (total_bytes,) = materialize_with_aggregates(
        metadata, ["coalesce(sum(size), 1)"]
    )
    n_shards = n_shards or ceil(total_bytes / target_bytes)
    shard_bytes = total_bytes / n_shards

    keyed_docs = _add_colocation_key(metadata, shard_bytes)
    points = keyed_docs.groupBy("piece").agg(
        F.sum("size").alias("weight"), F.min_by("point", "key").alias("point")
    )
    large_weight = F.when(
        F.col("weight") > tolerance * shard_bytes, F.col("weight")
    ).otherwise(0)
    leaves = _build_partition_tree(
        points.withColumn("bulk", large_weight), len(columns), n_shards, total_bytes
    )
    assignments = keyed_docs.join(leaves, "piece").select(
        "key", "size", "text_crc32", "shard"
    )
    numbered = add_row_numbers(assignments, ["shard", "key"], "number")
    shard_offsets = Lookup.build(
        numbered.groupBy("shard").agg(F.min("number").alias("first")), "shard"
    )
    return shard_offsets.attach(numbered, "inner").withColumn(
        "slot", F.col("number") - F.col("first")
    )


def _to_coordinate(value: Column, kind: DataType) -> Column:
    if isinstance(kind, NumericType):
        return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    return F.when(value.isNotNull(), ticket(value))


def _add_colocation_key(metadata: DataFrame, shard_bytes: float) -> DataFrame:
    """Add ``piece``, a key shared by documents that must be in the same shard.

    In a group larger than a shard, each document gets its own key. They share coordinates, so they stay adjacent.
    """
    groups = metadata.groupBy("digest").agg(
        F.sum("size").alias("load"), F.min_by("point", "key").alias("shared")
    )
    oversized = Lookup.build(groups.where(F.col("load") > shard_bytes), "digest")
    colocation_key = F.expr("struct(digest, IF(load IS NULL, 0, key) AS member)")
    return oversized.attach(metadata).withColumns(
        {"piece": colocation_key, "point": F.coalesce("shared", "point")}
    )


def _build_partition_tree(
    points: DataFrame, n_dimensions: int, n_shards: int, total_bytes: int
) -> DataFrame:
    """Build the k-d tree and return ``piece, shard``. Each node covers the half-open shard range ``[low, high)``."""
    nodes = points.selectExpr("*", "0 AS low", f"{int(n_shards)} AS high")
    widths = [
        f"coalesce(max(point[{axis}]) / 2 - min(point[{axis}]) / 2, 0)"
        for axis in range(n_dimensions)
    ]
    nodes, root_widths = materialize_with_aggregates(nodes, widths)
    relative_widths = array_sql(
        f"{width} / {root_width or 1.0!r}D"
        for width, root_width in zip(widths, root_widths)
    )
    widest_axis = F.expr(
        f"CAST(array_position({relative_widths}, array_max({relative_widths})) - 1 AS INT) AS axis"
    )

    for _ in range((n_shards - 1).bit_length()):
        split_axes = Lookup.build(nodes.groupBy("low").agg(widest_axis), "low")
        projected = split_axes.attach(nodes, "inner").withColumn(
            "along", F.expr("point[axis]")
        )
        with_totals = add_running_totals(
            projected, ["low", "along", "piece"], {"end": "weight", "bulk_end": "bulk"}
        )
        nodes = _bisect_nodes(materialize(with_totals), n_shards, total_bytes)
    return nodes.selectExpr("piece", "low AS shard")


def _bisect_nodes(points: DataFrame, n_shards: int, total_bytes: int) -> DataFrame:
    """Assign each point to a child of its node. ``end`` and ``bulk_end`` are running totals over all nodes.

    Byte offsets are measured from the first shard, so errors do not accumulate from one split to the next.
    """
    points = points.withColumn("middle", F.expr("int((low + high + 1L) DIV 2)"))
    points = points.withColumn(
        "median", F.expr(f"{total_bytes}BD * middle DIV {n_shards}")
    )

    # Large points (``bulk``) fill at most half of either child, or else the same fraction of both, so they still fit in leaves.
    capacity = "greatest(sum(bulk), sum(weight) DIV 2)"
    left_capacity = f"CAST({capacity} AS DECIMAL(20)) * (middle - low) DIV (high - low)"
    before_median = "sum(least(bulk, greatest(median - (end - weight), 0)))"
    left_quota = f"least(greatest({before_median}, sum(bulk) - {capacity} + {left_capacity}), {left_capacity})"
    splits = points.groupBy("low", "middle", "high").agg(
        F.expr(f"min(bulk_end - bulk) + {left_quota} AS bulk_cut")
    )
    points = Lookup.build(splits.select("low", "bulk_cut"), "low").attach(
        points, "inner"
    )

    large_is_left = "2 * bulk_end - bulk < 2 * bulk_cut"
    large_totals = points.groupBy("low").agg(
        F.expr(f"min(bulk_end - bulk) + sum(IF({large_is_left}, bulk, 0)) AS placed")
    )
    small_is_left = "2 * (end - bulk_end + placed) - weight < 2 * median"
    is_left = f"middle = high OR IF(bulk > 0, {large_is_left}, {small_is_left})"
    child_bounds = (
        f"IF({is_left}, low, middle) AS low",
        f"IF({is_left}, middle, high) AS high",
    )
    return (
        Lookup.build(large_totals, "low")
        .attach(points, "inner")
        .selectExpr("piece", "weight", "bulk", "point", *child_bounds)
    )
