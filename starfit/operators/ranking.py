"""Top-k, consecutive row numbers and running totals without moving a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfit.functions.sql_text import array_sql
from starfit.runtime import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
POSITION_BITS = 33


def top_k_rows(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with their rank in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``rank_col``.

    Spark also applies the ``row_number`` limit before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles only ``k`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        f"{rank_col} <= {int(k)}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and sorted in parallel. Only the partition sizes are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )
    index = F.expr(f"_id % {2**POSITION_BITS} + {int(start)}")
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.count("*")) + index
    ).drop("_range", "_id")


def add_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer ``value_col``, sorted by ``order_by`` and including the current row."""
    return add_running_totals(df, order_by, {output_col: value_col})


def add_running_totals(
    df: DataFrame, order_by: SortOrder, columns: Mapping[str, str]
) -> DataFrame:
    """Like :func:`add_running_total`, for several columns in one sort. ``columns`` maps output to input columns."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: _partition_offset(partitioned, F.sum(c)) + F.sum(c).over(window)
        for name, c in columns.items()
    }
    return partitioned.withColumns(totals).drop("_range")


def _partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Return a column with the sum of ``agg_expr`` over all preceding range partitions."""
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"get({array_sql(f'{offset}L' for offset in offsets)}, _range)")
