"""Running aggregates over strictly earlier rows that tolerate skewed keys and timestamps.

A plain window would sort all rows of a hot key in one task, or the whole table if there is no partition key.
Instead, time is range-partitioned into slices of roughly equal row count. A hot key's window covers one slice,
and the aggregates of its earlier slices are joined from a small lookup table. Each boundary timestamp gets its
own slice. Rows with the same timestamp do not contribute to each other's aggregates, so that slice is salted
across many tasks, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfit.functions.sql_text import array_sql, quoted
from starfit.operators.joins import Lookup
from starfit.operators.skew import (
    SkewProfile,
    null_safe_isin,
    num_salt_buckets,
    salt_bucket,
)
from starfit.runtime import materialize

# Approximate number of rows sampled per slice boundary.
SAMPLES_PER_BOUNDARY = 50

SLICE, PIECE = "_slice", "_piece"

# For each aggregate: the function that merges partial results across slices, and the one that merges two values.
AGGREGATE_COMBINERS = {
    "count": (F.sum, lambda carryover, current: F.zeroifnull(carryover) + current),
    "sum": (
        F.sum,
        lambda carryover, current: F.zeroifnull(carryover) + F.zeroifnull(current),
    ),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}

AggregateSpec = tuple[str, str]  # (aggregate function, input column)


class Timeline:
    """Range-partitions a table evenly on a non-null integer ``time_col`` to compute running aggregates.

    The table should be cheap to recompute, such as a plain scan. Hot keys and slice boundaries are estimated
    lazily from samples. They only affect the query plan: the aggregates include every row.
    """

    def __init__(self, rows: DataFrame, time_col: str):
        self.skew = SkewProfile(rows)
        self._rows, self._time = rows, quoted(time_col)

    def with_past(
        self, rows: DataFrame, key: str | None, **aggregates: AggregateSpec
    ) -> DataFrame:
        """Add aggregates, such as ``spent=("sum", "price")``, over strictly earlier rows, per ``key`` or globally if None.

        ``rows`` must be this timeline's rows, optionally with extra columns. Null values are ignored, and null
        keys form one group. With no earlier rows, ``count`` and ``sum`` are 0, and ``min`` and ``max`` are null.
        """
        if unsupported := {agg_func for agg_func, _ in aggregates.values()} - set(
            AGGREGATE_COMBINERS
        ):
            raise ValueError(
                f"Totals over slices cannot be combined for {sorted(unsupported)}."
            )
        keys = [] if key is None else [key]
        if keys and not self.skew.hot(key):
            return self._add(
                rows, keys, aggregates, {name: F.lit(None) for name in aggregates}
            )

        source_df, is_sliced = self._rows, (
            null_safe_isin(key, self.skew.hot(key)) if keys else F.lit(True)
        )
        if any(column not in source_df.columns for _, column in aggregates.values()):
            rows = source_df = materialize(rows)
        carryover_lookup = self._earlier_slices(
            source_df.where(is_sliced), keys, aggregates
        )
        rows = carryover_lookup.attach(
            rows.withColumn(SLICE, F.when(is_sliced, self._slice).otherwise(0)),
            skew=self.skew,
        )
        rows = rows.withColumn(
            PIECE, F.when(F.col(SLICE) % 2 == 1, salt_bucket(rows)).otherwise(0)
        )
        carryover = {
            name: F.col(quoted(_carryover_column_name(name))) for name in aggregates
        }
        return self._add(rows, [*keys, SLICE, PIECE], aggregates, carryover).drop(
            SLICE, PIECE, *map(_carryover_column_name, aggregates)
        )

    def _add(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        aggregates: Mapping[str, AggregateSpec],
        carryover: Mapping[str, Column],
    ) -> DataFrame:
        window = (
            Window.partitionBy(*map(quoted, partition_cols))
            .orderBy(self._time)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        window_aggs = {
            name: _aggregate_expr(spec).over(window)
            for name, spec in aggregates.items()
        }
        return rows.withColumns(
            {
                name: AGGREGATE_COMBINERS[aggregates[name][0]][1](
                    carryover[name], window_aggs[name]
                )
                for name in aggregates
            }
        )

    def _earlier_slices(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, AggregateSpec],
    ) -> Lookup:
        """Build a lookup from each key and slice to the aggregates over that key's preceding slices."""
        key_cols = list(map(quoted, keys))
        window = (
            Window.partitionBy(*key_cols)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slices = rows.groupBy(*key_cols, self._slice.alias(SLICE))
        slices = slices.agg(
            *(
                _aggregate_expr(spec).alias(_carryover_column_name(name))
                for name, spec in aggregates.items()
            )
        )
        combiners = {
            _carryover_column_name(name): AGGREGATE_COMBINERS[agg_func][0]
            for name, (agg_func, _) in aggregates.items()
        }
        carryover = {
            name: combine(quoted(name)).over(window)
            for name, combine in combiners.items()
        }
        return Lookup.build(slices.withColumns(carryover), *keys, SLICE)

    @cached_property
    def _slice(self) -> Column:
        """Slice index, by binary search: twice the number of boundaries <= the row's time, minus one on an exact match."""
        fraction = min(
            1.0,
            SAMPLES_PER_BOUNDARY
            * num_salt_buckets(self._rows)
            / max(self._rows.count(), 1),
        )
        sample = sorted(
            self._rows.select(self._time)
            .sample(fraction, seed=0)
            .toArrow()[0]
            .to_pylist()
        )
        boundaries = sorted(
            set(sample[:: max(len(sample) // num_salt_buckets(self._rows), 1)])
        ) or [0]
        boundaries_sql = array_sql(f"{boundary}L" for boundary in boundaries)
        steps_sql = array_sql(
            str(2**power) for power in reversed(range(len(boundaries).bit_length()))
        )
        advance_sql = f"(_n, _step) -> IF(get({boundaries_sql}, _n + _step - 1) <= {self._time}, _n + _step, _n)"
        return F.expr(
            f"aggregate({steps_sql}, 0, {advance_sql}, _n -> 2 * _n - int(get({boundaries_sql}, _n - 1) <=> {self._time}))"
        )


def _aggregate_expr(spec: AggregateSpec) -> Column:
    agg_func, column = spec
    return F.expr(f"{agg_func}({quoted(column)})")


def _carryover_column_name(name: str) -> str:
    return f"_earlier_{name}"
