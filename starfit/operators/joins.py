"""Many-to-one joins that choose their strategy from the measured size of the lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starfit.functions.sql_text import quoted
from starfit.operators.skew import SkewProfile, equi_join, salted_join
from starfit.runtime import (
    BROADCAST_BYTES,
    materialize,
    materialize_with_aggregates,
    get_setting,
    get_shuffle_partitions,
)

WORD_BYTES = 8
ARRAY_HEADER_WORDS = 3

# Keys are bucketed by fact row count on a log scale, with this many buckets per doubling.
STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and its measured size.

    Movie and user tables grow with the data, so none is assumed to be small. A table is broadcast
    only if its measured size fits ``spark.starfit.broadcastBytes``; otherwise it uses a shuffle join
    with hot keys salted. Joins are null-safe. After :meth:`where` or :meth:`select`, the sizes are
    upper bounds.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    n_bytes: int
    has_null_key: bool
    n_shares: int = 1

    @classmethod
    def build(cls, df: DataFrame, *keys: str) -> Lookup:
        """Materialize ``df`` in the shared directory and measure its size."""
        return cls.build_with_totals(df, keys, [])[0]

    @classmethod
    def build_with_totals(
        cls, df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
    ) -> tuple[Lookup, list]:
        """Like :meth:`build`, but also return the values of numeric SQL aggregates computed in the same pass."""
        materialized_df, (n_rows, n_bytes, has_null_key, *agg_values) = (
            materialize_with_aggregates(
                df, [*_size_aggregates_sql(df, keys), *agg_exprs]
            )
        )
        return (
            cls(materialized_df, tuple(keys), n_rows, n_bytes, has_null_key),
            agg_values,
        )

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> Lookup:
        """Measure a table that is already materialized, and therefore cheap to scan again."""
        return cls(
            df, keys, *df.selectExpr(*_size_aggregates_sql(df, keys)).collect()[0]
        )

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes * self.n_shares <= get_setting(
            self.rows.sparkSession, BROADCAST_BYTES
        )

    def sparing(self, n_shares: int) -> Lookup:
        """Return a copy that is broadcast only if it fits within ``1 / n_shares`` of the broadcast limit."""
        return replace(self, n_shares=n_shares)

    def select(self, *select_exprs: str, extra_words: int = 0) -> Lookup:
        """Select the keys and the given SQL expressions, which must widen a row by at most ``extra_words``."""
        df = self.rows.selectExpr(*map(quoted, self.keys), *select_exprs)
        return replace(
            self, rows=df, n_bytes=self.n_bytes + self.n_rows * extra_words * WORD_BYTES
        )

    def where(self, condition: str) -> Lookup:
        """Filter the rows, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def keyed_as(self, *keys: str) -> Lookup:
        """Rename the key columns."""
        return replace(
            self,
            rows=self.rows.withColumnsRenamed(dict(zip(self.keys, keys))),
            keys=keys,
        )

    def with_rows(self, df: DataFrame) -> Lookup:
        """Replace the rows without measuring again. ``df`` must have the same keys and row width."""
        return replace(self, rows=df)

    def attach(
        self, facts_df: DataFrame, how: str = "left", skew: SkewProfile | None = None
    ) -> DataFrame:
        """Join this table's columns to ``facts_df``.

        ``skew`` profiles a source that has the same key distribution as ``facts_df`` but is cheaper to
        read, such as the scan upstream of a chain of joins or the source files of a stream.
        """
        if self.is_broadcast:
            return equi_join(
                facts_df, F.broadcast(self.rows), self.keys, how, self.has_null_key
            )
        if skew is None or not skew.covers(self.keys[0]):
            skew = SkewProfile(facts_df)
        spark = self.rows.sparkSession
        fits_per_task = self.n_bytes / get_shuffle_partitions(spark) <= get_setting(
            spark, BROADCAST_BYTES
        )
        strategy = "shuffle_hash" if fits_per_task else "merge"
        return salted_join(
            facts_df,
            self.rows,
            self.keys,
            skew.hot(self.keys[0]),
            how,
            self.has_null_key,
            strategy,
        )


@dataclass(frozen=True)
class SplitLookup:
    """A lookup table too large to broadcast, split into the ``common`` keys that fit and the ``rare`` remainder.

    Only fact rows without a common key are shuffled. The join runs in two phases, so that any other
    shuffles can happen in between, while most fact rows do not yet carry the table's columns.
    """

    common: Lookup
    rare: Lookup

    @classmethod
    def of(cls, table: Lookup, count_col: str) -> SplitLookup | None:
        """Split by ``count_col``, each key's fact row count. Return None if the keys that fit cover under half the rows."""
        agg_exprs = [
            f"min({count_col})",
            f"sum({count_col})",
            *_size_aggregates_sql(table.rows, table.keys)[:2],
        ]
        buckets = table.rows.where(f"{count_col} > 0").groupBy(
            F.floor(STEPS_PER_DOUBLING * F.log2(count_col))
        )
        buckets = [row[1:] for row in buckets.agg(*map(F.expr, agg_exprs)).collect()]
        broadcast_limit = (
            get_setting(table.rows.sparkSession, BROADCAST_BYTES) // table.n_shares
        )
        key_bytes = WORD_BYTES * (
            1 + len(table.keys)
        )  # The keys are also broadcast separately for the semi and anti joins.
        threshold = None
        n_facts = 0
        n_rows = 0
        n_bytes = 0
        for bucket_min, bucket_facts, bucket_rows, bucket_bytes in sorted(
            buckets, reverse=True
        ):
            if (
                n_bytes + bucket_bytes + (n_rows + bucket_rows) * key_bytes
                > broadcast_limit
            ):
                break
            threshold = bucket_min
            n_facts = n_facts + bucket_facts
            n_rows = n_rows + bucket_rows
            n_bytes = n_bytes + bucket_bytes
        if threshold is None or 2 * n_facts < sum(bucket[1] for bucket in buckets):
            return None
        common = replace(
            table.where(f"{count_col} >= {threshold}"), n_rows=n_rows, n_bytes=n_bytes
        )
        return cls(common, table.where(f"coalesce({count_col}, 0) < {threshold}"))

    def attach_rare(
        self, facts_df: DataFrame, how: str = "left", skew: SkewProfile | None = None
    ) -> DataFrame:
        """Run the first phase: join the rare keys' values as temporary columns. Reads ``facts_df`` twice."""
        rare_lookup = self.rare.select(
            *(
                f"{quoted(name)} AS {temp_col}"
                for name, temp_col in self._helpers.items()
            )
        )
        rare_facts_df = rare_lookup.attach(
            self.common.attach(facts_df, "left_anti"), how, skew
        )
        return self.common.attach(facts_df, "left_semi").unionByName(
            rare_facts_df, allowMissingColumns=True
        )

    def attach(self, facts_df: DataFrame) -> DataFrame:
        """Run the second phase: add the table's columns to the result of :meth:`attach_rare`, without a shuffle."""
        coalesced_cols = {
            name: F.coalesce(quoted(name), temp_col)
            for name, temp_col in self._helpers.items()
        }
        return self.common.attach(facts_df).withColumns(coalesced_cols)

    @property
    def _helpers(self) -> dict[str, str]:
        value_cols = (
            name for name in self.common.rows.columns if name not in self.common.keys
        )
        return {name: f"_rare_{idx}" for idx, name in enumerate(value_cols)}


def enrich_top_k(top_k_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a large table's columns to a top-k result without shuffling that table.

    The size of ``top_k_df`` must be bounded by k, and ``lookup_df`` must have one row per key.
    """
    top_k_df = materialize(top_k_df)
    matched_df = lookup_df.join(F.broadcast(top_k_df.select(key)), key, "left_semi")
    return equi_join(top_k_df, F.broadcast(matched_df), [key], "left", null_safe=False)


def _size_aggregates_sql(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return SQL aggregates for the row count, the size in bytes, and whether any key is null."""
    row_bytes_sql = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    null_key_predicate = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    return [
        "count(1)",
        f"coalesce(sum({WORD_BYTES} + {row_bytes_sql}), 0)",
        f"count_if({null_key_predicate}) > 0",
    ]


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return SQL that estimates the size of a value in bytes in Spark's internal row format."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{2 * WORD_BYTES}L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join([f"{2 * WORD_BYTES}L", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("item", data_type.elementType)
        is_fixed_width = isinstance(data_type.elementType, NumericType)
        payload_size = (
            f"{element_size} * array_size({value_sql})"
            if is_fixed_width
            else f"aggregate({value_sql}, 0L, (n, item) -> n + {element_size})"
        )
        return f"{ARRAY_HEADER_WORDS * WORD_BYTES}L + coalesce({payload_size}, 0)"
    return f"{WORD_BYTES}L"
