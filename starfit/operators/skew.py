"""Hot key detection and salting to keep shuffles balanced on skewed data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starfit.functions.sql_text import quoted
from starfit.runtime import HOT_KEY_ROWS, get_setting, get_shuffle_partitions

# Hot keys are split into this many salt buckets per task. Also sets the threshold: a key is hot once
# it holds at least 1 / SALT_BUCKETS_PER_TASK of the average rows per task.
SALT_BUCKETS_PER_TASK = 4

# Expected number of sampled rows for a key at the minimum hot key size.
HOT_KEY_SAMPLE_HITS = 200

SALT_COL = "_salt"


class SkewProfile:
    """Lazily detect and cache the hot keys of a DataFrame.

    Detection uses a sample, which only affects the query plan: every row is still joined and counted.
    """

    def __init__(self, rows: DataFrame | None):
        self._rows = rows
        self._found: dict[str, list] = {}

    def covers(self, key: str) -> bool:
        """Return whether hot values can be determined for this column."""
        return self._rows is None or key in self._rows.columns

    def hot(self, key: str) -> list:
        """Return the values of ``key``, including null, that are too frequent for a single task."""
        if key not in self._found:
            self._found[key] = (
                [] if self._rows is None or self._rows.isStreaming else self._find(key)
            )
        return self._found[key]

    def _find(self, key: str) -> list:
        min_rows = get_setting(self._rows.sparkSession, HOT_KEY_ROWS)
        fraction = min(1.0, HOT_KEY_SAMPLE_HITS / min_rows)
        n_buckets = num_salt_buckets(self._rows)
        counts = (
            self._rows.selectExpr(f"{quoted(key)} AS value")
            .sample(fraction=fraction, seed=0)
            .rollup("value")
            .agg(F.count("*").alias("n"), F.grouping_id().alias("is_total"))
            .where(f"n >= {min_rows * fraction}")
        )
        # At most n_buckets keys can each hold 1 / n_buckets of the rows. The extra row is the grand total.
        top_counts = (
            counts.orderBy(F.desc("is_total"), F.desc("n"))
            .limit(n_buckets + 1)
            .collect()
        )
        return [
            row.value for row in top_counts[1:] if row.n * n_buckets >= top_counts[0].n
        ]


# Profile for data that is known to be unique on the join key.
NO_SKEW = SkewProfile(None)


def repartition_for_wide_aggregation(
    rows: DataFrame, key: str, hot: Sequence
) -> DataFrame:
    """Repartition by a high-cardinality key before computing aggregates much wider than the input rows.

    Shuffling the narrow rows first is far cheaper than shuffling a wide partial aggregate for almost
    every row. Hot keys are salted across many tasks, and only their partial aggregates are merged.
    """
    return (
        _add_salt(rows, key, hot).repartition(key, SALT_COL).drop(SALT_COL)
        if hot
        else rows.repartition(key)
    )


@contextmanager
def gathered(rows: DataFrame, key: str, hot: Sequence) -> Iterator[DataFrame]:
    """Yield the rows repartitioned and cached, so grouping by ``key`` and :func:`salted_join` do not reshuffle them."""
    partitioned = (
        _add_salt(rows, key, hot).repartition(key, SALT_COL)
        if hot
        else rows.repartition(key)
    ).persist()
    try:
        partitioned.count()
        yield partitioned
    finally:
        partitioned.unpersist()


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot: Sequence,
    how: str = "inner",
    null_safe: bool = False,
    strategy: str = "merge",
) -> DataFrame:
    """Join ``facts`` to a dimension table with one row per key, salting the ``hot`` values of the first join key.

    Fact rows with a hot value are spread across salt buckets, and the matching dimension row is replicated to each.
    """
    if not hot:
        return equi_join(facts, dimension.hint(strategy), keys, how, null_safe)
    max_salt = F.when(
        null_safe_isin(keys[0], hot), num_salt_buckets(facts) - 1
    ).otherwise(0)
    replicated = dimension.withColumn(
        SALT_COL, F.explode(F.sequence(F.lit(0), max_salt))
    )
    salted = facts if SALT_COL in facts.columns else _add_salt(facts, keys[0], hot)
    return equi_join(
        salted, replicated.hint(strategy), [*keys, SALT_COL], how, null_safe
    ).drop(SALT_COL)


def equi_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    """Equi-join on ``keys``, keeping one copy of the join keys and the column order of ``facts``."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {alias}" for key, alias in aliases.items()
    )
    return facts.join(
        dimension.withColumnsRenamed(aliases), F.expr(condition), how
    ).drop(*aliases.values())


def num_salt_buckets(rows: DataFrame) -> int:
    """Return the number of salt buckets that a hot key is split into."""
    return SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)


def salt_bucket(rows: DataFrame) -> Column:
    """Assign each row to one of :func:`num_salt_buckets` buckets, deterministically across task retries."""
    # Exact duplicates are distinguished only by their source partition. Row position and floating-point
    # columns are excluded from the hash, because a task retry may change row order and low-order bits.
    integer_cols = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    ]
    return F.pmod(
        F.hash(F.spark_partition_id(), *integer_cols), F.lit(num_salt_buckets(rows))
    )


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Return a predicate that tests whether column ``key`` is in ``values``, which may include null."""
    column = F.col(quoted(key))
    in_values = column.isin([value for value in values if value is not None])
    return column.isNull() | in_values if None in values else in_values


def _add_salt(rows: DataFrame, key: str, hot: Sequence) -> DataFrame:
    return rows.withColumn(
        SALT_COL, F.when(null_safe_isin(key, hot), salt_bucket(rows)).otherwise(0)
    )
