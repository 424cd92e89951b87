"""Detect hot values: keys frequent enough to cause skew if shuffled to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.llm.corpus import ticket
from starfit.operators.ranking import top_k_rows
from starfit.runtime import materialize, get_shuffle_partitions

# A value is hot once its row count reaches the average shuffle partition's row count divided by this.
HOT_THRESHOLD_DIVISOR = 2

# Minimum sample count for a hot value. A value right at the hot threshold is sampled about twice this often.
HOT_SAMPLE_HITS = 16

# The list is broadcast, so its size is capped. ``ROW_BYTES`` is the maximum per-row overhead beyond the value.
MAX_HOT_LIST_BYTES = 2**26
ROW_BYTES = 64


def find_hot_values(
    df: DataFrame, column: str, n_rows: int, *aggregates: Column, value_bytes: int = 8
) -> DataFrame:
    """Return a column's hot values, each with its frequency rank (``place``) and ``aggregates`` over its sampled rows.

    ``df`` must contain about ``n_rows`` rows with no duplicates, and no value may exceed ``value_bytes``. The
    result has at most a few rows per shuffle partition and carries a broadcast hint. It only affects how
    rows are partitioned. If ``MAX_HOT_LIST_BYTES`` truncates it to n values, any omitted value accounts for
    at most about 1/n of the rows.
    """
    max_hot_values = HOT_THRESHOLD_DIVISOR * get_shuffle_partitions(df.sparkSession)
    sample = df.where(
        ticket(*df.columns) < 2 * HOT_SAMPLE_HITS * max_hot_values / max(n_rows, 1)
    )
    counts = (
        sample.groupBy(column)
        .agg(F.count("*").alias("sightings"), *aggregates)
        .where(f"sightings >= {HOT_SAMPLE_HITS}")
    )
    limit = min(
        4 * max_hot_values, max(1, MAX_HOT_LIST_BYTES // (value_bytes + ROW_BYTES))
    )
    return F.broadcast(
        materialize(
            top_k_rows(counts, [F.desc("sightings"), column], limit).drop("sightings")
        )
    )
