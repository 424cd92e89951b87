"""Deterministic pseudo-random values derived from a seed and a row's content.

Unlike ``rand()``, they are stable across row ordering, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starfit.functions.sql_text import quoted


def seeded_hash(columns: Sequence[str], *seeds: int) -> Column:
    """Return a uniformly distributed 64-bit hash of ``columns`` and ``seeds``."""
    # xxhash64 skips nulls, so (null, 1) and (1, null) would collide without the IS NULL flags.
    hash_args = [f"{int(seed)}L" for seed in seeds]
    hash_args += [f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns]
    return F.expr(f"xxhash64({', '.join(hash_args)})")


def seeded_bucket(columns: Sequence[str], n_buckets: int, *seeds: int) -> Column:
    """Return a uniformly distributed bucket id from 0 to ``n_buckets - 1``."""
    return F.pmod(seeded_hash(columns, *seeds), F.lit(n_buckets)).cast("int")


def seeded_vector(key: str, length: int, seed: int) -> Column:
    """Return an array of independent values, each uniformly distributed between -0.5 and 0.5."""
    return F.array(*[seeded_hash([key], seed, i) / float(2**64) for i in range(length)])
