"""Deterministic holdout splits and cross-validation folds.

Every assignment is a seeded hash of the row's content, so the same rows and seed give the same split
regardless of row order or partitioning, and task retries produce the same result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.seeded import seeded_bucket, seeded_hash
from starfit.functions.sql_text import array_sql, double, quoted
from starfit.operators.joins import Lookup
from starfit.operators.quantiles import exact_quantiles
from starfit.operators.skew import SkewProfile
from starfit.runtime import (
    run_concurrently,
    materialize_columns,
    new_scratch_path,
    get_shuffle_partitions,
)

# The study samples twice: the validation set from all rows, then the test set from the remainder.
VALIDATION_SHARE, VALIDATION_SEED = 0.1, 1
TEST_SHARE, TEST_SEED = 0.2, 89

# Label quantiles used as stratum boundaries.
STRATUM_QUANTILES = (0, 0.25, 0.5, 0.75, 1)

# Each row gets a TICKET_BITS-bit sampling hash. Each pass resolves BUCKET_BITS bits of the sampling threshold.
TICKET_BITS, BUCKET_BITS = 60, 12
MAX_DRAW_ATTEMPTS = 5

DUPLICATES_PER_CHUNK = 4096
DUPLICATE_INDEX_COL = "_copy"


def stratified_holdout(
    rows: DataFrame, label_col: str, share: float, seed: int
) -> DataFrame:
    """Add ``stratum`` and ``is_drawn``, sampling exactly ``ceil(share * n)`` random rows from each stratum.

    Strata are the right-closed intervals between the distinct quartiles of ``label_col``.
    """
    numbered_df = number_duplicates(rows)
    return _sample_stratified(
        numbered_df, numbered_df.columns, label_col, share, seed
    ).drop(DUPLICATE_INDEX_COL)


def flag_unseen_keys(
    rows: DataFrame, sampled_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return the rows where ``sampled_col`` is true, with ``new_<key>`` flagging values found in no unsampled row.

    Joins against the key values that occur only in sampled rows, which are far fewer than the other values.
    """

    def build_unseen_key_lookup(key: str) -> Lookup:
        key_flags_df = rows.groupBy(quoted(key)).agg(
            F.bool_and(sampled_col).alias(f"new_{key}")
        )
        return Lookup.build(key_flags_df.where(quoted(f"new_{key}")), key)

    flagged_df = rows.where(sampled_col)
    skew = SkewProfile(flagged_df)
    for lookup in run_concurrently(
        rows.sparkSession, [partial(build_unseen_key_lookup, key) for key in keys]
    ):
        flagged_df = lookup.attach(flagged_df, skew=skew)
    return flagged_df.fillna(False, [quoted(f"new_{key}") for key in keys])


def repair_coverage(
    rows: DataFrame, sampled_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_held_out``, true for sampled rows whose ``keys`` each occur in at least one unsampled row.

    The other sampled rows return to the training set. All rows are checked against the original unsampled
    rows, before any is moved, and the holdout is not resampled to compensate. Unsampled rows bypass the joins.
    """
    has_unseen_key = " OR ".join(["false", *(quoted(f"new_{key}") for key in keys)])
    checked_df = flag_unseen_keys(rows, sampled_col, keys).selectExpr(
        *map(quoted, rows.columns), f"NOT ({has_unseen_key}) AS is_held_out"
    )
    return (
        rows.where(f"NOT {sampled_col}")
        .selectExpr("*", "false AS is_held_out")
        .unionByName(materialize_columns(checked_df))
    )


def three_way_split(
    rows: DataFrame,
    label_col: str,
    keys: Sequence[str],
    shares: tuple[float, float] = (VALIDATION_SHARE, TEST_SHARE),
    seeds: tuple[int, int] = (VALIDATION_SEED, TEST_SEED),
) -> DataFrame:
    """Add ``drawn_first``, ``drawn_second`` and ``split`` ('train', 'test' or 'validation').

    The validation set is a stratified holdout of all rows, and the test set is one of the remainder. Both
    go through ``repair_coverage``, so a model fitted on the remaining rows has seen every held-out key.
    """
    numbered_df = number_duplicates(rows)
    id_cols = numbered_df.columns
    first_split_df = repair_coverage(
        _sample_stratified(numbered_df, id_cols, label_col, shares[0], seeds[0]),
        "is_drawn",
        keys,
    )
    first_split_df = first_split_df.selectExpr(
        *map(quoted, id_cols), "is_drawn AS drawn_first", "is_held_out"
    )
    development_df = first_split_df.where("NOT is_held_out").drop("is_held_out")
    second_split_df = repair_coverage(
        _sample_stratified(development_df, id_cols, label_col, shares[1], seeds[1]),
        "is_drawn",
        keys,
    )

    output_cols = [*map(quoted, rows.columns), "drawn_first"]
    validation_df = first_split_df.where("is_held_out").selectExpr(
        *output_cols, "false AS drawn_second", "'validation' AS split"
    )
    train_test_df = second_split_df.selectExpr(
        *output_cols,
        "is_drawn AS drawn_second",
        "IF(is_held_out, 'test', 'train') AS split",
    )
    return train_test_df.unionByName(validation_df)


def assign_folds(rows: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add ``fold``, from 1 to ``n_folds``, assigned independently to every row, including duplicates."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    numbered_df = number_duplicates(rows)
    return numbered_df.withColumn(
        "fold", seeded_bucket(numbered_df.columns, n_folds, seed) + 1
    ).drop(DUPLICATE_INDEX_COL)


def number_duplicates(rows: DataFrame, chunk: int = DUPLICATES_PER_CHUNK) -> DataFrame:
    """Materialize the rows as Parquet, made unique by numbering exact duplicates from 1 in ``DUPLICATE_INDEX_COL``.

    Duplicates are counted to avoid a window sort. A row's count is also the index of its last duplicate,
    so only duplicated rows need more work: their remaining indices are generated in chunks across many tasks.
    """
    spark = rows.sparkSession
    columns = [quoted(name) for name in rows.columns]
    counts_df = rows.groupBy(*columns).agg(F.count("*").alias(DUPLICATE_INDEX_COL))
    path = new_scratch_path(spark)
    counts_df.write.parquet(path)
    reader = spark.read.schema(counts_df.schema)
    duplicates_df = (
        reader.parquet(path)
        .where(f"{DUPLICATE_INDEX_COL} > 1")
        .selectExpr(*columns, f"{DUPLICATE_INDEX_COL} - 1 AS _n")
    )
    first_chunk_df = duplicates_df.selectExpr(
        *columns, f"explode(sequence(1L, least(_n, {chunk}))) AS {DUPLICATE_INDEX_COL}"
    )
    remaining_chunks_df = (
        duplicates_df.where(f"_n > {chunk}")
        .selectExpr("*", f"explode(sequence({chunk}L, _n - 1, {chunk}L)) AS _done")
        .repartition(get_shuffle_partitions(spark), *columns, "_done")
        .selectExpr(
            *columns,
            f"explode(sequence(_done + 1, least(_n, _done + {chunk}))) AS {DUPLICATE_INDEX_COL}",
        )
    )
    first_chunk_df.unionByName(remaining_chunks_df).write.parquet(path, mode="append")
    return reader.parquet(path)


def _sample_stratified(
    rows: DataFrame, id_cols: Sequence[str], label_col: str, share: float, seed: int
) -> DataFrame:
    """Add ``stratum`` and ``is_drawn``. The rows must be unique on ``id_cols``."""
    if not 0 <= share <= 1:
        raise ValueError(
            f"The share to hold out must lie between 0 and 1, not {share}."
        )
    boundaries = sorted(set(exact_quantiles(rows, label_col, STRATUM_QUANTILES)))
    if not all(map(math.isfinite, boundaries)):
        raise ValueError(
            f"Cannot stratify on {label_col}: it holds NaN or infinite values."
        )
    above_boundary_exprs = [
        f"IF({quoted(label_col)} > {double(boundary)}, 1, 0)"
        for boundary in boundaries[1:-1]
    ]
    stratum = F.expr(
        " + ".join([f"IF({quoted(label_col)} IS NULL, NULL, 1)", *above_boundary_exprs])
    )

    # A hash collision at a stratum's threshold prevents an exact sample size, so rehash all rows and retry.
    for attempt in range(MAX_DRAW_ATTEMPTS):
        sampling_hash = F.shiftrightunsigned(
            seeded_hash(id_cols, seed, attempt), 64 - TICKET_BITS
        )
        hashed_df = rows.withColumns({"stratum": stratum, "_ticket": sampling_hash})
        if (
            thresholds := _find_sampling_thresholds(hashed_df, Fraction(str(share)))
        ) is not None:
            return hashed_df.withColumn(
                "is_drawn", F.expr(f"_ticket < {_stratum_lookup_sql(thresholds)}")
            ).drop("_ticket")
    raise ValueError(
        f"Cannot draw an exact share: different rows of {list(id_cols)} hash alike."
    )


def _find_sampling_thresholds(
    hashed_df: DataFrame, share: Fraction
) -> dict[int, int] | None:
    """Return each stratum's hash threshold with exactly its quota of rows below it, or None if a collision prevents it.

    Uses radix selection to avoid a sort. Each pass splits a hash range into buckets and collects only their
    counts. Whole buckets are accepted while they fit the quota, and the first that does not is split in the
    next pass. Even trillions of rows need only a few passes.
    """
    prefixes, quotas = {}, {}
    for shift in range(TICKET_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        candidates_df = hashed_df.where(
            f"shiftright(_ticket, {shift + BUCKET_BITS}) = {_stratum_lookup_sql(prefixes)}"
        )
        bucket = F.expr(f"shiftright(_ticket, {shift}) % {2**BUCKET_BITS}")
        histograms = defaultdict(lambda: [0] * 2**BUCKET_BITS)
        for stratum, index, size in (
            (candidates_df if prefixes else hashed_df)
            .groupBy("stratum", bucket)
            .count()
            .collect()
        ):
            histograms[stratum][index] = size
        if None in histograms:
            raise ValueError("Cannot stratify on a label that holds nulls.")
        quotas = quotas or {
            stratum: math.ceil(share * sum(bucket_sizes))
            for stratum, bucket_sizes in histograms.items()
        }
        for stratum, quota in quotas.items():
            boundary_bucket, quotas[stratum] = _find_boundary_bucket(
                histograms[stratum], quota
            )
            prefixes[stratum] = (
                prefixes.get(stratum, 0) << BUCKET_BITS
            ) + boundary_bucket
        if not any(quotas.values()):
            return {stratum: prefix << shift for stratum, prefix in prefixes.items()}
    return None


def _stratum_lookup_sql(values: dict[int, int]) -> str:
    return f"get({array_sql(f'{values.get(stratum, 0)}L' for stratum in range(len(STRATUM_QUANTILES)))}, stratum)"


def _find_boundary_bucket(bucket_sizes: Sequence[int], quota: int) -> tuple[int, int]:
    """Return the index of the first bucket that exceeds the remaining quota, and that remaining quota."""
    for index, size in enumerate(bucket_sizes):
        if size > quota:
            return index, quota
        quota -= size
    return len(bucket_sizes), quota
