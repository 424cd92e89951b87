"""Spelling variants: rare words that lie one edit away from a much more frequent one.

An edit falls in one half of a word and leaves the other alone. So the vocabulary is dealt into
buckets of words that agree outside a window, and each task scans its buckets as one sorted list (see
:mod:`edit_scan`). A crowded bucket halves its window again, until it is small. Each near pair is
counted in exactly one bucket, and tasks report counts and best neighbours, never pairs.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.llm.arrays import release_memory
from starfit.llm.corpus import text_or_empty
from starfit.llm.edit_scan import SortedList
from starfit.operators.joins import Lookup
from starfit.runtime import materialize, materialize_with_aggregates, union_all

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

BUCKET_WORDS = 2**12
BUNDLE_ENTRIES = 2**17

# Wider windows are also bisected, so that one very long word does not add padding to a task's entire list.
MAX_WINDOW = 32

# An entry is a word of ``size`` or ``size + 1`` characters. Its window [low, high) is relative to length ``size``.
WINDOW_END_SQL = "high + length(word) - size"
OUTSIDE_WINDOW_SQL = (
    f"concat_ws(':', size, low, left(word, low), substring(word, {WINDOW_END_SQL} + 1))"
)
INSIDE_WINDOW_SQL = f"substring(word, low + 1, {WINDOW_END_SQL} - low)"
ENTRIES_PER_WORD = 4

NEIGHBOUR_SCHEMA = "word string, n long, n_near long, form string, form_n long"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id, word`` for every match of ``pattern`` in the full ``text``, after lowercasing A-Z.

    All rows are processed, including duplicates and rows with a null id. A null or empty text yields no
    words, and other columns are ignored.
    """
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each distinct value of the ``word`` column.

    Only words with at least ``min_length`` code points (there is no maximum) and a count of
    ``n >= min_count`` are included. Two words are neighbours if they differ by one code point insertion,
    deletion or substitution. A word's ``form`` is its most frequent neighbour, with ties broken by
    code-point order, provided that its count ``form_n`` is at least ``min_ratio * n``; otherwise both
    are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null words are skipped, duplicate rows are all counted, other columns are ignored, and empty input
    gives empty output. ``bucket_words`` limits the words compared per bucket and does not affect the result.
    """
    if min(min_length, bucket_words) < 1 or min_ratio <= 1:
        raise ValueError(
            "Words and buckets cannot be empty, and a form must be more frequent than its variant."
        )
    spark = occurrences.sparkSession
    eligible_words = occurrences.select(F.make_valid_utf8("word").alias("word")).where(
        F.length("word") >= min_length
    )
    counts = (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    vocabulary, (n_words,) = materialize_with_aggregates(counts, ["count(1)"])

    n_bundles = max(
        ceil(ENTRIES_PER_WORD * n_words / BUNDLE_ENTRIES),
        spark.sparkContext.defaultParallelism,
    )
    entries = _assign_buckets(vocabulary, min_length, bucket_words).selectExpr(
        "word",
        "n",
        f"{OUTSIDE_WINDOW_SQL} AS outside",
        f"{INSIDE_WINDOW_SQL} AS inside",
        "length(word) = size AS asks",
        "high = size AS ends_word",
        f"pmod(bucket, {n_bundles}) AS bundle",
    )
    by_bundle = entries.repartition(n_bundles, "bundle").groupBy("bundle")
    neighbours = by_bundle.applyInArrow(
        lambda bundle: _find_neighbours(bundle, min_ratio), NEIGHBOUR_SCHEMA
    )
    best_form = F.expr(
        "min(IF(form IS NULL, NULL, struct(-form_n AS rarity, form))) AS best"
    )
    words = (
        union_all([vocabulary, neighbours])
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best_form)
    )
    words = words.selectExpr(
        "word",
        "best.form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "-best.rarity AS form_n",
    )
    return _resolve_roots(materialize(words)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _assign_buckets(
    vocabulary: DataFrame, min_length: int, bucket_words: int
) -> DataFrame:
    """Return the entries with their final ``bucket``.

    A bucket with a single-character window is not split further, as the alphabet bounds its size.
    """
    sized_words = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    entries = _bisect_windows(
        sized_words.where(F.col("size") >= min_length).selectExpr(
            "*", "0 AS low", "size AS high"
        )
    )
    finalized = []
    is_oversized = f"width > 1 AND n > IF(width > {MAX_WINDOW}, 1, {int(bucket_words)})"
    while True:
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("n"), F.expr("max(high - low) AS width")
        )
        oversized = Lookup.build(
            bucket_stats.where(is_oversized).select("bucket"), "bucket"
        )
        if oversized.n_rows == 0:
            # An entry whose window is still too wide is the only one in its bucket, so it can be dropped.
            return union_all([*finalized, entries]).where(f"high - low <= {MAX_WINDOW}")
        finalized.append(oversized.attach(entries, "left_anti"))
        entries = materialize(_bisect_windows(oversized.attach(entries, "left_semi")))


def _bisect_windows(entries: DataFrame) -> DataFrame:
    midpoint = "int((low + high) DIV 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (start, end)",
    )
    return halves.toDF("word", "n", "size", "low", "high").withColumn(
        "bucket", F.xxhash64(F.expr(OUTSIDE_WINDOW_SQL))
    )


def _find_neighbours(bundle: pa.Table, min_ratio: float) -> pa.Table:
    """Count each entry's neighbours in its bucket, and return the best one as its form if it meets ``min_ratio``."""
    bundle = bundle.sort_by([("outside", "ascending"), ("inside", "ascending")])
    outside, inside, words = (
        bundle[name].combine_chunks() for name in ("outside", "inside", "word")
    )
    n, is_query, ends_word = (
        bundle[name].to_numpy() for name in ("n", "asks", "ends_word")
    )
    by_rank = pc.sort_indices(
        bundle, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    rank = np.argsort(by_rank)
    n_near = np.zeros(len(n), np.int64)
    best_rank = np.full(len(n), len(n) - 1)

    sorted_windows = SortedList(outside.dictionary_encode().indices.to_numpy(), inside)
    for query, match, is_appended in sorted_windows.near(np.flatnonzero(is_query)):
        # A character appended to a window is counted as an insertion in the next window. Longer words
        # are not queries here, so their pairs are recorded in both directions.
        is_counted = ends_word[query] | ~is_appended
        is_longer = is_counted & ~is_query[match]
        rows = np.append(query[is_counted], match[is_longer])
        neighbour_rows = np.append(match[is_counted], query[is_longer])
        np.add.at(n_near, rows, 1)
        np.minimum.at(best_rank, rows, rank[neighbour_rows])

    form_rows = pa.array(by_rank[best_rank], mask=n[by_rank[best_rank]] < min_ratio * n)
    result = pa.table(
        {
            "word": words,
            "n": n,
            "n_near": n_near,
            "form": words.take(form_rows),
            "form_n": pc.take(n, form_rows),
        }
    )
    release_memory()
    return result.filter(n_near > 0)


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Add the ``root`` column by pointer jumping, which doubles the distance covered in each iteration.

    Only forms that have a form themselves need to be resolved.
    """
    edges = words.where("form IS NOT NULL")
    pointers = edges.selectExpr("word AS form", "form AS root").join(
        edges.select("form").distinct(), "form", "left_semi"
    )
    pointers, (n_updated,) = Lookup.build_with_totals(pointers, ["form"], ["count(1)"])
    while n_updated:
        next_pointers = (
            pointers.select("root AS further").keyed_as("root").attach(pointers.rows)
        )
        next_pointers = next_pointers.selectExpr(
            "form", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        pointers, (n_updated,) = Lookup.build_with_totals(
            next_pointers, ["form"], ["count_if(moved)"]
        )
    return (
        pointers.select("root")
        .attach(words)
        .withColumn("root", F.coalesce("root", "form", "word"))
    )
