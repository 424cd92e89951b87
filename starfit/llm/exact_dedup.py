"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, and sorting assigns equal blocks the same integer ID (the ``name`` column).
Adjacent IDs are paired and the pairs are assigned IDs in the same way, until each text has a single ID.
Hashes are only used for partitioning: IDs come from comparing contents, so different texts never
collide. No Python runs on the executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfit.llm.corpus import Corpus, text_or_empty
from starfit.llm.hot_values import find_hot_values
from starfit.operators.joins import Lookup
from starfit.runtime import materialize_with_aggregates, union_all

BLOCK_BYTES = 2048
PAIR_BYTES = 16

# ID bit layout, from least to most significant: the value's rank within its bucket, the bucket, and the level.
RANK_BITS = 31
BUCKET_BITS = 26


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every document in ``doc_id, text``.

    Texts are compared byte for byte, and null is treated as empty. Each duplicate group keeps its largest
    ID; a null ID is kept only if there is no other. Duplicate rows count as one document (see :class:`Corpus`).
    Texts may have any length, other columns are ignored, and empty input gives empty output. ``text_sha256``
    is for auditing only and is not used for deduplication.
    """
    corpus = Corpus.of(docs, nulls_first=True)
    digests = corpus.select(F.sha2(text_or_empty(), 256).alias("text_sha256"))
    groups = corpus.with_ids(
        _find_duplicate_groups(corpus, block_bytes), doc_id="key", keep_id="keep"
    ).join(digests, "key")
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "key = keep AS kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    corpus = Corpus.of(docs, nulls_first=True)
    return corpus.without(
        _find_duplicate_groups(corpus, block_bytes).where("key != keep")
    )


def assign_text_ids(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Map rows of ``key, text`` to ``key, name``, where ``name`` is an ID shared only by identical texts."""
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte.")
    last_index_sql = f"greatest(octet_length(text) - 1, 0) DIV {int(block_bytes)}"
    n_blocks = texts.selectExpr(f"coalesce(sum({last_index_sql} + 1), 0)").first()[0]
    blocks = (
        texts.selectExpr("key", "CAST(text AS BINARY) AS text")
        .selectExpr(
            "key",
            "text",
            f"{last_index_sql} AS last",
            f"explode(sequence(0, {last_index_sql})) AS position",
        )
        .selectExpr(
            "key",
            "position",
            "last",
            f"substring(text, position * {block_bytes} + 1, {block_bytes}) AS value",
        )
    )
    text_ids_by_level = []
    for level in count():
        block_ids = _assign_value_ids(
            blocks, n_blocks, level, PAIR_BYTES if level else block_bytes
        )
        block_ids, (n_blocks,) = materialize_with_aggregates(
            block_ids, ["count_if(last > 0 AND position % 2 = 0)"]
        )
        text_ids_by_level.append(block_ids.where("last = 0").select("key", "name"))
        if n_blocks == 0:
            return union_all(text_ids_by_level)
        blocks = _pair_adjacent_ids(block_ids.where("last > 0"))


def _find_duplicate_groups(corpus: Corpus, block_bytes: int) -> DataFrame:
    """Return ``key, keep, group_size`` for each document, where ``keep`` is the largest key in its group."""
    text_ids = assign_text_ids(corpus.texts, block_bytes)
    duplicates = (
        text_ids.groupBy("name")
        .agg(F.max("key").alias("keep"), F.count("*").alias("n"))
        .where("n > 1")
    )
    groups = Lookup.build(duplicates, "name").attach(text_ids)
    return groups.selectExpr(
        "key", "coalesce(keep, key) AS keep", "coalesce(n, 1) AS group_size"
    )


def _assign_value_ids(
    blocks: DataFrame, n_blocks: int, level: int, value_bytes: int
) -> DataFrame:
    """Replace each ``value`` with an ID (``name``) based on its dense rank within its hash bucket.

    Hot values use their rank in the hot value list instead, so their rows can be spread across buckets to avoid skew.
    """
    blocks = blocks.join(
        find_hot_values(blocks, "value", n_blocks, value_bytes=value_bytes),
        "value",
        "left",
    ).selectExpr(
        "key",
        "position",
        "last",
        "place",
        "IF(place IS NULL, value, NULL) AS value",
        f"pmod(IF(place IS NULL, xxhash64(value), xxhash64(key, position)), {2**BUCKET_BITS - 1}) + 1 AS bucket",
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = F.coalesce("place", F.shiftleft("bucket", RANK_BITS) + rank) + (
        level << (BUCKET_BITS + RANK_BITS)
    )
    return blocks.select("key", "position", "last", value_id.alias("name"))


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair each text's adjacent IDs to form the next level. An unpaired ID is padded with 0, which is never a valid ID."""
    left, right = (
        F.max(F.expr(f"IF(position % 2 = {parity}, name, 0)")) for parity in (0, 1)
    )
    pairs = block_ids.groupBy(
        "key", F.expr("position DIV 2 AS position"), F.expr("last DIV 2 AS last")
    )
    return pairs.agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))
