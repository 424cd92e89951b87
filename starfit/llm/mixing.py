"""Mix data sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded order, repeated for as many epochs as its target
requires, and the resulting stream is split into blocks. The tree allocates each source's exact block
count across the output shards with the same distribution as a uniform shuffle of all blocks. Each shard
then takes its own range from a permutation of each source's blocks and shuffles its documents locally.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfit.llm.arrays import mix_bits, concat_ranges
from starfit.llm.corpus import Corpus, unique_column_name, text_or_empty
from starfit.operators.joins import Lookup
from starfit.operators.ranking import add_running_total
from starfit.runtime import inline_table, materialize, get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2**11
SHARD_WORDS = 2**22

# NumPy's hypergeometric sampler requires fewer than 10**9 items, so the block size grows to stay within this count.
MAX_BLOCKS = 5 * 10**8
FEISTEL_ROUNDS = 6

Source = str | None


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: ``sizes`` has one row per document, ``copies`` one ``key, shard, position`` row per sampled copy."""

    corpus: Corpus
    sizes: DataFrame
    copies: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken``, measured in words, for all documents including unused ones."""
        with_counts = self.sizes.join(self.copies.groupBy("key").count(), "key", "left")
        return self.corpus.with_ids(with_counts, doc_id="key").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) AS taken",
        )

    def schedule(self) -> DataFrame:
        """Return the mixture's read order as ``shard, position, doc_id``. Positions are zero-based."""
        return self.corpus.with_ids(self.copies, doc_id="key").select(
            "shard", "position", "doc_id"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, once per sampled copy, partitioned by shard and sorted by position."""
        placement_col = unique_column_name(self.corpus.rows, "use")
        placements = self.copies.groupBy("key").agg(
            F.collect_list(F.struct("shard", "position")).alias(placement_col)
        )
        rows = self.corpus.joined(placements).withColumn(
            placement_col, F.explode(placement_col)
        )
        return (
            rows.repartition(F.col(f"{placement_col}.shard"))
            .sortWithinPartitions(placement_col)
            .drop(placement_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> Mixture:
    """Plan a mixture of ``doc_id, text, source`` rows with a budget of ``budget_share`` times their total word count.

    Targets come from :func:`compute_capped_targets`. Documents are never truncated and are sampled at
    most ``max_epochs`` times, so a source misses its target by at most half its longest document. A copy
    is included only if its middle word starts strictly before the target. The result depends only on
    the rows and the seed. If the block count would exceed ``MAX_BLOCKS``, the block size is increased
    with a warning, which coarsens the shuffle but selects the same copies.

    Null is a valid source, and sources missing from ``weights`` have weight 0. A text that is null or has
    no words has size 0 and is never sampled. Duplicate rows count as one document (see :class:`Corpus`),
    other columns pass through, and empty input gives an empty mixture. One row per weighted source is
    collected to the driver.
    """
    if (
        min([budget_share, max_epochs, *weights.values()]) < 0
        or min(block_words, shard_words) < 1
    ):
        raise ValueError(
            "Weights, budget and epochs cannot be negative, and blocks and shards need words."
        )
    spark, corpus = docs.sparkSession, Corpus.of(docs)
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        corpus.select(F.col("source").cast("string"), word_count.alias("size"))
    )
    source_totals, (n_words,) = Lookup.build_with_totals(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        ["source"],
        ["coalesce(sum(source_size), 0)"],
    )
    source_names = sorted(weights, key=source_order)
    weighted_sources = source_totals.attach(
        inline_table(spark, [(name,) for name in source_names], "source string")
    )
    source_sizes = {name: size or 0 for name, size in weighted_sources.collect()}
    targets = compute_capped_targets(
        source_sizes, weights, Fraction(str(budget_share)) * n_words, max_epochs
    )

    if block_words < (min_block_words := ceil(sum(targets.values()) / MAX_BLOCKS)):
        warnings.warn(
            f"A mix this large is shuffled in blocks of {min_block_words} words, not {block_words}.",
            stacklevel=2,
        )
        block_words = min_block_words
    quotas = np.array(
        [ceil(targets[name] / block_words) for name in source_names], np.int64
    )
    n_shards = max(1, ceil(sum(targets.values()) / shard_words))
    shards = spark.range(
        n_shards, numPartitions=min(n_shards, get_shuffle_partitions(spark))
    )
    block_assignments = shards.mapInArrow(
        partial(_draw_blocks, quotas, n_shards, seed),
        "stream long, block long, shard long",
    )

    stream_offsets = np.cumsum(
        [0, *(source_sizes[name] for name in source_names)]
    ).tolist()
    streams = [
        (name, stream, stream_offsets[stream], float(targets[name]))
        for stream, name in enumerate(source_names)
    ]
    schema = "source string, stream long, start long, target double"
    streams = Lookup.measure(inline_table(spark, streams, schema), "source")
    doc_sizes = streams.attach(source_totals.attach(doc_sizes)).fillna({"target": 0.0})
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), "key", "epoch"), "key", "epoch"
    )
    # Force a sort-merge join: Spark would estimate the assignments' size from the small shard range and broadcast them.
    copies = _assign_copies_to_blocks(doc_sizes, block_words, seed).join(
        block_assignments.hint("merge"), ["stream", "block"]
    )
    return Mixture(
        corpus,
        doc_sizes,
        copies.select(
            "key", "shard", (F.row_number().over(shuffle_window) - 1).alias("position")
        ),
    )


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    targets = dict.fromkeys(weights, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[source] = min(
            Fraction(max_epochs * sizes[source]),
            budget * positive_weights[source] / remaining_weight,
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def compute_shard_draws(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each source, the start index and count of the draws assigned to ``shard``.

    Each tree node has its own seed, so shards compute identical splits at shared ancestors without coordination.
    """
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed % 2**64, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def feistel_permute(
    indices: np.ndarray, limits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(limit)`` selected by its key.

    Uses cycle walking: a Feistel network over a power-of-four domain is reapplied until the result is in range.
    """
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix_bits(mix_bits(key + round_index) + right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)


def _draw_blocks(
    quotas: np.ndarray, n_shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = np.random.SeedSequence(seed % 2**64).generate_state(len(quotas), np.uint64)
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts, counts = compute_shard_draws(quotas, n_shards, shard, seed)
            streams = np.repeat(np.arange(len(quotas)), counts)
            blocks = feistel_permute(
                concat_ranges(starts, counts), quotas[streams], keys[streams]
            )
            yield pa.record_batch(
                {
                    "stream": streams,
                    "block": blocks,
                    "shard": np.full(len(blocks), shard),
                }
            )


def _assign_copies_to_blocks(
    doc_sizes: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return ``key, epoch, stream, block`` for each copy whose middle word falls within its source's target."""
    eligible_docs = doc_sizes.where("size > 0 AND stream IS NOT NULL").withColumn(
        "ticket", F.xxhash64(F.lit(seed), "key")
    )
    return (
        add_running_total(
            eligible_docs.drop("source"), ["stream", "ticket", "key"], "size", "end"
        )
        .selectExpr("*", "explode(sequence(0L, floor(target / source_size))) AS epoch")
        .selectExpr(
            "*", "epoch * source_size + end - start - (size + 1) DIV 2 AS middle"
        )
        .where("middle < target")
        .selectExpr("key", "epoch", "stream", f"middle DIV {int(block_words)} AS block")
    )
