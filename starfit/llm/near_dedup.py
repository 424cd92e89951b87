"""Near-duplicate detection: group documents by the Jaccard similarity of their word shingles.

Unrelated texts are all at a distance of about 1 from any pivot, so pivots alone cannot partition a
corpus. The metric-space join (:mod:`metric_join`) therefore starts from candidate regions, built from
signatures so that any two linked documents share a region. Signatures are used only for candidate
generation and never determine a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starfit.collaborative.components import connected_components
from starfit.llm.arrays import split_batches, configure_arrow_batch_size
from starfit.llm.corpus import Corpus
from starfit.llm.hot_values import find_hot_values
from starfit.llm.metric_join import SHINGLES_PER_TASK, join_regions
from starfit.llm.shingles import iter_shingle_sets, signatures
from starfit.operators.joins import Lookup
from starfit.operators.skew import NO_SKEW
from starfit.runtime import materialize, materialize_columns

SET_SCHEMA = "key long, copies long, size long, regions array<long>, shingles binary"
SKETCH_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "signatures": pa.list_(
            pa.struct({"n_spare": pa.int32(), "hashes": pa.list_(pa.int64())})
        ),
    }
)


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    task_shingles: int = SHINGLES_PER_TASK,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document in ``doc_id, text``.

    Two documents are linked if their sets of ``width``-word shingles (see :func:`iter_shingle_sets`) have
    a Jaccard similarity of at least ``threshold``. ``component_id`` is the smallest id in the connected
    component. No link is missed at any text length; only a 64-bit shingle hash collision could affect
    a similarity. ``count_links`` adds ``n_links``, the number of direct neighbours, at the cost of
    comparing documents that are already known to be connected.

    A text that is null or has no words has no shingles and no links. Duplicate rows count as one document
    and a null id sorts last (see :class:`Corpus`), other columns are ignored, and empty input gives empty
    output. ``task_shingles`` bounds per-task memory and does not affect the result.
    """
    corpus = Corpus.of(docs)
    groups = _find_duplicate_groups(
        corpus, width, threshold, task_shingles, count_links
    )
    groups = corpus.with_ids(groups, doc_id="key", component_id="first")
    return groups.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, with all columns unchanged."""
    corpus = Corpus.of(docs)
    return corpus.without(
        _find_duplicate_groups(corpus, width, threshold, task_shingles).where(
            "key != first"
        )
    )


def _find_duplicate_groups(
    corpus: Corpus,
    width: int,
    threshold: float,
    task_shingles: int,
    count_links: bool = False,
) -> DataFrame:
    """Return ``key, size, first, n_links``. Identical sets are deduplicated to the lowest key (``original``) before the join."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )
    configure_arrow_batch_size(corpus.rows.sparkSession)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sketches = corpus.texts.mapInArrow(
        partial(_compute_sketches, width, exact_threshold),
        from_arrow_schema(SKETCH_SCHEMA),
    )
    sketches = materialize_columns(sketches)
    by_digest = sketches.where("size > 0").groupBy("digest")
    distinct_sets = by_digest.agg(
        F.min("key").alias("original"), F.count("*").alias("copies")
    )
    sketches = Lookup.build(distinct_sets.where("copies > 1"), "digest").attach(
        sketches
    )
    sketches = sketches.withColumn("original", F.coalesce("original", "key")).fillna(
        {"copies": 1}
    )

    candidates = Lookup.build(
        _assign_candidate_regions(sketches.where("key = original")), "key"
    )
    texts = candidates.attach(corpus.texts, "inner", NO_SKEW)
    sets = texts.mapInArrow(partial(_add_shingle_sets, width), SET_SCHEMA)
    links = materialize(
        join_regions(
            materialize_columns(sets), exact_threshold, task_shingles, count_links
        )
    )

    labels = connected_components(links.selectExpr("key AS a", "root AS b"))
    representatives = Lookup.build(
        labels.groupBy("label").agg(F.min("vertex").alias("first")), "label"
    )
    degrees = links.groupBy(F.col("key").alias("vertex")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = (
        representatives.attach(labels).drop("label").join(degrees, "vertex", "left")
    )
    components = Lookup.build(components, "vertex").keyed_as("original")
    return components.attach(sketches.drop("signatures")).selectExpr(
        "key",
        "size",
        "coalesce(first, original) AS first",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )


def _assign_candidate_regions(sketches: DataFrame) -> DataFrame:
    """Return ``key, copies, size, regions`` for documents that may have a link.

    Documents that share a signature are assigned to a region identified by one of their keys. Each
    document skips its ``n_spare`` most frequent signatures so that boilerplate does not create oversized regions.
    """
    signature_lists = sketches.selectExpr("key", "inline(signatures)")
    doc_signatures = signature_lists.selectExpr(
        "key", "n_spare", "explode(hashes) AS signature"
    )
    n_signatures = signature_lists.selectExpr("coalesce(sum(size(hashes)), 0)").first()[
        0
    ]
    hot_signatures = find_hot_values(
        doc_signatures, "signature", n_signatures, F.min("key").alias("hot_region")
    )
    signature_window = Window.partitionBy(
        "signature", F.expr("IF(place IS NULL, NULL, key)")
    )
    frequency_window = Window.partitionBy("key", "n_spare").orderBy(
        F.asc_nulls_last("place"), F.desc("n"), "signature"
    )
    memberships = (
        doc_signatures.join(hot_signatures, "signature", "left")
        .withColumns(
            {
                "n": F.count("*").over(signature_window),
                "region": F.coalesce("hot_region", F.min("key").over(signature_window)),
            }
        )
        .where("n > 1 OR place IS NOT NULL")
        .withColumn("commonness", F.row_number().over(frequency_window))
        .where("commonness > n_spare")
        .select("key", "region")
        .distinct()
    )
    regions = (
        _merged(materialize(memberships))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
    )
    return sketches.select("key", "copies", "size").join(regions, "key")


def _merged(memberships: DataFrame) -> DataFrame:
    """Merge each region into the one that is largest for a majority of its members, to avoid repeated comparisons."""
    with_sizes = Lookup.build(memberships.groupBy("region").count(), "region").attach(
        memberships, "inner"
    )
    largest_region = F.max(F.struct("count", "region")).over(Window.partitionBy("key"))[
        "region"
    ]
    votes = (
        with_sizes.withColumn("host", largest_region)
        .groupBy("region", "count", "host")
        .agg(F.count("*").alias("votes"))
    )
    merge_targets = Lookup.build(
        votes.where("2 * votes > count AND host != region").select("region", "host"),
        "region",
    )
    return merge_targets.attach(memberships).selectExpr(
        "key", "coalesce(host, region) AS region"
    )


def _compute_sketches(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = list(iter_shingle_sets(batch["text"], width))
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        signature_lists = [list(signatures(shingles, threshold)) for shingles in sets]
        yield pa.record_batch(
            [batch["key"], sizes, digests, signature_lists], schema=SKETCH_SCHEMA
        )


def _add_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        packed = pa.array(
            [
                shingles.tobytes()
                for shingles in iter_shingle_sets(batch["text"], width)
            ],
            pa.binary(),
        )
        yield batch.drop_columns("text").append_column("shingles", packed)
