"""Remove substrings that already occur in an earlier document, using a partitioned suffix array.

One shuffle partitions all suffixes into buckets by the anchor of their leading bytes (:mod:`fragments`),
so suffixes with a common prefix are co-located. Each bucket sorts its suffixes by bucket-pointer
refinement (:mod:`suffix_buckets`) and finds the first document that contains each window. Fragments are
shuffled as compressed payloads, and duplicates within a task are resolved before the shuffle.

If a corpus has more buckets than one shuffle can address, its payloads go through several shuffles. Its
anchors are then processed in the same number of waves, so that each fragment is still stored on disk
only about once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starfit.llm import fragments
from starfit.llm.arrays import (
    iter_bounded_slices,
    byte_ngrams,
    concat_ranges,
    is_run_start,
    with_memory_release,
    unpack_bytes,
    configure_arrow_batch_size,
)
from starfit.llm.corpus import Corpus, ticket
from starfit.llm.fragments import Fragments
from starfit.llm.suffix_buckets import sort_suffixes
from starfit.operators.joins import Lookup
from starfit.operators.skew import NO_SKEW
from starfit.runtime import materialize, materialize_columns, union_all

# Bytes of input text per bucket; the resulting fragments are about four times as large.
BUCKET_BYTES = 2**22
# Bytes of fragments per routing batch and per sort batch.
ROUTING_BATCH_BYTES = 2**24
SORT_BATCH_BYTES = 2**19
# Maximum number of destination addresses per shuffle, which keeps payloads large at any scale.
FAN_OUT = 2**11

# An anchor is hot if it would fill about an eighth of a bucket, which corresponds to this many hits in the sample.
HOT_SAMPLE_HITS = 16
MAX_HOT_ANCHORS = 2**20

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

PAYLOAD_SCHEMA = pa.schema(
    {"address": pa.int64(), "places": pa.binary(), "texts": pa.binary()}
)
SPAN_SCHEMA = pa.schema({"key": pa.int64(), "start": pa.int64(), "end": pa.int64()})


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Deduplicate substrings across ``doc_id, text`` and return ``doc_id, n_bytes, spans, kept`` per document.

    A UTF-8 byte is removed if it is part of a substring of ``min_bytes`` that also occurs in the original
    text of a document with a smaller id. ``spans`` lists the maximal removed ranges as ``start, end``
    (end exclusive), and ``kept`` holds the remaining bytes, which may be cut in the middle of a character.

    Duplicates within a single document are retained. A null text is treated as empty, and texts may have
    any length. Duplicate rows count as one document and a null id sorts last (see :class:`Corpus`), other
    columns are ignored, and empty input gives empty output. ``bucket_bytes`` and ``fan_out`` do not
    affect the result.

    While running, this enables ``SHUFFLE_CLEANUP_CONFIG_KEY`` for the whole session. Other queries that
    finish in the meantime also have their shuffle files deleted, and must recompute them if reused.
    """
    if not 1 <= min_bytes <= fragments.MAX_WINDOW or bucket_bytes < 1 or fan_out < 2:
        raise ValueError(
            f"Need 1 <= min_bytes <= {fragments.MAX_WINDOW}, bucket_bytes >= 1 and fan_out >= 2."
        )
    configure_arrow_batch_size(docs.sparkSession)
    corpus = Corpus.of(docs)
    texts = corpus.texts.withColumn("text", F.col("text").cast("binary"))
    n_bytes = texts.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    hot_routes = _find_hot_routes(texts, min_bytes, bucket_bytes)
    n_buckets = n_bytes // bucket_bytes + 1
    n_waves = len(_compute_shuffle_strides(n_buckets, fan_out))
    plans = [
        _WavePlan(min_bytes, ceil(n_buckets / n_waves), hot_routes, wave, n_waves)
        for wave in range(n_waves)
    ]
    spans = union_all(
        _materialize_and_clean_shuffles(_find_duplicate_spans(texts, plan, fan_out))
        for plan in plans
    )

    with_spans = Lookup.build(_merge_overlapping_spans(spans), "key").attach(
        texts, "left", NO_SKEW
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    deduplicated_text = F.arrow_udf(_remove_spans, "binary")(
        "text", "spans.start", "spans.end"
    )
    return corpus.with_ids(with_spans, doc_id="key").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        deduplicated_text.alias("kept"),
    )


@dataclass(frozen=True)
class _WavePlan:
    """Settings and task logic for one wave.

    An address covers ``stride`` buckets. A payload with null ``texts`` is already resolved: it lists
    occurrences that are known to be duplicates.
    """

    window: int
    n_buckets: int
    hot: np.ndarray
    wave: int
    n_waves: int

    def send(
        self, stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into fragments and partition this wave's fragments into payloads."""
        buffered, buffered_bytes = [], 0
        for batch in with_memory_release(batches):
            for frags in map(
                self._own,
                fragments.split_into_fragments(
                    batch["key"].to_numpy(), batch["text"], self.window, self.hot
                ),
            ):
                buffered.append(frags)
                buffered_bytes += int(frags.places["size"].sum())
                if buffered_bytes >= ROUTING_BATCH_BYTES:
                    yield self.deal(Fragments.concatenate(buffered), stride)
                    buffered, buffered_bytes = [], 0
        if buffered_bytes:
            yield self.deal(Fragments.concatenate(buffered), stride)

    def relay(self, payloads: pa.Table, stride: int) -> pa.Table:
        """Repartition the payloads of one address into finer-grained addresses."""
        resolved, frags = _unpack_payloads(payloads.sort_by("places"))
        repartitioned = [] if frags is None else [self.deal(frags, stride)]
        return pa.Table.from_batches(
            [
                *resolved.select(PAYLOAD_SCHEMA.names)
                .cast(PAYLOAD_SCHEMA)
                .to_batches(),
                *repartitioned,
            ]
        )

    def deal(self, frags: Fragments, stride: int) -> pa.RecordBatch:
        """Build one payload per address, plus one for fragments that also occur under a lower key in this batch."""
        distinct, ids = frags.distinct()
        is_duplicate = frags.places["key"] > distinct.places["key"][ids]
        addresses = distinct.routes() % self.n_buckets // stride
        rows = np.flatnonzero(~is_duplicate)
        rows = rows[np.argsort(addresses[ids[rows]] << 32 | ids[rows])]
        occurrences, ids = frags.places.take(rows), ids[rows]
        occurrences["is_new"] = is_new = is_run_start(ids)
        data, offsets = unpack_bytes(distinct.texts.take(ids[is_new]))
        address_starts = np.flatnonzero(is_run_start(addresses[ids]))
        partitions = np.split(occurrences, address_starts[1:]), np.split(
            data, offsets[np.cumsum(is_new)[address_starts[1:]] - 1]
        )
        payloads = [
            (
                address,
                fragments.serialize_occurrences(address_occurrences),
                fragments.compress(text),
            )
            for address, address_occurrences, text in zip(
                addresses[ids[address_starts]], *partitions
            )
        ]
        if len(duplicates := frags.places.compress(is_duplicate)):
            payloads.append(
                (
                    -1 - duplicates["key"][0] % self.n_buckets,
                    fragments.serialize_occurrences(duplicates),
                    None,
                )
            )
        return pa.record_batch(list(map(list, zip(*payloads))), schema=PAYLOAD_SCHEMA)

    def repeats(self, payloads: pa.Table) -> pa.Table:
        """Return the duplicate spans found in one bucket."""
        resolved, frags = _unpack_payloads(payloads)
        spans = [SPAN_SCHEMA.empty_table()]
        for occurrences in map(fragments.unpack_places, resolved["places"].to_pylist()):
            spans.append(
                _merge_consecutive_spans(
                    occurrences["key"],
                    occurrences["start"],
                    occurrences["start"] + occurrences["size"],
                )
            )
        if frags is not None:
            spans.extend(self._repeated_windows(frags))
        return pa.concat_tables(spans)

    def _own(self, frags: Fragments) -> Fragments:
        """Filter to this wave's fragments. A route's high bits select its wave, leaving the low bits for its bucket."""
        if self.n_waves == 1:
            return frags
        is_in_wave = (frags.routes() >> 48) % self.n_waves == self.wave
        return Fragments(
            frags.places.compress(is_in_wave), frags.texts.filter(is_in_wave)
        )

    def _repeated_windows(self, frags: Fragments) -> Iterator[pa.Table]:
        distinct, ids = frags.distinct()
        keys = np.ascontiguousarray(frags.places["key"])
        max_keys = distinct.places["key"].copy()
        np.maximum.at(max_keys, ids, keys)
        candidates = np.flatnonzero(self._may_repeat(distinct, max_keys))
        n_batches = ceil(distinct.places["size"][candidates].sum() / SORT_BATCH_BYTES)
        batch_ids = np.full(len(max_keys), -1)
        routes = Fragments(
            distinct.places.take(candidates), distinct.texts.take(candidates)
        ).routes()
        batch_ids[candidates] = routes // self.n_buckets % max(n_batches, 1)

        for batch_id in np.unique(batch_ids[candidates]):
            fragment_ids = np.flatnonzero(batch_ids == batch_id)
            rows = np.flatnonzero(batch_ids[ids] == batch_id)
            data, offsets = unpack_bytes(distinct.texts.take(fragment_ids))
            n_windows = np.diff(offsets) - self.window + 1
            _, pointers = sort_suffixes(data, self.window)
            min_keys = np.full(len(data), np.iinfo(np.int64).max)
            window_keys = np.repeat(distinct.places["key"][fragment_ids], n_windows)
            np.minimum.at(
                min_keys, pointers[concat_ranges(offsets[:-1], n_windows)], window_keys
            )
            min_keys = min_keys[pointers]

            local_ids = np.searchsorted(fragment_ids, ids[rows])
            for chunk in iter_bounded_slices(n_windows[local_ids], SORT_BATCH_BYTES):
                counts = n_windows[local_ids[chunk]]
                window_keys = np.repeat(keys[rows[chunk]], counts)
                is_duplicate = (
                    window_keys
                    > min_keys[concat_ranges(offsets[local_ids[chunk]], counts)]
                )
                starts = concat_ranges(frags.places["start"][rows[chunk]], counts)[
                    is_duplicate
                ]
                yield _merge_consecutive_spans(
                    window_keys[is_duplicate], starts, starts + self.window
                )

    def _may_repeat(self, distinct: Fragments, max_keys: np.ndarray) -> np.ndarray:
        """Return a mask that is False for fragments that cannot share a window with another document.

        Those fragments do not need to be sorted. The check relies on every window containing its anchor's
        leading bytes, with at least half of its remaining bytes on one side of them.
        """
        anchor_width = fragments.anchor_widths(self.window)[0]
        context_width = (self.window - anchor_width + 1) // 2
        data, offsets = unpack_bytes(distinct.texts)
        ngrams = byte_ngrams(data)
        is_candidate = np.zeros(len(max_keys), bool)
        for starts in (
            distinct.places["anchor"] - context_width,
            distinct.places["anchor"],
        ):
            rows = np.flatnonzero(
                (starts >= 0)
                & (starts <= distinct.places["size"] - anchor_width - context_width)
            )
            hashes = fragments.hash_substrings(
                ngrams, offsets[rows] + starts[rows], anchor_width + context_width
            )
            groups = pa.array(hashes).dictionary_encode().indices.to_numpy()
            group_min = np.full(len(rows), np.iinfo(np.int64).max)
            group_max = np.full(len(rows), np.iinfo(np.int64).min)
            np.minimum.at(group_min, groups, distinct.places["key"][rows])
            np.maximum.at(group_max, groups, max_keys[rows])
            is_candidate[rows] |= (group_min < group_max)[groups]
        return is_candidate


def _find_hot_routes(texts: DataFrame, window: int, bucket_bytes: int) -> np.ndarray:
    """Detect hot anchors from a sample and return their routes. They only affect how windows are routed."""
    sample = materialize(
        texts.where(ticket("key") < HOT_SAMPLE_HITS * 2 * window / bucket_bytes)
    )
    hot_routes = np.zeros(0, np.int64)

    def compute_routes(
        known_hot_routes: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frags in fragments.split_into_fragments(
                batch["key"].to_numpy(), batch["text"], window, known_hot_routes
            ):
                yield pa.record_batch({"route": frags.routes()})

    for _ in fragments.anchor_widths(window)[1:]:
        counts = (
            sample.mapInArrow(partial(compute_routes, hot_routes), "route long")
            .groupBy("route")
            .count()
        )
        top_routes = (
            counts.where(f"count >= {HOT_SAMPLE_HITS}")
            .orderBy(F.desc("count"), "route")
            .limit(MAX_HOT_ANCHORS)
        )
        hot_routes = np.union1d(hot_routes, top_routes.toArrow()["route"].to_numpy())
    return hot_routes


def _compute_shuffle_strides(n_buckets: int, fan_out: int) -> list[int]:
    """Return the number of buckets per address for each shuffle, decreasing to 1 for the last."""
    strides = [1]
    while strides[0] * fan_out < n_buckets:
        strides.insert(0, strides[0] * fan_out)
    return strides


def _find_duplicate_spans(texts: DataFrame, plan: _WavePlan, fan_out: int) -> DataFrame:
    """Return ``key, start, end`` for the duplicate spans found in one wave. Spans may overlap."""
    strides = _compute_shuffle_strides(plan.n_buckets, fan_out)
    # Sort by key so that a retried task produces identical payloads.
    sorted_texts = texts.sortWithinPartitions("key")
    payloads = sorted_texts.mapInArrow(
        partial(plan.send, strides[0]), from_arrow_schema(PAYLOAD_SCHEMA)
    )
    for stride, next_stride in pairwise(strides):
        payloads = _reshuffle_payloads(payloads, plan, stride, next_stride)
    return payloads.groupBy("address").applyInArrow(
        lambda bucket: plan.repeats(bucket), from_arrow_schema(SPAN_SCHEMA)
    )


def _materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately instead of at garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        return materialize_columns(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _reshuffle_payloads(
    payloads: DataFrame, plan: _WavePlan, stride: int, next_stride: int
) -> DataFrame:
    """Salt each address into as many groups as it has buckets, and repartition their fragments by ``next_stride``."""
    salted = payloads.withColumn(
        "share", F.pmod(F.xxhash64("places"), F.lit(stride))
    ).groupBy("address", "share")
    return salted.applyInArrow(
        lambda group: plan.relay(group, next_stride), payloads.schema
    )


def _unpack_payloads(payloads: pa.Table) -> tuple[pa.Table, Fragments | None]:
    """Return the resolved payloads and the fragments deserialized from the rest."""
    unresolved = payloads.filter(payloads["texts"].is_valid())
    unpacked = list(
        map(
            Fragments.unpack,
            unresolved["places"].to_pylist(),
            unresolved["texts"].to_pylist(),
        )
    )
    return payloads.filter(payloads["texts"].is_null()), (
        Fragments.concatenate(unpacked) if unpacked else None
    )


def _merge_consecutive_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Merge each span into the preceding one if it has the same key and extends it."""
    is_first = is_run_start(keys)
    is_first[1:] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    return pa.table(
        [keys[is_first], starts[is_first], ends[np.roll(is_first, -1)]],
        schema=SPAN_SCHEMA,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Return ``key, spans`` with each document's spans sorted, and adjacent or overlapping spans merged."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("reach", F.max("end").over(preceding_rows))
        .groupBy("key")
        .agg(
            F.expr(
                "sort_array(collect_list(IF(start <= reach, NULL, start))) AS start"
            ),
            F.expr(
                "array_append(sort_array(collect_list(IF(start > reach, reach, NULL))), max(end)) AS end"
            ),
        )
    )
    return merged.select("key", F.arrays_zip("start", "end").alias("spans"))


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
    remaining = (
        b"".join(text[a:b] for a, b in zip([0, *span_ends], [*span_starts, None]))
        for text, span_starts, span_ends in rows
    )
    return pa.array(remaining, pa.binary())
