"""Detect toxic passages as the maximum-scoring segments of a text's word log-odds.

A word's log-odds compare its document frequency in toxic and clean examples, under a Dirichlet prior
centred on the words with the same stem. A linear scan finds every maximal segment (:mod:`segments`).
In clean text of ``n`` words, about ``rate * n * exp(-decay * s)`` segments score ``s`` or more
(Karlin and Altschul, 1990), which gives each segment a p-value. A text's score is a logistic function of the
evidence from its significant passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starfit.llm.arrays import (
    mix_bits,
    offsets_to_row_indices,
    is_run_start,
    split_batches,
    iter_text_slices,
    with_memory_release,
    configure_arrow_batch_size,
)
from starfit.llm.characters import words
from starfit.llm.corpus import Corpus, ticket, unique_column_name, valid_utf8_text
from starfit.llm.segments import find_maximal_segments
from starfit.llm.shingles import iter_shingle_sets
from starfit.operators.joins import Lookup
from starfit.runtime import (
    materialize,
    materialize_columns,
    materialize_with_aggregates,
)

MAX_TRAINING_BYTES = 2**30

STEM_LENGTH = 5
# The weight of the Dirichlet priors, as a pseudo-count of examples.
PRIOR_WEIGHT = 1.0
# Words and stems with smaller absolute log-odds count as uninformative, even if statistically significant.
MIN_LOG_ODDS = 1.5
# The minimum penalty for an uninformative word in a passage, which keeps passages short.
MIN_GAP_COST = 0.05
SIGNIFICANCE_LEVEL = 0.05

# The number of MinHash bands, of two hashes each. Examples that match in any band are deduplicated for training.
NEAR_DUPLICATE_HASHES = 4

SEGMENT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
)
SCAN_TYPE = pa.struct({"n_words": pa.int64(), "segments": pa.list_(SEGMENT_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """``term, log_odds`` tables of informative words and stems, default log-odds for other words, and calibration."""

    words: pa.Table
    stems: pa.Table
    ordinary: float
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and its significant ``passages``.

        A passage is ``start, end, log_odds, p_value``, with zero-based character offsets and an exclusive end.
        Every row is scanned in full and independently, including duplicates. A text that is null, empty or has
        no informative words gets the lowest score. Existing ``score`` and ``passages`` columns are overwritten,
        other columns pass through, and empty input gives empty output.
        """
        scan_col = unique_column_name(docs, "scan")
        passages = self._passages(F.col(scan_col))
        significant = F.filter(
            passages, lambda passage: passage.p_value <= SIGNIFICANCE_LEVEL
        )
        new_columns = {"score": self._chance(passages), "passages": significant}
        return self._scanned(docs, scan_col).withColumns(new_columns).drop(scan_col)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose :meth:`score` is strictly below ``threshold``, with all columns unchanged.

        Duplicate rows are kept or dropped together, and empty input gives empty output.
        """
        scan_col = unique_column_name(docs, "scan")
        return (
            self._scanned(docs, scan_col)
            .where(self._chance(self._passages(F.col(scan_col))) < threshold)
            .drop(scan_col)
        )

    def _scanned(self, docs: DataFrame, output_col: str) -> DataFrame:
        configure_arrow_batch_size(docs.sparkSession)

        @F.arrow_udf(from_arrow_type(SCAN_TYPE))
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in with_memory_release(batches):
                yield pa.array(
                    [
                        row
                        for part in iter_text_slices(texts)
                        for row in self._scan(texts[part])
                    ],
                    SCAN_TYPE,
                )

        # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each use of the result.
        return docs.withColumn(output_col, scan.asNondeterministic()(valid_utf8_text()))

    def _scan(self, texts: pa.Array) -> Iterator[tuple[int, list]]:
        tokens = words(texts)
        stems = pc.utf8_slice_codeunits(tokens.vocabulary, 0, STEM_LENGTH)
        word_log_odds = self.words["log_odds"].take(
            pc.index_in(tokens.vocabulary, self.words["term"])
        )
        stem_log_odds = self.stems["log_odds"].take(
            pc.index_in(stems, self.stems["term"])
        )
        scores = pc.coalesce(word_log_odds, stem_log_odds, self.ordinary).to_numpy()[
            tokens.ids
        ]
        for start, end in zip(tokens.text_offsets[:-1], tokens.text_offsets[1:]):
            segments = find_maximal_segments(scores[start:end])
            yield end - start, [
                (tokens.starts[start + a], tokens.ends[start + b], total)
                for a, b, total in segments
            ]

    def _passages(self, scan: Column) -> Column:
        def with_p_value(segment: Column) -> Column:
            expected_count = (
                self.rate * scan.n_words * F.exp(-self.decay * segment.log_odds)
            )
            return segment.withField(
                "p_value", F.greatest(-F.expm1(-expected_count), F.lit(1e-300))
            )

        return F.transform(scan.segments, with_p_value)

    def _chance(self, passages: Column) -> Column:
        return 1 / (1 + F.exp(-self.intercept - self.slope * _evidence_score(passages)))


def fit_toxicity(
    examples: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> ToxicityModel:
    """Fit a model on a deterministic sample of about ``max_training_bytes`` from ``doc_id, text, toxic`` rows.

    The sample is materialized once for all passes. It bounds the size of the model, which keeps only informative
    words and stems. Unlabelled rows are ignored. Exact and near duplicates count once, so that a frequently copied
    toxic text does not bias its harmless words. Without toxic examples, the model classifies nothing as toxic.
    """
    configure_arrow_batch_size(examples.sparkSession)
    labelled = examples.select(
        "doc_id", valid_utf8_text().alias("text"), F.col("toxic").cast("boolean")
    )
    labelled = labelled.dropna(subset="toxic")
    n_bytes = labelled.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    raw_sample = materialize_columns(
        labelled.where(ticket("doc_id", "text") * n_bytes < max_training_bytes)
    )
    sample = _drop_near_duplicates(Corpus.of(raw_sample))
    model = _fit_lexicon(sample)

    summed_log_odds = "aggregate(scan.segments.log_odds, 0D, (a, b) -> a + b)"
    scans, (n_words, n_segments, total_log_odds) = materialize_with_aggregates(
        model._scanned(sample, "scan").select("toxic", "scan"),
        [
            f"coalesce(sum(IF(toxic, 0, {expr})), 0)"
            for expr in ("scan.n_words", "size(scan.segments)", summed_log_odds)
        ],
    )
    # Add one pseudo-segment with the theoretical mean log-odds to keep both estimates positive.
    model = replace(
        model,
        rate=(n_segments + 1) / (n_words + 1),
        decay=(n_segments + 1) / (total_log_odds + 1),
    )
    evidence_bins = scans.groupBy(
        F.round(_evidence_score(model._passages(F.col("scan"))), 2)
    ).agg(F.count_if("toxic"), F.count("*"))
    intercept, slope = _fit_logistic(
        np.array(sorted(evidence_bins.collect()), float).reshape(-1, 3)
    )
    return replace(model, intercept=intercept, slope=slope)


def _evidence_score(passages: Column) -> Column:
    """Return ``log1p`` of the total surprisal of the significant passages, or of the highest if none is significant."""
    surprisals = F.transform(passages, lambda passage: -F.log(passage.p_value))
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -log(SIGNIFICANCE_LEVEL)
    )
    total = F.aggregate(significant, F.lit(0.0), lambda acc, surprisal: acc + surprisal)
    return F.log1p(F.greatest(total, F.array_max(surprisals)))


def _drop_near_duplicates(corpus: Corpus) -> DataFrame:
    def compute_band_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        multipliers = (
            mix_bits(np.arange(1, 2 * NEAR_DUPLICATE_HASHES + 1, dtype=np.uint64))[
                :, None
            ]
            | 1
        )
        for batch in split_batches(batches):
            min_hashes = [
                (multipliers * shingles).min(axis=1, initial=2**64 - 1)
                for shingles in iter_shingle_sets(batch["text"], 5)
            ]
            band_hashes = np.reshape(min_hashes, (-1, 2)).sum(axis=1).view(np.int64)
            rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(batch)), NEAR_DUPLICATE_HASHES)
            )
            yield rows.append_column("family", pa.array(band_hashes))

    bands = materialize(
        corpus.select("toxic", "text").mapInArrow(
            compute_band_hashes, "key long, toxic boolean, family long"
        )
    )
    buckets = bands.groupBy("family", "toxic").agg(
        F.min("key").alias("first"), F.count("*").alias("n")
    )
    duplicates = (
        Lookup.build(buckets.where("n > 1"), "family", "toxic")
        .attach(bands, "inner")
        .where("key > first")
    )
    return corpus.without(duplicates.select("key").distinct())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch, over all texts and over the toxic ones."""
    for batch in split_batches(batches):
        tokens = words(batch["text"])
        occurrences = np.sort(
            offsets_to_row_indices(tokens.text_offsets) << 32 | tokens.ids
        )
        text_indices, term_ids = np.divmod(
            occurrences[is_run_start(occurrences)], 2**32
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        n, n_toxic = (
            np.bincount(ids, minlength=len(tokens.vocabulary))
            for ids in (term_ids, term_ids[is_toxic])
        )
        yield pa.record_batch({"term": tokens.vocabulary, "n": n, "n_toxic": n_toxic})


def _fit_lexicon(sample: DataFrame) -> ToxicityModel:
    counts = sample.select("text", "toxic").mapInArrow(
        _count_document_frequencies, "term string, n long, n_toxic long"
    )
    counts, (n_terms, n, n_toxic) = materialize_with_aggregates(
        counts.groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
        ),
        ["count(1)", "coalesce(sum(n), 0)", "coalesce(sum(n_toxic), 0)"],
    )
    base_rate = (n_toxic + 0.5) / (n + 1)

    def log_odds(toxic_rate: Column) -> Column:
        return F.log(toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate)

    def with_posterior(df: DataFrame, prior: Column) -> DataFrame:
        """Add the posterior toxic rate ``share``, and flag strong terms that are significant despite multiple testing."""
        toxic_rate = (F.col("n_toxic") + PRIOR_WEIGHT * prior) / (
            F.col("n") + PRIOR_WEIGHT
        )
        classes = ("n_toxic", base_rate), ("(n - n_toxic)", 1 - base_rate)
        log_likelihood_ratio = F.expr(
            " + ".join(
                f"IF({k} > 0, {k} * ln({k} / n / {p!r}D), 0)" for k, p in classes
            )
        )
        is_informative = (log_likelihood_ratio >= log(n_terms + 1)) & (
            F.abs(log_odds(toxic_rate)) >= MIN_LOG_ODDS
        )
        return df.withColumns({"share": toxic_rate, "is_telling": is_informative})

    # Weight a stem's words equally, since the stem is the fallback for rare and unseen words.
    counts = counts.withColumn("stem", F.substring("term", 1, STEM_LENGTH))
    stems = counts.groupBy("stem").agg(
        F.count("*").alias("n"), F.expr("round(sum(n_toxic / n), 9) AS n_toxic")
    )
    stems = Lookup.build(
        with_posterior(stems, F.lit(base_rate))
        .where("is_telling")
        .selectExpr("stem", "share AS prior"),
        "stem",
    )
    lexicon = with_posterior(
        stems.attach(counts), F.coalesce("prior", F.lit(base_rate))
    ).where("is_telling OR prior IS NOT NULL")
    lexicon = lexicon.select(
        "term", log_odds(F.col("share")).alias("log_odds"), "n", "n_toxic"
    ).toArrow()

    n_other = n - lexicon["n"].to_numpy().sum()
    n_other_toxic = n_toxic - lexicon["n_toxic"].to_numpy().sum()
    default_log_odds = log(
        (n_other_toxic + 0.5)
        / (n_other - n_other_toxic + 0.5)
        * (1 - base_rate)
        / base_rate
    )
    stem_log_odds = stems.rows.select(
        F.col("stem").alias("term"), log_odds(F.col("prior")).alias("log_odds")
    ).toArrow()
    return ToxicityModel(
        lexicon.select(["term", "log_odds"]),
        stem_log_odds,
        min(default_log_odds, -MIN_GAP_COST),
    )


def _fit_logistic(evidence_bins: np.ndarray) -> tuple[float, float]:
    """Fit an intercept and slope to rows of evidence, toxic count and total count, using bounded Newton steps.

    One clean pseudo-example with zero evidence and a weak ridge penalty keep the fit finite on any input.
    """
    evidence, n_toxic, n = np.vstack([evidence_bins, [0, 0, 1]]).T
    features = np.stack([np.ones(len(n)), evidence])
    weights = np.zeros(2)
    ridge = 0.01
    for _ in range(200):
        probability = 1 / (1 + np.exp(-weights @ features))
        hessian = (
            features * n * probability * (1 - probability)
        ) @ features.T + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (n_toxic - n * probability) - ridge * weights
        )
        weights += step / max(1.0, 2 * np.abs(step).max())
    return float(weights[0]), float(weights[1])
