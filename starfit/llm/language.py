"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in training is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean over its known n-grams, using the longest n-gram length with any match. The predicted
language is the one that maximizes the likelihood of the text's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.llm.arrays import (
    PART_BYTES,
    hash_strings,
    mix_bits,
    concat_ranges,
    offsets_to_row_indices,
    is_run_start,
    split_batches,
    iter_text_slices,
    with_memory_release,
    unpack_bytes,
    configure_arrow_batch_size,
    iter_utf8_windows,
)
from starfit.llm.characters import decode_utf8_range, words
from starfit.llm.corpus import (
    collect_categories,
    ticket,
    unique_column_name,
    valid_utf8_text,
)
from starfit.operators.joins import Lookup
from starfit.runtime import inline_table

MAX_TRAINING_BYTES = 2**25
UNDETERMINED = "und"

# Feature types in backoff order: 0 for whole words, then n-gram lengths.
BACKOFF_ORDER = (0, 6, 5, 4, 3, 2, 1)

# Pseudocount for a feature unseen in a language, relative to the language with the most training text.
SMOOTHING_COUNT = 0.2

MAX_CHARACTER_BYTES = 4


@dataclass(frozen=True)
class LanguageModel:
    """Languages (most common first) and a sparse table of feature log-likelihood ratios against an unseen feature.

    ``features`` holds sorted hashes. The entries for ``features[i]`` span ``offsets[i]:offsets[i + 1]``.
    """

    languages: list[str]
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_scores: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language of ``text`` as ``lang_pred``, and a confidence from 0 to 1 as ``score``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is
        empty. Ties, such as for an unseen script, go to the most common language. Each row is scored
        independently on its full text, including duplicate rows. Existing ``lang_pred`` and ``score`` columns
        are overwritten, other columns pass through, and empty input gives empty output.
        """
        configure_arrow_batch_size(docs.sparkSession)

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in with_memory_release(batches):
                yield pa.concat_arrays(
                    [self._guess(texts[chunk]) for chunk in iter_text_slices(texts)]
                )

        prediction_col = unique_column_name(docs, "best")
        fields = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
        return (
            docs.withColumn(prediction_col, predict_udf(valid_utf8_text()))
            .withColumns(fields)
            .drop(prediction_col)
        )

    def word_scores(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return a language-by-word matrix of log frequencies, relative to that of an unseen feature."""
        scores = np.zeros((len(self.languages), len(vocabulary)))
        pending = np.arange(len(vocabulary))
        for feature_type in BACKOFF_ORDER:
            n_known = np.zeros(len(pending), np.int64)
            for word_ids, hashes in _extract_features(
                vocabulary.take(pending), feature_type
            ):
                order = np.argsort(hashes)
                feature_ids = np.searchsorted(self.features, hashes[order])
                is_known = self.features.take(feature_ids, mode="clip") == hashes[order]
                word_ids = word_ids[order[is_known]]
                feature_ids = feature_ids[is_known]
                n_known += np.bincount(word_ids, minlength=len(pending))
                n_entries = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
                entries = concat_ranges(self.offsets[feature_ids], n_entries)
                word_ids = np.repeat(word_ids, n_entries)
                flat_indices = (
                    self.entry_languages[entries].astype(np.int64) * len(vocabulary)
                    + pending[word_ids]
                )
                np.add.at(
                    scores.reshape(-1),
                    flat_indices,
                    self.entry_scores[entries].astype(float),
                )
            scores[:, pending] /= np.maximum(n_known, 1)
            pending = pending[n_known == 0]
        return scores

    def _guess(self, texts: pa.Array) -> pa.StructArray:
        tokens = words(texts)
        n_words = np.diff(tokens.text_offsets)
        predictions = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if len(self.features) and len(tokens.ids):
            rows = np.flatnonzero(n_words)
            score_matrix = self.word_scores(tokens.vocabulary)
            totals = np.array(
                [
                    np.add.reduceat(scores[tokens.ids], tokens.text_offsets[rows])
                    for scores in score_matrix
                ]
            )
            predictions[rows] = totals.argmax(axis=0)
            # Words in a text are strongly correlated, so use sqrt(n) as the effective sample size for n words.
            confidence[rows] = 1 / np.exp(
                (totals - totals.max(axis=0)) / np.sqrt(n_words[rows])
            ).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(confidence)], ["lang_pred", "score"]
        )


def fit_language_model(
    examples: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> LanguageModel:
    """Train a model on a deterministic sample of about ``max_training_bytes`` from rows of ``text, lang``.

    The byte budget is split equally across languages, with at least one text per language, and also bounds
    the model size. Rows missing a language or text are ignored, duplicate texts count once, and empty input
    gives an empty model.
    """
    spark = examples.sparkSession
    configure_arrow_batch_size(spark)
    labeled = examples.select(
        valid_utf8_text().alias("text"), F.col("lang").cast("string")
    )
    labeled = labeled.where("lang IS NOT NULL AND text != ''").withColumn(
        "ticket", ticket("text")
    )
    lang_stats = labeled.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("n_bytes"), F.min("ticket").alias("lowest")
    )
    lang_stats = sorted(
        collect_categories(lang_stats, "languages"),
        key=lambda row: (-row.n_bytes, row.lang),
    )
    sample_rates = [
        (
            row.lang,
            language_id,
            max(row.lowest, max_training_bytes / len(lang_stats) / row.n_bytes),
        )
        for language_id, row in enumerate(lang_stats)
    ]
    sample_rates = Lookup.measure(
        inline_table(spark, sample_rates, "lang string, language int, quota double"),
        "lang",
    )
    sample = (
        sample_rates.attach(labeled, "inner")
        .where("ticket <= quota")
        .select("language", "text")
        .distinct()
    )
    counts = sample.mapInArrow(
        _count_features, "language long, kind long, feature long, n long"
    )
    counts = (
        counts.groupBy("feature", "language", "kind")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    features, languages, feature_types, n = (
        column.to_numpy() for column in counts.sort_by("feature").columns
    )
    totals = np.zeros((len(lang_stats), max(BACKOFF_ORDER) + 1))
    np.add.at(totals, (languages, feature_types), n)
    scores = np.log(
        n
        / totals[languages, feature_types]
        * totals.max(axis=0, initial=1)[feature_types]
        / SMOOTHING_COUNT
    )
    is_first = is_run_start(features)
    return LanguageModel(
        [row.lang for row in lang_stats],
        features[is_first],
        np.flatnonzero(np.append(is_first, True)).astype(np.int32),
        languages.astype(np.min_scalar_type(len(lang_stats))),
        scores.astype(np.float32),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language in batch["language"].unique().to_pylist():
            tokens = words(batch["text"].filter(pc.equal(batch["language"], language)))
            word_counts = np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
            for feature_type in BACKOFF_ORDER:
                for word_ids, hashes in _extract_features(
                    tokens.vocabulary, feature_type
                ):
                    encoded = pa.array(hashes).dictionary_encode()
                    n = np.bincount(
                        encoded.indices.to_numpy(), word_counts[word_ids]
                    ).astype(np.int64)
                    labels = {
                        "language": np.full(len(n), language),
                        "kind": np.full(len(n), feature_type),
                    }
                    yield pa.record_batch(
                        labels | {"feature": encoded.dictionary, "n": n}
                    )


def _extract_features(
    vocabulary: pa.StringArray, feature_type: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash of each feature, in chunks. Words are space-padded for n-grams with n > 1."""
    if feature_type == 0:
        for chunk in iter_text_slices(vocabulary, PART_BYTES):
            yield np.arange(chunk.start, chunk.stop), hash_strings(
                vocabulary[chunk]
            ).view(np.int64)
        return
    data, offsets = unpack_bytes(
        pc.binary_join_element_wise("", vocabulary, "", " ")
        if feature_type > 1
        else vocabulary
    )
    for start, end in iter_utf8_windows(data):
        chars = decode_utf8_range(
            data, offsets, start, end + MAX_CHARACTER_BYTES * (feature_type - 1)
        )
        bounds = np.concatenate([[0], chars.text_offsets, [len(chars.code_points)]])
        word_ids = np.searchsorted(offsets, start) - 1 + offsets_to_row_indices(bounds)
        hashes = chars.code_points.astype(np.uint64)
        for shift in range(1, feature_type):
            hashes = mix_bits(hashes[:-1]) + chars.code_points[shift:]
        n_in_window = min(len(hashes), np.searchsorted(chars.byte_offsets, end - start))
        within_word = np.flatnonzero(
            word_ids[:n_in_window] == word_ids[feature_type - 1 :][:n_in_window]
        )
        yield word_ids[within_word], mix_bits(hashes[within_word]).view(np.int64)
