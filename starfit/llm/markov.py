"""Character-level Markov models of random strings and ordinary identifiers, scored by log-likelihood ratio.

Each model predicts a character from the previous two. Witten-Bell smoothing interpolates with shorter
contexts, weighted by the number of distinct characters seen after the longer one (Witten and Bell, 1991).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.llm.arrays import split_batches, unpack_bytes, configure_arrow_batch_size

ALPHABET = ascii_letters + digits + "+/_-"

# Two special symbols: start-of-string padding, and a placeholder for any byte outside the alphabet.
START, FOREIGN = len(ALPHABET), len(ALPHABET) + 1
N_SYMBOLS = len(ALPHABET) + 2
BYTE_TO_SYMBOL = np.array(
    [ALPHABET.index(c) if c in ALPHABET else FOREIGN for c in map(chr, range(256))],
    np.uint8,
)

ORDER = 2
N_GRAMS = N_SYMBOLS ** (ORDER + 1)

# Clip each character's contribution to this many nats so that one outlier cannot dominate a string's score.
MAX_CHAR_LOG_RATIO = 3.0


@dataclass(frozen=True)
class CharacterModels:
    """Lookup table of ``log(P_random / P_ordinary)`` for every character in every context."""

    evidence: np.ndarray

    def log_ratios(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio: positive if it looks random, and 0 if it is empty."""
        ngrams, offsets = _encode_ngrams(strings)
        ratios = np.zeros(len(strings))
        non_empty = np.flatnonzero(np.diff(offsets))
        ratios[non_empty] = np.add.reduceat(self.evidence[ngrams], offsets[non_empty])
        return ratios


def fit_character_models(samples: DataFrame) -> CharacterModels:
    """Fit both models on rows of ``text, is_random``. Only a fixed-size count table is collected to the driver.

    Rows with a null in either column are dropped, other columns are ignored, and duplicate rows are
    all counted. With no samples, every ratio is 0.
    """
    configure_arrow_batch_size(samples.sparkSession)
    labelled = samples.select("text", F.col("is_random").cast("boolean")).dropna()
    sparse_counts = (
        labelled.mapInArrow(_count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    counts = np.zeros(2 * N_GRAMS)
    counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    log_p_ordinary, log_p_random = (
        np.log(
            _conditional_probabilities(class_counts.reshape([N_SYMBOLS] * (ORDER + 1)))
        )
        for class_counts in np.split(counts, 2)
    )
    return CharacterModels(
        (log_p_random - log_p_ordinary)
        .clip(-MAX_CHAR_LOG_RATIO, MAX_CHAR_LOG_RATIO)
        .astype(np.float32)
        .ravel()
    )


def _conditional_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed probability of the symbol on the last axis, given the context on the preceding axes."""
    backoff_probs = (
        _conditional_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / N_SYMBOLS
    )
    backoff_weight = np.count_nonzero(counts, axis=-1, keepdims=True) + 1
    return (counts + backoff_weight * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + backoff_weight
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * N_GRAMS, np.int64)
    for batch in split_batches(batches):
        ngrams, offsets = _encode_ngrams(batch["text"])
        is_random = np.repeat(
            batch["is_random"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts += np.bincount(is_random * N_GRAMS + ngrams, minlength=len(counts))
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})


def _encode_ngrams(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram id for each byte, encoding its context and symbol, along with the string offsets."""
    data, offsets = unpack_bytes(strings)
    symbols = BYTE_TO_SYMBOL[data]
    starts = offsets[offsets < len(data)]
    ngrams = symbols.astype(np.int32)
    for lag in range(1, ORDER + 1):
        symbols = np.roll(symbols, 1)
        symbols[starts] = START
        ngrams += symbols * np.int32(N_SYMBOLS**lag)
    return ngrams, offsets
