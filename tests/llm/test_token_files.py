"""Tests that token files round-trip token IDs from the tokenizers library exactly and in order, or raise an error."""

from __future__ import annotations

import random
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from starfit.llm import range_coder
from tests.llm.corpora import documents


@pytest.mark.parametrize("n_ids", [0, 1, 2, 511, 512, 513, 200_000])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 50_257, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trips_ids(n_ids, vocabulary_size):
    rng = np.random.default_rng(n_ids)
    ids = np.where(
        rng.random(n_ids) < 0.5,
        vocabulary_size - 1,
        rng.integers(0, vocabulary_size, n_ids),
    )
    assert np.array_equal(
        range_coder.decode(
            range_coder.encode(ids, vocabulary_size), n_ids, vocabulary_size
        ),
        ids,
    )


@pytest.mark.parametrize(("order", "most_bits"), [(0, 6.4), (1, 2.0), (2, 2.0)])
def test_range_coder_compresses_markov_sequences_of_each_order(order, most_bits):
    rng = np.random.default_rng(0)
    transitions = rng.integers(0, 64, (64, 64))
    ids = rng.integers(0, 64, 300_000)
    for position in np.flatnonzero(rng.random(len(ids)) < 0.9 * bool(order)):
        ids[position] = transitions[
            ids[position - 1], ids[position - 2] if order == 2 else 0
        ]
    encoded = range_coder.encode(ids * 700, 50_257)
    assert 8 * len(encoded) / len(ids) < most_bits
    assert np.array_equal(range_coder.decode(encoded, len(ids), 50_257), ids * 700)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="below the vocabulary"):
        range_coder.encode(np.array([5]), 5)
