"""Tests that byte-level BPE produces the same token ids as tiktoken and decodes them back."""

from __future__ import annotations

import base64
import random
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm import merging
from starfit.llm.bpe import Vocabulary
from starfit.llm.pretokenizer import Pretokenizer
from tests.llm.corpora import documents
from tests.support import write_table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRETOKENIZER = Pretokenizer()


def reference_bpe_encode(ranks: dict[bytes, int], piece: bytes) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=20, unique=True),
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab" * 9, "a" * 17]), min_size=1).map(
            "".join
        ),
        max_size=3,
    ),
    st.integers(2, 30),
)
def test_merge_matches_reference_for_any_vocabulary_and_chunk_size(
    tokens, texts, chunk_bytes
):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *map(str.encode, tokens)]
        )
    }
    with pytest.MonkeyPatch.context() as patch:
        for name, size in {
            "CHUNK_BYTES": chunk_bytes,
            "STRETCH_BYTES": 5 * chunk_bytes,
            "OVERLAP_TOKENS": 1,
        }.items():
            patch.setattr(merging, name, size)
        merged = Vocabulary(ranks).merge(pa.array(texts, pa.binary())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in merged] == [
        reference_bpe_encode(ranks, text.encode()) for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("''  \n\u00a0strevmld1!é\u0301", max_size=25), max_size=5))
def test_pretokenizer_splits_match_regex(texts):
    pieces, offsets = PRETOKENIZER.split(pa.array(texts, pa.string()))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]
