"""Tests that toxic passages are detected at the correct offsets and clean documents are kept."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starfit.llm.segments import find_maximal_segments
from starfit.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, toxic int"

# Synthetic phrases: a placeholder for insults, and a benign phrase that appears in a heavily duplicated toxic document.
TOXIC_PHRASE = "grawlix blargh"
BENIGN_PHRASE = "quiet harbour"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            f"{generate_text(i, 40)} {TOXIC_PHRASE * (i % 8 == 0)} {generate_text(-i - 999, 40)}",
            int(i % 8 == 0),
        )
        for i in range(400)
    ]
    near_duplicates = [
        (
            f"{replace_random_words(generate_text(5000, 300), i, i % 2)} {BENIGN_PHRASE} {TOXIC_PHRASE}",
            1,
        )
        for i in range(200)
    ]
    rows = [
        (i, *row)
        for i, row in enumerate(
            [*texts, *near_duplicates, (None, 1), ("", 0), (TOXIC_PHRASE, None)]
        )
    ]
    return fit_toxicity(
        documents(spark, [*rows, *rows[:9], (None, "no id", 0)], SCHEMA)
    )


def reference_maximal_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(low, high)
        for b in range(a, high)
    ]
    total, _, first, last = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, low, first),
        (first, last, total),
        *reference_maximal_segments(scores, last + 1, high),
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_find_maximal_segments_matches_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_locates_every_toxic_passage_in_very_long_text(spark, model):
    text = f"{generate_text(1, 200_000)} {TOXIC_PHRASE.upper()}, {TOXIC_PHRASE}! {generate_text(2, 200_000)} {TOXIC_PHRASE} {TOXIC_PHRASE}"
    row = model.score(documents(spark, [(1, text)])).first()
    assert [text[p.start : p.end] for p in row.passages] == [
        f"{TOXIC_PHRASE.upper()}, {TOXIC_PHRASE}",
        f"{TOXIC_PHRASE} {TOXIC_PHRASE}",
    ]
    assert row.score > 0.5


def test_keeps_clean_and_edge_case_rows(spark, model):
    clean_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(7000, 200_000), f"a {BENIGN_PHRASE}"]
        ),
        (None, "x"),
        (None, "x"),
    ]
    docs = documents(spark, [*clean_rows, (99, TOXIC_PHRASE), (99, TOXIC_PHRASE)])
    assert collect_sorted_rows(model.drop_toxic(docs)) == collect_sorted_rows(
        documents(spark, clean_rows)
    )
    assert all(
        0 < row.score < 0.1 and row.passages == []
        for row in model.score(documents(spark, clean_rows)).collect()
    )


@pytest.mark.parametrize("examples", [[], [(1, "all is well", 0)]])
def test_model_without_toxic_examples_drops_no_rows(spark, examples):
    empty_model = fit_toxicity(documents(spark, examples, SCHEMA))
    assert (
        empty_model.drop_toxic(documents(spark, [(1, TOXIC_PHRASE), (2, None)])).count()
        == 2
    )
    assert empty_model.score(documents(spark, [])).collect() == []


def reference_lexicon(examples: list[tuple[str, int]]) -> tuple[dict, dict, float]:
    """Return the log-odds of informative words and stems, and the default log-odds for all other words."""
    doc_freq = Counter(word for text, _ in examples for word in set(text.split()))
    toxic_doc_freq = Counter(
        word for text, label in examples if label for word in set(text.split())
    )
    base_rate = (toxic_doc_freq.total() + 0.5) / (doc_freq.total() + 1)

    def log_odds(rate: float) -> float:
        return math.log(rate / (1 - rate) / (base_rate / (1 - base_rate)))

    def estimate_rate(n_toxic: float, n: int, prior: float) -> tuple[float, bool]:
        log_likelihood_ratio = sum(
            k * math.log(k / n / p)
            for k, p in ((n_toxic, base_rate), (n - n_toxic, 1 - base_rate))
            if k > 0
        )
        rate = (n_toxic + prior) / (n + 1)
        return (
            rate,
            log_likelihood_ratio >= math.log(len(doc_freq) + 1)
            and abs(log_odds(rate)) >= 1.5,
        )

    rates_by_stem = {}
    for word in doc_freq:
        rates_by_stem.setdefault(word[:5], []).append(
            toxic_doc_freq[word] / doc_freq[word]
        )
    stem_rates = {
        stem: estimate[0]
        for stem, rates in rates_by_stem.items()
        if (estimate := estimate_rate(sum(rates), len(rates), base_rate))[1]
    }
    estimates = {
        word: estimate_rate(
            toxic_doc_freq[word], n, stem_rates.get(word[:5], base_rate)
        )
        for word, n in doc_freq.items()
    }
    word_log_odds = {
        word: log_odds(rate)
        for word, (rate, is_informative) in estimates.items()
        if is_informative or word[:5] in stem_rates
    }
    n_toxic, n = (
        sum(counts[word] for word in doc_freq.keys() - word_log_odds.keys())
        for counts in (toxic_doc_freq, doc_freq)
    )
    default_log_odds = min(log_odds((n_toxic + 0.5) / (n + 1)), -0.05)
    return (
        word_log_odds,
        {stem: log_odds(rate) for stem, rate in stem_rates.items()},
        default_log_odds,
    )


def test_log_odds_calibration_and_scores_match_reference(spark, as_if_large):
    def make_example(i: int) -> tuple[str, int]:
        toxic_terms = (
            f"{TOXIC_PHRASE} snarf{'abcdefgh'[i % 8]}"
            if i % 7 == 0
            else "blargh" * (i % 29 == 0)
        )
        return (
            f"{generate_text(i, 9)} {toxic_terms} {generate_text(-i - 999, i % 11)}",
            int(i % 7 == 0 or i == 1),
        )

    examples = list(map(make_example, range(300)))
    fitted = fit_toxicity(
        documents(spark, [(i, *row) for i, row in enumerate(examples)], SCHEMA)
    )
    word_log_odds, stem_log_odds, default_log_odds = reference_lexicon(examples)
    assert dict(zip(*fitted.words.to_pydict().values())) == pytest.approx(word_log_odds)
    assert (
        dict(zip(*fitted.stems.to_pydict().values())) == pytest.approx(stem_log_odds)
        and "snarf" in stem_log_odds
    )

    def score_segments(text: str) -> list[float]:
        scores = [
            word_log_odds.get(word, stem_log_odds.get(word[:5], default_log_odds))
            for word in text.split()
        ]
        return [
            total for _, _, total in reference_maximal_segments(scores, 0, len(scores))
        ]

    clean_texts = [text for text, label in examples if not label]
    background_scores = [
        total for text in clean_texts for total in score_segments(text)
    ]
    rate, decay = (
        (len(background_scores) + 1) / (n + 1)
        for n in (len(" ".join(clean_texts).split()), sum(background_scores))
    )

    def compute_evidence(text: str) -> float:
        p_values = [
            1 - math.exp(-rate * len(text.split()) * math.exp(-decay * total))
            for total in score_segments(text)
        ]
        return math.log1p(
            -sum(
                map(
                    math.log, [p for p in p_values if p <= 0.05] or sorted(p_values)[:1]
                )
            )
        )

    texts = [text for text, _ in examples] + [
        f"snarfzz {generate_text(1, 60)} {TOXIC_PHRASE} {generate_text(2, 90)} blargh"
    ]
    features = np.array([(1, compute_evidence(text)) for text in texts])
    probabilities = 1 / (1 + np.exp(-features @ [fitted.intercept, fitted.slope]))
    gradient = ([label for _, label in examples] - probabilities[:-1]) @ features[:-1]
    assert gradient == pytest.approx(
        [0.01 * fitted.intercept, 0.01 * fitted.slope], abs=0.03
    )
    scored = collect_sorted_rows(
        fitted.score(documents(spark, enumerate(texts))).select("doc_id", "score")
    )
    assert [score for _, score in scored] == pytest.approx(probabilities.tolist())


def test_drops_rows_with_score_equal_to_threshold(spark, model):
    constant_model = replace(model, intercept=0.0, slope=0.0)
    docs = documents(spark, [(1, "anything")])
    assert constant_model.score(docs).first().score == 0.5
    assert (
        constant_model.drop_toxic(docs).count(),
        constant_model.drop_toxic(docs, 0.51).count(),
    ) == (0, 1)
