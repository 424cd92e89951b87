"""Tests for language identification by word lookup with character n-gram backoff."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from starfit.llm import corpus
from starfit.llm.characters import words
from starfit.llm.language import fit_language_model
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

SCHEMA = "text string, lang string"

# Syllables for two synthetic languages.
SOFT = ("la", "lo", "mi", "né")
HARD = ("krz", "tsk", "grt", "pfz")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(generate_text(i, 50, SOFT), "soft") for i in range(200)] + [
        (generate_text(i, 50, HARD), "hard") for i in range(20)
    ]
    edge_case_rows = [
        ("lalalalala", "hard"),
        (None, "hard"),
        ("lost", None),
        ("12", "digits"),
    ]
    return documents(spark, [*rows, *rows[:5], *edge_case_rows], SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions = model.predict(documents(spark, enumerate(texts)))
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions.select("doc_id", "lang_pred", "score")
        )
    ]


def char_ngrams(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_backoff_prediction(examples: dict[str, str], text: str) -> tuple:
    backoff_order = (0, 6, 5, 4, 3, 2, 1)
    scores = np.zeros(len(examples))
    ngram_counts = {
        n: [
            Counter(g for w in example.split() for g in char_ngrams(w, n))
            for example in examples.values()
        ]
        for n in backoff_order
    }
    for word in text.split():
        for length, lang_counts in ngram_counts.items():
            known_ngrams = {
                g: n
                for g, n in Counter(char_ngrams(word, length)).items()
                if any(g in counts for counts in lang_counts)
            }
            if known_ngrams:
                unseen_prob = 0.2 / max(counts.total() for counts in lang_counts)
                log_probs = [
                    [
                        math.log(counts[gram] / counts.total() or unseen_prob)
                        for gram in known_ngrams
                    ]
                    for counts in lang_counts
                ]
                scores += np.average(
                    log_probs, axis=1, weights=list(known_ngrams.values())
                )
                break
    confidence = (
        1 / np.exp((scores - scores.max()) / math.sqrt(len(text.split()))).sum()
    )
    return list(examples)[scores.argmax()], pytest.approx(confidence, rel=1e-5)


def test_scores_match_reference_backoff(spark):
    examples = {
        "one": generate_text(1, 400, ("la", "lo", "mi", "ka")),
        "two": generate_text(2, 250, ("la", "mi", "né", "tsk")),
    }
    fitted_model = fit_language_model(
        documents(spark, [(text, lang) for lang, text in examples.items()], SCHEMA)
    )
    texts = [
        generate_text(
            seed, 1 + seed % 4, ("la", "lo", "mi", "né", "tsk", "ka", "x", "o")
        )
        for seed in range(300)
    ]
    texts += [generate_text(7, 250_000, ("la", "mi", "né", "ka", "x")).replace(" ", "")]
    assert predict_languages(spark, fitted_model, texts) == [
        reference_backoff_prediction(examples, text) for text in texts
    ]


def test_rejects_too_many_languages(examples, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(examples)


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark, model):
    texts = ["LALALALALA", "lalalalalalo", "krzkrzkrzkrztsk", "xxkxx", "xxéxx"]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        "hard",
        "soft",
        "hard",
        "hard",
        "soft",
    ]


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    spark, model
):
    predictions = predict_languages(
        spark, model, [None, "", "12 !?", "\N{COMBINING ACUTE ACCENT}", "日本語"]
    )
    assert predictions == [*[("und", 0)] * 4, ("soft", pytest.approx(1 / 3))]


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    long_text = f"{generate_text(1, 100_000, SOFT)} {generate_text(2, 300_000, HARD)}"
    predictions = model.predict(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        )
    ).collect()
    assert [row.lang_pred for row in predictions if row.doc_id is None] == [
        "hard",
        "hard",
    ]
    assert all(
        0 <= row.score <= 1 and row["_best"] == "own _best" for row in predictions
    )


def test_max_training_bytes_limits_model_size_and_keeps_all_languages(
    spark, examples, model
):
    small_model = fit_language_model(examples, max_training_bytes=100)
    assert small_model.languages == model.languages
    assert len(small_model.features) < len(model.features) / 2


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, [], SCHEMA))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0)]
    assert predict_languages(spark, empty_model, []) == []


def test_text_longer_than_window_preserves_words_and_offsets():
    text = generate_text(1, 500_000)
    tokens = words(pa.array(["first", text]))
    assert tokens.vocabulary.take(tokens.ids[1:]).to_pylist() == text.split()
    assert [
        text[start:end] for start, end in zip(tokens.starts[1:], tokens.ends[1:])
    ] == text.split()


def test_words_keep_combining_marks_and_never_span_texts():
    tokens = words(pa.array(["Ab", "cd, हिन्दी 4x", "", "\u0301"]))
    assert tokens.vocabulary.take(tokens.ids).to_pylist() == ["ab", "cd", "हिन्दी", "x"]
    assert (tokens.starts.tolist(), tokens.text_offsets.tolist()) == (
        [0, 0, 4, 12],
        [0, 1, 4, 4, 4],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aé日\u0301 \n1😀", max_size=20), max_size=5), st.integers(1, 12)
)
def test_tokenization_is_independent_of_window_boundaries(texts, window_bytes):
    tokens = words(pa.array(texts, pa.string()), window_bytes)
    matches_per_text = [
        [m for m in regex.finditer(r"[\pL\pM]+", text) if m[0].strip("\u0301")]
        for text in texts
    ]
    actual_words = tokens.vocabulary.take(tokens.ids).to_pylist()
    assert list(zip(actual_words, tokens.starts, tokens.ends)) == [
        (m[0], *m.span()) for matches in matches_per_text for m in matches
    ]
    assert np.diff(tokens.text_offsets).tolist() == list(map(len, matches_per_text))
