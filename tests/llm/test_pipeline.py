"""End-to-end tests for the corpus pipeline stages, including edge-case input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpora import documents
from tests.support import settings, write_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up phrase used as a placeholder for toxic content in these tests.
TOXIC_PHRASE = "grawlix blargh"


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    documents(spark, rows, SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    write_table(corpus_dir / "labels.parquet", labels, "doc_id bigint, toxic int")
    return str(corpus_dir)


def test_cli_handles_empty_input(spark, tmp_path, capsys):
    corpus_pipeline.main([write_corpus(spark, tmp_path, [], []), f"{tmp_path}/out"])
    assert "n_tokens" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/tokenizing").collect() == []
