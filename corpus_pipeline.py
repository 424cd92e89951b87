"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the ``documents`` schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.llm.bpe import Vocabulary, encode_texts
from starfit.llm.exact_dedup import drop_exact_duplicates
from starfit.llm.jobs import RANKS_FILE, tokenizer_path, training_mix, with_labels
from starfit.llm.near_dedup import drop_near_duplicates
from starfit.llm.toxicity import fit_toxicity
from starfit.runtime import new_scratch_path
from starfit.sources.tables import SourceTables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity probability of at least 0.5, using a model fitted on labelled documents in ``sf_dir``.

    Each full text is scored independently, so duplicate rows get the same result. Null and empty texts
    are kept. Extra columns and nulls in other columns are preserved. Empty input returns empty output.
    """
    tables = SourceTables(spark, sf_dir)
    return fit_toxicity(
        with_labels(tables.read("documents"), tables.read("labels"))
    ).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, keeping the row with the largest id; null ids have the lowest priority.

    Null and empty texts are treated as equal, and duplicate rows are kept once. Other columns are
    unchanged. Empty input returns empty output.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their five-word shingles and keep the smallest id per cluster.

    Full texts are compared. Texts that are null or have no words are all kept, duplicate rows are kept
    once, and null ids sort last. Other columns are unchanged. Empty input returns empty output.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle whole documents to match the target source weights, using each at most twice.

    A null source is its own group, texts that are null or have no words are dropped, and duplicate rows
    count once. Other columns, including null ids, are unchanged. Empty input returns empty output.
    """
    return training_mix(docs).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Losslessly tokenize each full text, replacing ``text`` with ``token_ids`` and ``n_tokens``.

    All rows are kept, including duplicates, and null and empty texts have no tokens. Other columns are
    unchanged unless their names collide with the output columns. Empty input returns empty output.
    """
    tokens = encode_texts(docs, Vocabulary.from_file(tokenizer_path(RANKS_FILE)))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result as Parquet to a new ``output_dir/<stage>``."""
    output_path = output_dir or new_scratch_path(spark)
    docs = SourceTables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line: ``spark-submit corpus_pipeline.py TABLES OUTPUT``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args(argv)
    tokens = run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        args.tables,
        args.output,
    )
    tokens.selectExpr(
        "count(*) AS n_documents", "coalesce(sum(n_tokens), 0) AS n_tokens"
    ).show()


if __name__ == "__main__":
    main()
