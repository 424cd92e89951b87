"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.runtime import inline_table
from tests.support import sample_tables_dir

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key _key _variant _use _scan _tokens _best name value position size digest count n first region weight point "
    "shard slot spans start end score kept target ticket lang_pred token_ids passages language rank n_tokens"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "\x00nul\x00",
    "It's  they'll\n\n'd  ''s 'S x're!'ve\t't",
    "Grüße, ÉTÉ! İstanbul ǅ e\u0301 ١٢٣ ½ Ⅷ",
    "日本語のテキスト\u3000と\u00a0😀👩\u200d👩\u200d👧 \u2028\x85\x1c end ",
    "text with <|endoftext|> inside",
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ba", "de", "ki", "lo", "mu", "ra", "sé", "tu"),
) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = inline_table(spark, rows, schema).repartition(3)
    return df.withColumns({name: F.lit(f"own {name}") for name in COLLIDING_COLUMNS})


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(
        f"{sample_tables_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's ``xxhash64`` of values, each given as the bytes that Spark hashes."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return (state + 2**63) % 2**64 - 2**63
