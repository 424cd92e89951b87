"""Read, parse and write headerless ``::``-delimited exports of ratings and movies.

A ratings line is ``user id::movie id::rating::epoch seconds``; a movies line is
``movie id::title::genres``. Fields are unquoted, and extra trailing fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.catalogue import extract_release_year
from starfit.functions.parsing import (
    FIELD_SEPARATOR,
    after_first_field,
    parse_finite_double,
    first_field,
    parse_long,
)
from starfit.functions.ratings import is_valid_rating, rejection_reason
from starfit.operators.joins import Lookup
from starfit.operators.ranking import first_per_group, add_running_total
from starfit.runtime import materialize
from starfit.sources.files import require_input
from starfit.sources.tables import LINE_SCHEMA


@dataclass(frozen=True)
class TextExports:
    """A pair of ratings and movies exports, read and numbered once on first access."""

    spark: SparkSession
    ratings_path: str
    movies_path: str

    @cached_property
    def lines(self) -> tuple[DataFrame, DataFrame]:
        """The numbered lines of the ratings and movies exports."""
        return read_lines(self.spark, self.ratings_path), read_lines(
            self.spark, self.movies_path
        )

    @property
    def usable_ratings(self) -> DataFrame:
        """Parsed rating lines that pass validation."""
        return parse_rating_lines(self.lines[0]).where(is_valid_rating())


def is_line_table(path: str) -> bool:
    """Return whether ``path`` names an export stored as a Parquet table of ``line_no`` and ``line``."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read an export into ``line_no`` and ``line`` columns.

    ``path`` is a UTF-8 text file, a directory or glob of them (optionally compressed), or a line table.
    Text lines are numbered from 1 across files in filename order. This requires a checkpoint and an
    extra pass, which ``numbered=False`` skips by leaving ``line_no`` null.
    """
    require_input(spark, path)
    if is_line_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    text_df = spark.read.text(path)
    return _with_line_numbers(text_df) if numbered else to_unnumbered_lines(text_df)


def to_unnumbered_lines(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source to the line schema, with a null ``line_no``."""
    return text_df.selectExpr("CAST(NULL AS BIGINT) AS line_no", "value AS line")


def write_lines(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Write ``columns`` as delimited text to a new directory. Nulls become empty fields."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    df.select(F.concat_ws(FIELD_SEPARATOR, *fields)).write.text(path)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the four typed rating columns to each line. A malformed field nulls only its own column."""
    return _with_parsed_columns(
        lines,
        user_id=parse_long(_field_name(0)),
        movie_id=parse_long(_field_name(1)),
        rating=parse_finite_double(_field_name(2)),
        rated_epoch=parse_long(_field_name(3)),
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``movie_id``, ``title`` and ``genres`` to each line. Text fields are preserved verbatim."""
    return _with_parsed_columns(
        lines,
        movie_id=parse_long(_field_name(0)),
        title=F.col(_field_name(1)),
        genres=F.col(_field_name(2)),
    )


def catalogue_from_lines(lines: DataFrame) -> DataFrame:
    """Return one row per movie with its release year, keeping the lexicographically smallest line per ID."""
    deduplicated_df = _deduplicate_movie_lines(parse_movie_lines(lines))
    return deduplicated_df.select(
        "movie_id", "title", "genres", extract_release_year("title").alias("year")
    )


def get_rejected_lines(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Return the rejected lines from both exports as ``origin, line_no, line, reason``.

    The movie lines must be numbered.
    """
    ratings = parse_rating_lines(rating_lines).select(
        F.lit("rating_lines").alias("origin"),
        "line_no",
        "line",
        rejection_reason().alias("reason"),
    )
    movies = parse_movie_lines(movie_lines)
    rejected_movies = movies.join(
        _deduplicate_movie_lines(movies).select("line_no"), "line_no", "left_anti"
    ).selectExpr(
        "'movie_lines' AS origin",
        "line_no",
        "line",
        "IF(movie_id IS NULL, 'bad_movie_id', 'repeated_id') AS reason",
    )
    return ratings.where("reason IS NOT NULL").unionByName(rejected_movies)


def _deduplicate_movie_lines(parsed_df: DataFrame) -> DataFrame:
    return first_per_group(
        parsed_df.where("movie_id IS NOT NULL"), ["movie_id"], ["line", "line_no"]
    )


def _field_name(index: int) -> str:
    return f"_field_{index}"


def _with_parsed_columns(lines: DataFrame, **columns: Column) -> DataFrame:
    fields_df = lines.selectExpr("*", "line AS _rest")
    for index in range(len(columns)):
        fields_df = fields_df.withColumns(
            {
                _field_name(index): first_field("_rest"),
                "_rest": after_first_field("_rest"),
            }
        )
    # Catalyst would inline plain projections into every downstream filter, parsing each line several
    # times. A generator acts as an optimization barrier.
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return fields_df.select(*lines.columns, F.inline(F.array(record)))


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Assign line numbers from the row count of each file split, avoiding a global sort of the lines."""
    indexed_df = materialize(
        text_df.selectExpr(
            "value AS line",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS position",
        )
    )
    split_stats = indexed_df.groupBy("file", "start").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last")
    )
    offsets = add_running_total(
        split_stats, ["file", "start"], "n_lines", "last_line_no"
    ).selectExpr("file", "start", "last_line_no - last AS shift")
    return (
        Lookup.build(offsets, "start", "file")
        .attach(indexed_df)
        .selectExpr("position + shift AS line_no", "line")
    )
