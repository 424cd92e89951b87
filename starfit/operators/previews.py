"""Preview the first rows of the development and validation sets to spot-check a split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfit.functions.ratings import JOINED_COLUMNS, RATING_COLUMNS
from starfit.operators.joins import Lookup
from starfit.operators.ranking import top_k_per_group
from starfit.runtime import materialize_with_aggregates

PREVIEW_ROWS = 3
LEADING_LINES = 1000


def preview_sets(
    splits: DataFrame, lines: DataFrame, leading_lines: int = LEADING_LINES
) -> DataFrame:
    """Return the first rows of the 'dev' and 'validation' sets.

    The result has ``set_name, place, n_rows, first_line_no`` and the joined columns. Rows are ordered by
    their rating's first occurrence in the parsed ``lines``, except that rows moved back to dev sort last.
    The first ``leading_lines`` lines of the export are nearly always enough to determine the result;
    joining all lines is only a fallback.
    """
    is_dev = "split != 'validation'"
    df = splits.selectExpr(
        "*",
        f"IF({is_dev}, 'dev', split) AS set_name",
        f"{is_dev} AND drawn_first AS is_moved",
    )
    set_sizes = Lookup.build(
        df.groupBy("set_name").agg(F.count("*").alias("n_rows")), "set_name"
    )
    lines = lines.select("line_no", *RATING_COLUMNS)
    for candidate_lines in (lines.orderBy("line_no").limit(leading_lines), lines):
        first_lines = candidate_lines.groupBy(*RATING_COLUMNS).agg(
            F.min("line_no").alias("first_line_no")
        )
        numbered = Lookup.build(first_lines, *RATING_COLUMNS).attach(df, "inner")
        preview = top_k_per_group(
            numbered, ["set_name"], ["is_moved", "first_line_no"], PREVIEW_ROWS
        )
        preview, (n_confirmed,) = materialize_with_aggregates(
            preview, ["count_if(NOT is_moved)"]
        )
        if n_confirmed == PREVIEW_ROWS * set_sizes.n_rows:
            break
    return set_sizes.attach(preview).select(
        "set_name", "place", "n_rows", "first_line_no", *JOINED_COLUMNS
    )
