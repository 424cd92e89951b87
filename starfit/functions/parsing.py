"""Strict parsing of delimited text into typed values. Malformed input returns null instead of raising.

Each function takes a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starfit.functions.sql_text import quoted

FIELD_SEPARATOR = "::"

# Spark's casts alone are too lenient: they accept "NaN", "4d" and hexadecimal floats as numbers.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

COMMON_DECIMALS = tuple(
    f"{units}{fraction}" for units in range(6) for fraction in ("", ".0", ".5")
)


def first_field(column: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return F.expr(f"substring_index({quoted(column)}, '{FIELD_SEPARATOR}', 1)")


def after_first_field(column: str) -> Column:
    """Return the text after the first separator, or null if there is none.

    Extracting fields one at a time is faster than ``split``, which compiles its regex for every row.
    """
    position = f"instr({quoted(column)}, '{FIELD_SEPARATOR}')"
    return F.expr(
        f"IF({position} > 0, substr({quoted(column)}, {position} + {len(FIELD_SEPARATOR)}), NULL)"
    )


def parse_long(column: str) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding whitespace."""
    column_sql = quoted(column)
    fast_cast = f"try_cast({column_sql} AS BIGINT)"
    # Fast path: skip the slow regex when the value round-trips through the cast unchanged.
    return F.expr(
        f"IF(string({fast_cast}) = {column_sql}, {fast_cast}, try_cast({_trim_if_matches_sql(column_sql, INTEGER_PATTERN)} AS BIGINT))"
    )


def parse_finite_double(column: str) -> Column:
    """Parse an ASCII decimal number as a finite double, ignoring surrounding whitespace."""
    column_sql = quoted(column)
    strict_cast = (
        f"try_cast({_trim_if_matches_sql(column_sql, DECIMAL_PATTERN)} AS DOUBLE)"
    )
    return F.expr(
        f"""CASE WHEN {column_sql} IN {COMMON_DECIMALS} THEN try_cast({column_sql} AS DOUBLE)
                 WHEN abs({strict_cast}) < double('Infinity') THEN {strict_cast} END"""
    )


def format_decimal(column: str) -> Column:
    """Format a number as a string without a trailing ``.0``, e.g. ``4`` or ``0.25``."""
    return F.expr(rf"regexp_replace(string({quoted(column)}), r'\.0$', '')")


def _trim_if_matches_sql(column_sql: str, pattern: str) -> str:
    """Return SQL that yields the trimmed value if it matches ``pattern``, and an empty string otherwise."""
    return rf"regexp_extract({column_sql}, r'\A{PADDING_PATTERN}({pattern}){PADDING_PATTERN}\z', 1)"
