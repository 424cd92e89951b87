"""Movie attributes derived from the title and genres."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches exactly four ASCII digits enclosed in parentheses.
RELEASE_YEAR_PATTERN = r"(?<=\()[0-9]{4}(?=\))"


def extract_release_year(title: Column | str) -> Column:
    """Extract the first parenthesized year from a title, or null if there is none."""
    return F.regexp_substr(title, F.lit(RELEASE_YEAR_PATTERN)).cast("int")


def genre_names(genres: Column | str) -> Column:
    """Split a ``|``-delimited string into distinct, trimmed, non-empty genre names, lowercasing ASCII letters."""
    names = F.split(F.translate(genres, ascii_uppercase, ascii_lowercase), r"\|")
    return F.array_distinct(
        F.array_remove(F.transform(names, lambda name: F.trim(name)), "")
    )
