"""Pieces of SQL text, for expressions too wide to build one ``Column`` call at a time."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """A column name as an SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """A finite number, or null, as a double literal that keeps every bit."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"({float(value)!r}D)"


def array_sql(expressions: Iterable[str]) -> str:
    """An array of the given expressions."""
    return f"array({', '.join(expressions)})"


def dot_product_sql(left: str, right: str, length: int) -> str:
    """The dot product of two arrays of known length, unrolled so that it is code-generated."""
    return (
        "("
        + " + ".join(f"get({left}, {i}) * get({right}, {i})" for i in range(length))
        + ")"
    )


def weighted_sum_sql(vector: str, weights: Iterable[float]) -> str:
    """The dot product of an array's leading entries with constant weights."""
    return (
        "("
        + " + ".join(
            f"get({vector}, {i}) * {double(weight)}" for i, weight in enumerate(weights)
        )
        + ")"
    )
