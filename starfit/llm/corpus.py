"""Assign unique keys to documents and join per-document results back to the source rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starfit.functions.sql_text import quoted
from starfit.operators.joins import Lookup
from starfit.operators.ranking import first_per_group, add_row_numbers
from starfit.operators.skew import NO_SKEW
from starfit.runtime import materialize

MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class Corpus:
    """A table with one row per document and a unique surrogate ``key`` that preserves integer id order.

    Rows with the same id and content are deduplicated. Rows that share an id but differ in content are
    separate documents, ordered deterministically. Rows with a null id are kept and sort last unless
    ``nulls_first`` is set. If all ids are unique and non-null, they are used as the keys, and checking this
    scans only the id column. Otherwise only rows with duplicate or null ids are shuffled, once, and ids are
    scaled to leave key space for them. If that would overflow a long, row numbers are joined on as keys instead.
    """

    rows: DataFrame
    key_column: str
    ids: Lookup | None

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        id_column: str = "doc_id",
        content_column: str = "text",
        nulls_first: bool = False,
    ) -> Corpus:
        """Build a corpus by assigning a unique key to each document in ``docs``."""
        key_column = unique_column_name(docs, "key")
        variant_column = unique_column_name(docs, "variant")
        doc_id = F.col(id_column)
        ambiguous_ids = (
            docs.groupBy(doc_id.alias("id")).count().where("count > 1 OR id IS NULL")
        )
        if ambiguous_ids.count() == 0:
            return cls(
                docs.withColumn(key_column, doc_id.cast("long")), key_column, None
            )

        ambiguous_ids = Lookup.build(ambiguous_ids.select("id"), "id").keyed_as(
            id_column
        )
        row_hash = F.xxhash64(F.to_json(F.struct(*map(quoted, docs.columns))))
        deduplicated = first_per_group(
            ambiguous_ids.attach(docs, "left_semi"),
            [id_column, content_column],
            [row_hash],
        )
        order_by = [
            F.xxhash64(content_column, F.isnull(content_column)),
            id_column,
            content_column,
        ]
        variants = add_row_numbers(materialize(deduplicated), order_by, variant_column)
        rows = (
            ambiguous_ids.attach(docs, "left_anti")
            .withColumn(variant_column, F.lit(0))
            .union(variants)
        )

        id_bounds = (F.coalesce(agg_fn(doc_id), F.lit(0)) for agg_fn in (F.min, F.max))
        min_id, max_id, stride = rows.agg(*id_bounds, F.max(variant_column) + 1).first()
        if (max(-min_id, max_id) + 2) * stride < 2**63:
            non_null_id = F.coalesce(
                doc_id.cast("long"), F.lit(min_id - 1 if nulls_first else max_id + 1)
            )
            rows = rows.withColumn(
                key_column, non_null_id * stride + F.col(variant_column)
            )
        else:
            order_by = [
                doc_id.asc_nulls_first() if nulls_first else doc_id.asc_nulls_last(),
                F.col(variant_column),
            ]
            key_lookup = Lookup.build(
                add_row_numbers(
                    rows.select(id_column, variant_column), order_by, key_column
                ),
                variant_column,
                id_column,
            )
            rows = key_lookup.attach(rows, "inner", NO_SKEW)
            rows = rows if key_lookup.is_broadcast else materialize(rows)
        id_lookup = Lookup.build(
            rows.select(
                F.col(key_column).alias("key"), doc_id.cast("long").alias("id")
            ),
            "key",
        )
        return cls(rows.drop(variant_column), key_column, id_lookup)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``key`` and the given columns. Operators start from this projection to avoid column name collisions."""
        return self.rows.select(F.col(self.key_column).alias("key"), *columns)

    @property
    def texts(self) -> DataFrame:
        """The ``key`` and ``text`` columns, with null text replaced by an empty string."""
        return self.select(text_or_empty().alias("text"))

    def with_ids(self, result: DataFrame, **key_columns: str) -> DataFrame:
        """Add document id columns to ``result`` by looking up its key columns, e.g. ``doc_id="key"``."""
        for id_column, key_column in key_columns.items():
            if self.ids is None:
                result = result.withColumn(id_column, F.col(key_column))
            else:
                result = (
                    self.ids.select(f"id AS {id_column}")
                    .keyed_as(key_column)
                    .attach(result, "inner")
                )
        return result

    def without(self, keys: DataFrame) -> DataFrame:
        """Anti-join the documents against the ``key`` column of ``keys``, keeping all their original columns."""
        excluded_keys = Lookup.build(keys.select("key"), "key").keyed_as(
            self.key_column
        )
        return excluded_keys.attach(self.rows, "left_anti", NO_SKEW).drop(
            self.key_column
        )

    def joined(self, results: DataFrame) -> DataFrame:
        """Inner-join the documents with ``results`` on ``key``. Result columns replace document columns of the same name."""
        rows = self.rows.drop(*(name for name in results.columns if name != "key"))
        lookup = Lookup.build(results, "key").keyed_as(self.key_column)
        return lookup.attach(rows, "inner", NO_SKEW).drop(self.key_column)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Generate a column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def ticket(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def collect_categories(categories: DataFrame, label: str) -> list[Row]:
    """Collect one row per source or language. Raises instead of truncating if there are more than ``MAX_CATEGORIES``."""
    rows = categories.orderBy(categories.columns[0]).limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"There are over {MAX_CATEGORIES} {label}; group them into fewer first."
        )
    return rows
