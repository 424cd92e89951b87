"""Sequentially fitted additive effects with shrinkage, for any table of keys and a numeric label.

    mean          = the mean label, not regularized
    effect[level] = sum(label - mean - earlier effects) / (row count of the level + penalty)
    prediction    = mean + the effects of a row's levels

Each factor is fitted once, in order, on the residuals of the earlier ones. Null is treated as its own level.

A single fit can train several *variants* that differ in their penalties and share every scan, join and
shuffle. A variant with fewer penalties than there are factors uses only the leading factors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from starfit.functions.sql_text import array_sql, double, quoted
from starfit.operators.joins import ARRAY_HEADER_WORDS, WORD_BYTES, Lookup, SplitLookup
from starfit.operators.skew import SkewProfile
from starfit.runtime import (
    BROADCAST_BYTES,
    inline_table,
    materialize,
    get_setting,
    union_all,
)

Variants = Mapping[str, Sequence[float]]

# Value columns of an effect table.
SUPPORT_COL = "n_fitted"
EFFECTS_COL = "variant_effects"

# With fewer than FEW_ROWS_PER_LEVEL rows per level (e.g. users), copying a table to the driver and every executor
# costs more than shuffling the rows once. Such a table is broadcast only if it fits 1 / LONG_TABLE_SHARES of the limit.
FEW_ROWS_PER_LEVEL, LONG_TABLE_SHARES = 16, 8

# Per-row overhead of a compact table: the row header, the key and the ``_kind`` ID.
COMPACT_ROW_WORDS = 3

# A lookup table and the SQL expressions to select from it.
LookupSelection = tuple[Lookup, Sequence[str]]


@dataclass(frozen=True)
class CompactLevels:
    """A compact encoding of the first factor's table, used when the full table is too wide to broadcast.

    ``totals`` has each level's support, ``_total`` and ``_kind``. The SQL expression ``effects`` derives all
    variants from the first two, and ``kinds`` maps ``_kind`` to each distinct combination of attributes. If that
    is still too large, ``totals`` holds the attributes directly and only the most frequent levels are broadcast.
    A saved model has no ``_total``, so it uses one column per variant instead.
    """

    totals: Lookup | SplitLookup
    kinds: Lookup | None
    effects: str

    def attach(self, df: DataFrame, select_exprs: Sequence[str]) -> DataFrame:
        """Join the levels to ``df`` and add ``select_exprs``, which are written against the full table's schema."""
        joined_df = self.totals.attach(df).withColumn(EFFECTS_COL, F.expr(self.effects))
        if self.kinds and set(select_exprs) & set(map(quoted, self.kinds.rows.columns)):
            joined_df = self.kinds.attach(joined_df)
        return joined_df.selectExpr(*map(quoted, df.columns), *select_exprs)


@dataclass(frozen=True)
class EffectsModel:
    """A global mean and one distributed effect table per factor.

    ``factors`` maps factor names to columns, in fitting order. ``variants`` maps the name of each
    prediction column to its penalties. Each table holds a level's row count (its support) and an array
    with its effect in each variant; the first table also holds the attributes of its levels.
    """

    factors: Mapping[str, str]
    variants: Variants
    mean: float | None
    n_rows: int
    tables: Mapping[str, Lookup]
    slim: CompactLevels | None = None

    def predict(
        self,
        df: DataFrame,
        unseen_effect: float | None = None,
        skew: SkewProfile | None = None,
    ) -> DataFrame:
        """Add one unclipped prediction per variant, and ``n_<factor>``, the support of each level.

        A level not seen in training has null support and falls back to ``unseen_effect``; by default this
        makes the prediction null. ``df`` may be a streaming DataFrame.
        """
        skew = skew or SkewProfile(df)
        terms = {variant: [double(self.mean)] for variant in self.variants}
        temp_cols, selections = [], []
        for factor_idx, (factor, table) in enumerate(self.tables.items()):
            select_exprs = [
                *map(quoted, _attribute_columns(table)),
                f"{SUPPORT_COL} AS {quoted(f'n_{factor}')}",
            ]
            for variant_idx, (variant, penalties) in enumerate(self.variants.items()):
                if factor_idx < len(penalties):
                    temp_cols.append(f"_effect_{factor_idx}_{variant_idx}")
                    select_exprs.append(f"{self._effect(variant)} AS {temp_cols[-1]}")
                    terms[variant].append(
                        f"coalesce({temp_cols[-1]}, {double(unseen_effect)})"
                    )
            df = df.drop(f"n_{factor}", *_attribute_columns(table))
            selections.append((table, select_exprs))
        df = _join_effect_tables(df, selections, self._first, self.slim, skew)
        return df.withColumns(
            {variant: F.expr(" + ".join(terms[variant])) for variant in terms}
        ).drop(*temp_cols)

    def with_effects(
        self, df: DataFrame, factors: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the first variant's ``<factor>_effect`` for ``factors`` (default: all); null for an unseen level.

        Attribute factors also require the first factor, whose table supplies their join keys.
        """
        skew, selections = SkewProfile(df), []
        for factor in factors or self.factors:
            attribute_cols = _attribute_columns(self.tables[factor])
            effect_expr = f"{self._effect()} AS {quoted(f'{factor}_effect')}"
            df = df.drop(*attribute_cols)
            selections.append(
                (self.tables[factor], [*map(quoted, attribute_cols), effect_expr])
            )
        return _join_effect_tables(df, selections, self._first, self.slim, skew)

    def slimmed(self) -> EffectsModel:
        """Return the model with a compact encoding of its first table, if only that encoding can be broadcast."""
        if self.slim or self._first.is_broadcast:
            return self
        variant_cols = [
            f"_variant_{variant_idx}" for variant_idx in range(len(self.variants))
        ]
        effect_exprs = (
            f"{self._effect(variant)} AS {name}"
            for variant, name in zip(self.variants, variant_cols)
        )
        attribute_cols = _attribute_columns(self._first)
        flattened = self._first.select(
            SUPPORT_COL, *effect_exprs, *map(quoted, attribute_cols)
        )
        flattened = replace(
            flattened,
            n_bytes=flattened.n_bytes
            - flattened.n_rows * ARRAY_HEADER_WORDS * WORD_BYTES,
        )
        return replace(
            self,
            slim=_build_compact_levels(
                flattened, attribute_cols, array_sql(variant_cols)
            ),
        )

    def penalty(self, factor: str) -> float:
        """Return a factor's penalty in the first variant."""
        return next(iter(self.variants.values()))[list(self.factors).index(factor)]

    def lookup(self, factor: str, variant: str | None = None) -> Lookup:
        """Return a factor's fitted levels with their ``n_rows`` and ``effect`` in ``variant`` (default: the first)."""
        return self._fitted(factor).select(
            f"{SUPPORT_COL} AS n_rows", f"{self._effect(variant)} AS effect"
        )

    def effects(self, factor: str, variant: str | None = None) -> DataFrame:
        """Return the result of :meth:`lookup` as a DataFrame."""
        return self.lookup(factor, variant).rows

    def side_by_side(self, factor: str) -> DataFrame:
        """Return a factor's fitted levels with their ``n_rows`` and one effect column named after each variant."""
        effect_exprs = (
            f"{self._effect(variant)} AS {quoted(variant)}" for variant in self.variants
        )
        return (
            self._fitted(factor).select(f"{SUPPORT_COL} AS n_rows", *effect_exprs).rows
        )

    def describe(self, variant: str | None = None) -> DataFrame:
        """Return all parameters of one variant as ``factor, level, n_rows, effect``; the mean is factor 'mu'."""
        variant = variant or next(iter(self.variants))
        spark = next(iter(self.tables.values())).rows.sparkSession
        schema = "factor string, level string, n_rows bigint, effect double"
        dfs = [inline_table(spark, [("mu", None, self.n_rows, self.mean)], schema)]
        for factor, column in list(self.factors.items())[: len(self.variants[variant])]:
            levels_df = self._fitted(factor).rows.selectExpr(
                f"string({quoted(column)}) AS level",
                f"{SUPPORT_COL} AS n_rows",
                f"{self._effect(variant)} AS effect",
            )
            dfs.append(levels_df.withColumn("factor", F.lit(factor)))
        return union_all(dfs)

    @property
    def _first(self) -> Lookup:
        return next(iter(self.tables.values()))

    def _fitted(self, factor: str) -> Lookup:
        return self.tables[factor].where(f"{SUPPORT_COL} IS NOT NULL")

    def _effect(self, variant: str | None = None) -> str:
        return f"get({EFFECTS_COL}, {list(self.variants).index(variant) if variant else 0})"


def fit_effects(
    df: DataFrame,
    label_col: str,
    factors: Mapping[str, str],
    variants: Variants,
    attributes_df: DataFrame | None = None,
) -> EffectsModel:
    """Fit ``factors`` (name to column, in order) once for each of ``variants`` (name to penalties).

    ``attributes_df`` is an optional dimension table with one row per level of the first factor. Its other
    columns may be later factors: they are joined to those levels, not to every row, and are stored in the model.
    Raises ``ValueError`` if a label is null, NaN or infinite.
    """
    _validate_variants(factors, variants)
    factor_cols = list(factors.values())
    first_table, compact_levels, mean, n_rows = _fit_first_factor(
        df, label_col, factor_cols[0], _penalty_literals(variants, 0), attributes_df
    )
    tables = [first_table]

    # base_df holds the residuals before pending_tables are subtracted: one sum over _n rows per variant.
    residual_cols = [f"_residual_{variant_idx}" for variant_idx in range(len(variants))]
    input_cols = [
        quoted(column)
        for column in factor_cols
        if column not in _attribute_columns(first_table)
    ]
    base_df = df.selectExpr(
        *input_cols, f"CAST({quoted(label_col)} AS DOUBLE) AS _label"
    )
    count_sql, base_residuals = "1L", [f"_label - {double(mean)}"] * len(variants)
    skew, pending_tables = SkewProfile(df), []
    for factor_idx in range(1, len(factor_cols)):
        # Later factors only need residuals aggregated by their own keys, so materializing avoids repeating these joins.
        should_materialize = 1 < factor_idx < len(factor_cols) - 1
        required_cols = (
            factor_cols if should_materialize else factor_cols[: factor_idx + 1]
        )
        remaining_cols = [quoted(column) for column in required_cols[factor_idx:]]
        pending_tables.append(tables[-1])
        selections, residuals = [], base_residuals
        for table_idx, table in enumerate(pending_tables):
            effect_exprs = [
                f"get({EFFECTS_COL}, {i}) AS _effect_{table_idx}_{i}"
                for i in range(len(variants))
            ]
            selections.append(
                (
                    table,
                    [
                        *(
                            quoted(name)
                            for name in _attribute_columns(table)
                            if name in required_cols
                        ),
                        *effect_exprs,
                    ],
                )
            )
            residuals = [
                f"{residual} - {count_sql} * _effect_{table_idx}_{i}"
                for i, residual in enumerate(residuals)
            ]
        residual_exprs = (
            f"{residual} AS {name}" for residual, name in zip(residuals, residual_cols)
        )
        residual_df = _join_effect_tables(
            base_df, selections, first_table, compact_levels, skew
        ).selectExpr(*remaining_cols, f"{count_sql} AS _n", *residual_exprs)
        if should_materialize:
            residual_df = materialize(
                residual_df.groupBy(*remaining_cols).agg(
                    *(F.sum(name).alias(name) for name in ["_n", *residual_cols])
                )
            )
            base_df, count_sql, base_residuals, skew, pending_tables = (
                residual_df,
                "_n",
                residual_cols,
                SkewProfile(residual_df),
                [],
            )
        shrunk_effects = (
            f"sum({name}) / (sum(_n) + {penalty})"
            for name, penalty in zip(
                residual_cols, _penalty_literals(variants, factor_idx)
            )
        )
        levels_df = residual_df.groupBy(remaining_cols[0]).agg(
            F.sum("_n").alias(SUPPORT_COL),
            F.expr(array_sql(shrunk_effects)).alias(EFFECTS_COL),
        )
        table = Lookup.build(levels_df, factor_cols[factor_idx])
        tables.append(
            table.sparing(LONG_TABLE_SHARES)
            if table.n_rows * FEW_ROWS_PER_LEVEL > n_rows
            else table
        )
    penalties = {name: tuple(map(float, values)) for name, values in variants.items()}
    return EffectsModel(
        dict(factors),
        penalties,
        mean,
        n_rows,
        dict(zip(factors, tables)),
        compact_levels,
    )


def validate_penalties(penalties: Sequence[float]) -> None:
    """Reject negative or non-finite penalties, which would inflate an effect or make it undefined."""
    if not all(0 <= penalty < math.inf for penalty in penalties):
        raise ValueError(f"Penalties must be finite and not negative: {penalties}")


def _fit_first_factor(
    df: DataFrame,
    label_col: str,
    factor_col: str,
    penalties: Sequence[str],
    attributes_df: DataFrame | None,
) -> tuple[Lookup, CompactLevels | None, float | None, int]:
    """Fit the first factor and derive the global mean from its totals, which saves a scan."""
    # Convert null labels to NaN so that they propagate to the sum instead of being skipped.
    label_value = F.expr(
        f"coalesce(CAST({quoted(label_col)} AS DOUBLE), CAST('NaN' AS DOUBLE))"
    )
    totals_df = df.groupBy(quoted(factor_col)).agg(
        F.count("*").alias(SUPPORT_COL), F.sum(label_value).alias("_total")
    )
    if attributes_df is not None:
        totals_df = totals_df.join(
            attributes_df.where(f"{quoted(factor_col)} IS NOT NULL"), factor_col, "full"
        )
    totals, (n_rows, label_sum) = Lookup.build_with_totals(
        totals_df, [factor_col], [f"coalesce(sum({SUPPORT_COL}), 0)", "sum(_total)"]
    )
    if n_rows and not math.isfinite(label_sum):
        raise ValueError(
            f"Cannot fit {label_col}: it holds null, NaN or infinite values. Filter them out first."
        )
    mean = label_sum / n_rows if n_rows else None
    effects_sql = array_sql(
        f"(_total - {SUPPORT_COL} * {double(mean)}) / ({SUPPORT_COL} + {penalty})"
        for penalty in penalties
    )
    passthrough_cols = [
        quoted(name)
        for name in totals.rows.columns
        if name not in (factor_col, "_total")
    ]
    levels = totals.select(
        *passthrough_cols,
        f"{effects_sql} AS {EFFECTS_COL}",
        extra_words=ARRAY_HEADER_WORDS + len(penalties),
    )
    compact_levels = (
        None
        if levels.is_broadcast
        else _build_compact_levels(totals, _attribute_columns(levels), effects_sql)
        or _split_by_support(totals, effects_sql)
    )
    return levels, compact_levels, mean, n_rows


def _build_compact_levels(
    totals: Lookup, attribute_cols: Sequence[str], effects_sql: str
) -> CompactLevels | None:
    """Dictionary-encode the attributes in the first factor's totals, or return None if the result cannot be broadcast."""
    if not attribute_cols:
        return CompactLevels(totals, None, effects_sql) if totals.is_broadcast else None
    df = totals.rows
    key_col = quoted(totals.keys[0])
    broadcast_limit = get_setting(totals.rows.sparkSession, BROADCAST_BYTES)
    attribute_types = [df.schema[name].dataType for name in attribute_cols]
    all_discrete = all(
        data_type == StringType() or isinstance(data_type, IntegralType)
        for data_type in attribute_types
    )
    value_cols = [
        name for name in df.columns if name not in (*totals.keys, *attribute_cols)
    ]
    if (
        not all_discrete
        or totals.n_rows * (COMPACT_ROW_WORDS + len(value_cols)) * WORD_BYTES
        > broadcast_limit
    ):
        return None
    dictionary = Lookup.build(
        df.groupBy(*map(quoted, attribute_cols)).agg(F.min(key_col).alias("_kind")),
        *attribute_cols,
    )
    encoded_totals = Lookup.build(
        dictionary.attach(df).select(key_col, *value_cols, "_kind"), *totals.keys
    )
    can_broadcast = encoded_totals.n_bytes + dictionary.n_bytes <= broadcast_limit
    return (
        CompactLevels(
            encoded_totals, Lookup.measure(dictionary.rows, "_kind"), effects_sql
        )
        if can_broadcast
        else None
    )


def _split_by_support(totals: Lookup, effects_sql: str) -> CompactLevels | None:
    """Return the first factor's totals, whole or split by support, or None if most rows would still be shuffled."""
    lookup = totals if totals.is_broadcast else SplitLookup.of(totals, SUPPORT_COL)
    return lookup and CompactLevels(lookup, None, effects_sql)


def _join_effect_tables(
    df: DataFrame,
    selections: Sequence[LookupSelection],
    first_table: Lookup,
    compact_levels: CompactLevels | None,
    skew: SkewProfile,
) -> DataFrame:
    """Join the selected columns of several effect tables. Shuffle joins run first, while the rows are still narrow."""

    def should_defer_join(table: Lookup) -> bool:
        return (
            table is first_table
            or table.is_broadcast
            or table.keys[0] in _attribute_columns(first_table)
        )

    input_cols, added_cols = df.columns, {}
    if compact_levels and isinstance(compact_levels.totals, SplitLookup):
        if (
            df.isStreaming
        ):  # A split join reads the stream twice, which would double its state.
            compact_levels = None
        elif any(table is first_table for table, _ in selections):
            df = compact_levels.totals.attach_rare(df, skew=skew)
    for idx in sorted(
        range(len(selections)), key=lambda idx: should_defer_join(selections[idx][0])
    ):
        (table, select_exprs), n_cols = selections[idx], len(df.columns)
        df = (
            compact_levels.attach(df, select_exprs)
            if compact_levels and table is first_table
            else table.select(*select_exprs).attach(df, skew=skew)
        )
        added_cols[idx] = df.columns[n_cols:]
    ordered_cols = [
        *input_cols,
        *(name for idx in sorted(added_cols) for name in added_cols[idx]),
    ]
    return df if df.columns == ordered_cols else df.select(*map(quoted, ordered_cols))


def _attribute_columns(table: Lookup) -> list[str]:
    return [
        name
        for name in table.rows.columns
        if name not in (*table.keys, SUPPORT_COL, EFFECTS_COL)
    ]


def _penalty_literals(variants: Variants, factor_idx: int) -> list[str]:
    """Return each variant's penalty for one factor as a SQL literal; null if the variant omits that factor."""
    return [
        double(penalties[factor_idx] if factor_idx < len(penalties) else None)
        for penalties in variants.values()
    ]


def _validate_variants(factors: Mapping[str, str], variants: Variants) -> None:
    if not factors or not variants:
        raise ValueError("A fit needs at least one factor and one variant.")
    if len(set(factors.values())) < len(factors):
        raise ValueError(f"A column can be only one factor: {dict(factors)}")
    for name, penalties in variants.items():
        if len(penalties) > len(factors):
            raise ValueError(
                f"Variant {name} has {len(penalties)} penalties for {len(factors)} factors."
            )
        validate_penalties(penalties)
