"""A merge-on-read table that supports upserts without a full rewrite each time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfit.functions.sql_text import quoted
from starfit.operators.joins import WORD_BYTES, Lookup
from starfit.operators.ranking import first_per_group
from starfit.runtime import BROADCAST_BYTES, get_setting, union_all
from starfit.sources.store import Store, TableVersion

# A Bloom filter row has a header, an index and one word of bits. More keys per word would give too many false positives.
MASK_ROW_WORDS, MAX_KEYS_PER_WORD = 3, 48


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key: the highest by ``precedence`` of all rows written, with nulls ranked lowest.

    An upsert writes only the changes as a delta version, which readers merge with the latest snapshot.
    The result does not depend on write order, so changes may be late, out of order or duplicated.
    After ``max_pending`` deltas, the next upsert compacts the table into a new snapshot.

    A boolean column listed in ``sticky`` stays true for a key once any upsert has set it to true.
    """

    store: Store
    name: str
    keys: Sequence[str]
    precedence: Sequence[str]
    sticky: Sequence[str] = ()
    max_pending: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.store.has(self.name)

    def upsert(self, changes: DataFrame) -> None:
        """Atomically apply ``changes``, which may contain duplicate keys. A failure leaves the table unchanged."""
        live_versions = self._live_versions()
        is_snapshot = not live_versions or len(live_versions) > self.max_pending
        existing_dfs = map(
            self.store.read_version, live_versions if is_snapshot else []
        )
        self.store.write(
            self.name,
            self._merged(self._winners(changes), *existing_dfs),
            notes={"is_snapshot": is_snapshot},
        )

    def read(self) -> DataFrame:
        """Return the current row for each key.

        If the changed keys can be broadcast, unchanged rows are not shuffled. Otherwise, a Bloom filter skips most of them.
        """
        *deltas, snapshot = map(
            self.store.read_version,
            self._live_versions() or [self.store.newest(self.name)],
        )
        changed_keys = (
            Lookup.measure(union_all(deltas).select(*self.keys), *self.keys)
            if deltas
            else None
        )
        n_words = get_setting(self.store.spark, BROADCAST_BYTES) // (
            MASK_ROW_WORDS * WORD_BYTES
        )
        if changed_keys is not None and changed_keys.is_broadcast:
            matched_df = changed_keys.attach(snapshot, "left_semi")
            unmatched_df = changed_keys.attach(snapshot, "left_anti")
        elif (
            changed_keys is not None
            and changed_keys.n_rows <= n_words * MAX_KEYS_PER_WORD
        ):
            matched_df, unmatched_df = self._part_by_mask(
                snapshot, changed_keys.rows, n_words
            )
        else:
            return self._merged(*deltas, snapshot)
        return union_all([self._merged(*deltas, matched_df), unmatched_df])

    def _part_by_mask(
        self, df: DataFrame, keys_df: DataFrame, n_words: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using a Bloom filter built from ``keys_df``."""
        key_schema = union_all(
            [df.select(*self.keys), keys_df]
        ).schema  # Use common types, since hashes depend on type
        key_hash = F.xxhash64(
            *(F.col(quoted(field.name)).cast(field.dataType) for field in key_schema)
        )
        word_index = F.pmod("_digest", F.lit(n_words))
        bits = "shiftleft(1L, int(shiftrightunsigned(_digest, {}) % 64))"
        bits = F.expr(f"{bits.format(58)} | {bits.format(52)}")
        bloom_df = (
            keys_df.select(key_hash.alias("_digest"))
            .groupBy(word_index.alias("_word"))
            .agg(F.bit_or(bits).alias("_mask"))
        )
        joined_df = Lookup.build(bloom_df, "_word").attach(
            df.withColumn("_digest", key_hash).withColumn("_word", word_index)
        )
        may_match = F.zeroifnull("_mask").bitwiseAND(bits) == bits
        return tuple(
            joined_df.where(condition).drop("_digest", "_word", "_mask")
            for condition in (may_match, ~may_match)
        )

    def _merged(self, *dfs: DataFrame) -> DataFrame:
        """Merge DataFrames into one row per key. Each input must already have unique keys, which prevents skew."""
        if len(dfs) == 1:
            return dfs[0]
        sticky_flags = {
            name: F.max(name).over(Window.partitionBy(*self.keys))
            for name in self.sticky
        }
        return self._winners(union_all(dfs).withColumns(sticky_flags))

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_group(
            df, self.keys, [F.desc_nulls_last(name) for name in self.precedence]
        )

    def _live_versions(self) -> list[TableVersion]:
        live_versions = []
        for version in self.store.versions(self.name):
            live_versions.append(version)
            if version.notes["is_snapshot"]:
                break
        return live_versions
