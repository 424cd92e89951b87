"""Type 2 slowly changing dimension (SCD2) tables and as-of joins against them.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound is open-ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfit.functions.catalogue import extract_release_year
from starfit.functions.sql_text import quoted
from starfit.operators.joins import Lookup
from starfit.operators.ranking import first_per_group
from starfit.operators.timeline import Timeline
from starfit.runtime import materialize, union_all

# Sentinel for an open-ended start, in microseconds. It can be decremented or negated without overflow.
MIN_TIMESTAMP_MICROS = 2 - 2**63

VERSION_COLUMNS = (
    "movie_id",
    "is_listed",
    "title",
    "genres",
    "year",
    "valid_from",
    "valid_to",
)


def catalogue_versions(movies_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build the SCD2 history, as ``VERSION_COLUMNS``, of every movie that is in the catalogue or was ever updated.

    A movie's initial version is its row in ``movies_df``, or unlisted if it has none. Each update starts a
    version at ``changed_at``, even if it arrived late or changes nothing. Updates with the same movie and
    timestamp are deduplicated to the highest ``update_id``. A removal starts an unlisted version with null
    title, genres and year.
    """
    changes_df = first_per_group(
        updates_df, ["movie_id", "changed_at"], [F.desc("update_id")]
    ).selectExpr(
        "movie_id",
        "NOT is_removed AS is_listed",
        "IF(is_removed, NULL, title) AS title",
        "IF(is_removed, NULL, genres) AS genres",
        "changed_at AS valid_from",
    )
    listed_df = movies_df.selectExpr("movie_id", "true AS is_listed", "title", "genres")
    unlisted_df = (
        updates_df.select("movie_id")
        .distinct()
        .join(movies_df.hint("merge"), "movie_id", "left_anti")
    )
    versions_df = materialize(
        union_all(
            [changes_df, listed_df, unlisted_df.withColumn("is_listed", F.lit(False))]
        )
    )
    return (
        with_valid_to(versions_df, "movie_id")
        .withColumn("year", extract_release_year("title"))
        .select(*VERSION_COLUMNS)
    )


def with_valid_to(versions_df: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``, the key's next ``valid_from``. The input must be materialized and unique on ``key`` and ``valid_from``."""
    reversed_df = versions_df.withColumn("_time", -_to_micros("valid_from"))
    return (
        Timeline(reversed_df, "_time")
        .with_past(reversed_df, key, valid_to=("min", "valid_from"))
        .drop("_time")
    )


def join_as_of(
    facts_df: DataFrame, versions_df: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Left join each fact to the latest version of its key that starts at or before ``timestamp_col``.

    Both inputs should be materialized, and ``versions_df`` unique on ``key`` and ``valid_from``. Unmatched
    facts get nulls, and facts with a null timestamp match the version with an open-ended start.

    To avoid a fan-out to every version of a key, facts are unioned with the version start times, and a running
    max finds the start that applies. An equi-join on the key and that start then fetches the single matching row.
    """
    keyed_versions_df = versions_df.withColumn("_start", _to_micros("valid_from"))
    # Shift each start back one microsecond so that it strictly precedes facts with the same timestamp.
    start_markers_df = keyed_versions_df.where("valid_from IS NOT NULL").selectExpr(
        quoted(key), "_start AS _mark", "_start - 1 AS _time"
    )
    events_df = union_all(
        [facts_df.withColumn("_time", _to_micros(timestamp_col)), start_markers_df]
    )
    timeline = Timeline(events_df, "_time")
    keyed_facts_df = (
        timeline.with_past(events_df, key, _start=("max", "_mark"))
        .where("_mark IS NULL")
        .drop("_mark", "_time")
    )
    keyed_facts_df = keyed_facts_df.withColumn(
        "_start", F.coalesce("_start", F.lit(MIN_TIMESTAMP_MICROS))
    )
    return (
        Lookup.measure(keyed_versions_df, key, "_start")
        .attach(keyed_facts_df, skew=timeline.skew)
        .drop("_start")
    )


def _to_micros(timestamp_col: str) -> Column:
    return F.coalesce(F.unix_micros(quoted(timestamp_col)), F.lit(MIN_TIMESTAMP_MICROS))
