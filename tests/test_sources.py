"""Tests for text file I/O, versioned outputs and upserts, including write failures."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starfit.errors import IncompleteOutputError, MissingInputError
from starfit.functions.ratings import RATING_COLUMNS
from starfit.plans import fitting, loading, maintenance, maintenance_sql
from starfit.runtime import inline_table
from starfit.sources.current_tables import CurrentCatalogue, CurrentRatings
from starfit.sources.files import Files
from starfit.sources.store import Store
from starfit.sources.tables import SCHEMAS, SourceTables
from starfit.sources.text_files import read_lines, write_lines
from starfit.sources.upserts import UpsertTable
from tests.awkward import START_TIME, write_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
    write_table,
)


def with_failing_expression(df):
    """Return a DataFrame that raises an error when evaluated."""
    return df.where(F.expr(f"assert_true(xxhash64({df.columns[0]}) = 0) IS NULL"))


def test_ratings_round_trip_through_text_files(spark, awkward_dir, tmp_path):
    ratings_df = (
        SourceTables(spark, awkward_dir)
        .read("ratings")
        .where("rating IS NULL OR rating < 100")
    )
    write_lines(ratings_df.repartition(3), RATING_COLUMNS, str(tmp_path / "export"))
    assert collect_sorted_rows(
        loading.import_ratings(spark, str(tmp_path / "export"))
    ) == collect_sorted_rows(ratings_df)


def test_import_movies_preserves_text_verbatim(spark, tmp_path):
    lines = [
        '1::"Quoted" Tale, The (1999)::A',
        "2::Café: Part II (2001)::C",
        "3::short",
        "4::::",
    ]
    (tmp_path / "movies.dat").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert collect_sorted_rows(
        loading.import_movies(spark, str(tmp_path / "movies.dat"))
    ) == [
        (1, '"Quoted" Tale, The (1999)', "A", 1999),
        (2, "Café: Part II (2001)", "C", 2001),
        (3, "short", None, None),
        (4, "", "", None),
    ]


def test_line_numbers_are_consecutive_across_input_splits_and_files(spark, tmp_path):
    lines = [f"line {n}" if n % 7 else "" for n in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:500]) + "\n")
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[500:800]).encode())
    )
    (tmp_path / "c.txt").write_text("\n".join(lines[800:]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == list(
            enumerate(lines, start=1)
        )


def test_quarantined_lines_include_line_numbers(spark, tmp_path):
    (tmp_path / "ratings").write_text("1::2::3::4\n\n1::2::9::4\n")
    (tmp_path / "movies").write_text("2::B::x\n2::A::x\n2::A::x\n")
    assert collect_sorted_rows(
        loading.quarantine_lines(
            spark, str(tmp_path / "ratings"), str(tmp_path / "movies")
        )
    ) == [
        ("movie_lines", 1, "2::B::x", "repeated_id"),
        ("movie_lines", 3, "2::A::x", "repeated_id"),
        ("rating_lines", 2, "", "bad_user_id"),
        ("rating_lines", 3, "1::2::9::4", "off_scale"),
    ]


@pytest.mark.parametrize(
    "job", [loading.import_ratings, loading.import_movies, fitting.movie_effects]
)
def test_missing_input_raises_error_with_path(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(spark, str(tmp_path / "nowhere"))


def test_table_overwrite_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write("numbers", with_failing_expression(spark.range(5)))
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(2))
    assert [
        store.read_version(version).count() for version in store.versions("numbers")
    ] == [2, 3]


def test_scoring_rejects_missing_uncommitted_or_corrupt_model(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def score():
        return fitting.score_requests(
            SourceTables(spark, awkward_dir).read("score_requests"), str(tmp_path)
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.raises(MissingInputError):
        score()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "write_json", raise_interrupted)
        fitting.train_and_save_model(spark, awkward_dir, str(tmp_path))
    with pytest.raises(IncompleteOutputError, match="finished"):
        score()

    fitting.train_and_save_model(spark, awkward_dir, str(tmp_path))
    assert not score().where("pred IS NOT NULL").isEmpty()
    next(tmp_path.glob("model/v000002/*=user/*.parquet")).write_bytes(b"")
    with pytest.raises(IncompleteOutputError, match="lost"):
        score()


def test_upserts_are_consistent_across_snapshots(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = UpsertTable(store, "prices", ["key"], ["time"], max_pending=2)
    expected = {}
    for time in (5, 1, 9, 9, 2, 7):
        changes = [(None, time), (time % 3, time), (time % 3, time - 1)]
        table.upsert(inline_table(spark, changes, "key int, time int"))
        for key, updated_at in changes:
            expected[key] = max(updated_at, expected.get(key, 0))
        assert dict(collect_sorted_rows(table.read())) == expected
        assert table.read().count() == len(expected)
    assert (
        sum(version.notes["is_snapshot"] for version in store.versions("prices")) == 2
    )


@pytest.mark.parametrize(
    ("kind", "start", "changes", "definition"),
    [
        (CurrentRatings, "ratings", "rating_feed", maintenance_sql.CURRENT_RATINGS),
        (
            CurrentCatalogue,
            "movies",
            "movie_updates",
            maintenance_sql.CURRENT_CATALOGUE,
        ),
    ],
    ids=["ratings", "catalogue"],
)
def test_merges_are_incremental_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, kind, start, changes, definition
):
    tables = SourceTables(spark, awkward_dir)
    target_table = kind(Store(spark, tmp_path))
    changes = tables.read(changes)
    target_table.load(tables.read(start))
    target_table.merge(changes.where(f"{changes.columns[0]} % 2 = 0"))
    rows_before_failure = collect_sorted_rows(target_table.read())
    with pytest.raises(PySparkException):
        target_table.merge(with_failing_expression(changes))
    assert collect_sorted_rows(target_table.read()) == rows_before_failure
    for batch_df in (changes.where(f"{changes.columns[0]} % 2 = 1"), changes):
        target_table.merge(batch_df)
        assert_same_rows(target_table.read(), run_sql(awkward_dir, definition))


def test_weekly_refresh_refits_only_changed_weeks(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path / "data")
    output_dir = tmp_path / "out"
    maintenance.refresh_model_weekly(spark, data_dir, str(output_dir))
    last_week_late_events = [
        (10_000, 1, 2, 4.0, START_TIME, START_TIME.replace(day=24))
    ]
    write_table(
        tmp_path / "data/rating_feed.parquet/part-1.parquet",
        last_week_late_events,
        SCHEMAS["rating_feed"],
    )

    result = maintenance.refresh_model_weekly(spark, data_dir, str(output_dir))
    assert_same_rows(result, run_sql(data_dir, maintenance_sql.WEEKLY_MODELS))
    version_counts = {
        week.name: len(list(week.glob("model/v*.json")))
        for week in (output_dir / "weeks").iterdir()
    }
    assert version_counts == {"2024-03-04": 1, "2024-03-11": 1, "2024-03-18": 2}
