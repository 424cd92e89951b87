"""End-to-end tests for the study pipeline, from text files to the model comparison table, and for the CLI."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from starfit.functions.ratings import RATING_COLUMNS
from starfit.operators.previews import preview_sets
from starfit.plans import loading_sql, residuals_sql, study, study_sql
from starfit.runtime import inline_table
from starfit.sources.store import Store
from starfit.sources.text_files import TextExports
from tests.brute_force import assert_valid_three_way_split
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, run_sql


def export_text(data_dir: str, folder: Path) -> list[str]:
    """Export the rating and movie line tables as text files, sorted by content instead of by line number."""
    for name in ("rating_lines", "movie_lines"):
        lines = run_sql(data_dir, f"SELECT line FROM {name} ORDER BY line")[
            "line"
        ].to_pylist()
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return [str(folder / "rating_lines"), str(folder / "movie_lines")]


def export_paths(store: Store) -> list[str]:
    return [
        str(Path(store.folder).with_name(name))
        for name in ("rating_lines", "movie_lines")
    ]


def expected_line_tables(data_dir: str) -> dict[str, pa.Table]:
    """Return the rating and movie line tables, renumbered to match the output of :func:`export_text`."""
    query_prefix = "SELECT row_number() OVER (ORDER BY line) AS line_no, line FROM"
    return {
        name: run_sql(data_dir, f"{query_prefix} {name}")
        for name in ("rating_lines", "movie_lines")
    }


def count_committed_versions(folder: Path) -> dict[str, int]:
    return {table.name: len(list(table.glob("v*.json"))) for table in folder.iterdir()}


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    """Run the full study on text files and return its table store and result."""
    folder = tmp_path_factory.mktemp("study")
    result = study.run_study(
        spark, *export_text(awkward_dir, folder), str(folder / "out")
    )
    return Store(spark, folder / "out"), result


def test_splits_contain_each_valid_line_exactly_once(awkward_dir, finished):
    store, _ = finished
    splits_df = store.read("splits")
    expected = run_sql(
        awkward_dir, f"SELECT * EXCLUDE (line_no) FROM ({loading_sql.JOINED_EXPORTS})"
    )
    assert_same_rows(splits_df.select(*expected.column_names), expected)
    assert_valid_three_way_split(splits_df.toPandas())
    expected_rejected = run_sql(
        awkward_dir, loading_sql.REJECTED_LINES, **expected_line_tables(awkward_dir)
    )
    assert_same_rows(store.read("quarantine"), expected_rejected)
    assert "PartitionFilters: [isnotnull(split" in physical_plan(
        study.read_split(store, "test")
    )


def test_splits_are_independent_of_input_order_and_format(spark, awkward_dir, finished):
    assert collect_sorted_rows(
        study.prepare_rating_splits(spark, awkward_dir)
    ) == collect_sorted_rows(finished[0].read("splits"))


def test_results_and_stored_tables_match_sql_reference(awkward_dir, finished):
    store, result = finished
    split_by_table = {
        "ratings": "train",
        "holdout_ratings": "test",
        "final_ratings": "validation",
    }
    tables = {
        table: study.read_split(store, split).select(*RATING_COLUMNS).toArrow()
        for table, split in split_by_table.items()
    }
    tables["movies"] = store.read("catalogue").drop("year").toArrow()

    expected = run_sql(awkward_dir, study_sql.MODEL_COMPARISON, **tables)
    assert_same_rows(result.select(*expected.column_names), expected)
    counts = (store.read("splits").count(), tables["final_ratings"].num_rows)
    assert set(collect_sorted_rows(result.select("n_usable", "n_scored"))) == {counts}
    for name, query in {
        "plain_scores": study_sql.UNREGULARIZED_MODEL_SCORES,
        "residual_histogram": residuals_sql.RESIDUAL_HISTOGRAM,
        "residuals_by_month": residuals_sql.RESIDUALS_BY_MONTH,
        "residuals_by_year": residuals_sql.RESIDUALS_BY_YEAR,
        "residuals_by_genres": residuals_sql.RESIDUALS_BY_GENRES,
        "residuals_by_support": residuals_sql.RESIDUALS_BY_SUPPORT,
    }.items():
        assert_same_rows(store.read(name), run_sql(awkward_dir, query, **tables))
    assert store.read("tuning_curves").count() == 82
    expected_metrics = run_sql(awkward_dir, study_sql.REPORT_METRICS, **tables)
    profile_df = store.read("profile").selectExpr(
        "n_ratings AS n_rows", "n_columns", "n_users", "n_movies"
    )
    for metrics_df in (store.read("headline"), profile_df):
        assert_same_rows(metrics_df, expected_metrics.select(metrics_df.columns))

    report = study.build_study_report(
        store.spark, *export_paths(store), store.folder
    ).toPandas()
    report = report.set_index("model").sort_index()
    best = expected_metrics.to_pylist()[0]
    curves = store.read("tuning_curves").toPandas()
    unregularized_scores = store.read("plain_scores").orderBy("model").toPandas()
    test_rmses = [*unregularized_scores.test_rmse, *curves.groupby("model").rmse.min()]
    assert list(report.test_rmse) == pytest.approx(test_rmses, abs=5e-6)
    assert list(report.message.dropna()) == [
        f"Optimal lambda is {lam:g}" for lam in report.lam[2:]
    ]
    assert list(report.index[report.is_best]) == [best["best_model"]]
    assert (report.gain_pct["Baseline"], report.gain_pct["Model 3"]) == (
        0,
        best["gain_pct"],
    )
    assert list(report.meets_target) == list(report.rmse <= 0.8649)


def test_previews_return_first_rows_regardless_of_leading_line_limit(
    awkward_dir, finished
):
    store, _ = finished
    splits_df = store.read("splits")
    valid_ratings_df = TextExports(store.spark, *export_paths(store)).usable_ratings
    expected = run_sql(
        awkward_dir,
        study_sql.SPLIT_PREVIEWS,
        splits=splits_df.toArrow(),
        **expected_line_tables(awkward_dir),
    )
    assert_same_rows(store.read("previews"), expected)
    assert_same_rows(
        preview_sets(splits_df, valid_ratings_df, leading_lines=2), expected
    )


def test_study_resumes_after_interruption_and_recomputes_on_input_change(
    spark, awkward_dir, finished, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    input_paths = export_text(awkward_dir, tmp_path)
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "best_penalties", raise_interrupted)
        study.run_study(spark, *input_paths, str(output_dir))
    assert "tuning_curves" in count_committed_versions(output_dir)
    assert "comparison" not in count_committed_versions(output_dir)

    assert collect_sorted_rows(
        study.run_study(spark, *input_paths, str(output_dir))
    ) == collect_sorted_rows(finished[1])
    assert set(count_committed_versions(output_dir).values()) == {1}

    with open(input_paths[0], "a") as ratings_file:
        ratings_file.write("1::2::3::4\n")
    assert (
        study.run_study(spark, *input_paths, str(output_dir)).first().n_usable
        == finished[1].first().n_usable + 1
    )
    assert set(count_committed_versions(output_dir).values()) == {2}


def test_headline_breaks_rmse_ties_by_simplest_model(spark):
    rows = [
        ("Model 3", "d", 0.9, 0.899996),
        ("Model 2", "c", 0.9, 0.900004),
        ("Baseline", "a", 1.0, 1.0),
    ]
    comparison_df = inline_table(
        spark, rows, "model string, method string, rmse double, exact_rmse double"
    )
    assert collect_sorted_rows(study.headline(comparison_df)) == [
        ("Model 2", "c", 0.9, 10.0, False)
    ]
