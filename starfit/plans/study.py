"""The rating study: split the data, fit and diagnose, tune, refit, and compare four models.

:func:`run_study` runs the full pipeline from the two text exports. The other jobs run individual
stages on pre-split tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.ratings import JOINED_COLUMNS, RATING_COLUMNS
from starfit.functions.statistics import rmse
from starfit.operators import diagnostics, profiling
from starfit.operators.effects import EffectsModel
from starfit.operators.evaluation import (
    error,
    aggregate_metrics_by_model,
    union_train_and_holdout,
)
from starfit.operators.joins import Lookup
from starfit.operators.previews import preview_sets
from starfit.operators.rating_models import (
    ALL_REGULARIZED,
    BASELINE,
    FACTORS,
    IS_KNOWN,
    UNREGULARIZED_MODELS,
    RMSE_DECIMALS,
    MODEL_SPECS,
    TARGET_RMSE,
    fit_variants,
    predict_known,
    build_variants,
)
from starfit.operators.splits import three_way_split
from starfit.operators.tuning import best_penalties, tuning_curves
from starfit.runtime import run_concurrently, materialize_columns, union_all
from starfit.sources.files import fingerprint
from starfit.sources.model_store import load_or_fit_model
from starfit.sources.store import Store
from starfit.sources.tables import SourceTables
from starfit.sources.text_files import (
    TextExports,
    catalogue_from_lines,
    get_rejected_lines,
)

SPLITS = ("train", "test", "validation")


def run_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full study on two text exports and return the validation RMSE of the four models.

    Every stage writes its tables to ``output_dir``. A rerun on unchanged exports resumes after the
    last completed stage; changed exports create a new version of every table. Validation ratings
    are never used for fitting or penalty tuning.
    """
    store, n_usable = _run_stages(spark, ratings_path, movies_path, output_dir)
    return store.read("comparison").selectExpr(
        "model", "method", f"{n_usable}L AS n_usable", "n_scored", "lam", "rmse"
    )


def build_study_report(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages of :func:`run_study` and store a summary with one row per model as ``report``.

    Each row has the validation RMSE, the optimal-penalty message, the test RMSE when fitted on train
    only, the improvement over the baseline, and flags for being the best model and meeting the target.
    """
    store, n_usable = _run_stages(spark, ratings_path, movies_path, output_dir)

    def build_report() -> DataFrame:
        comparison = store.read("comparison")
        tuned_scores = store.read("best_penalties").withColumnRenamed(
            "rmse", "test_rmse"
        )
        test_scores = union_all([store.read("plain_scores"), tuned_scores]).select(
            "model", "message", "test_rmse"
        )
        baseline_rmse = (
            comparison.where(F.col("model") == BASELINE.label).first().exact_rmse
        )
        return comparison.join(test_scores, "model").select(
            "model",
            "method",
            F.lit(n_usable).cast("bigint").alias("n_usable"),
            "lam",
            "message",
            F.round("test_rmse", RMSE_DECIMALS).alias("test_rmse"),
            "rmse",
            (F.col("model") == F.lit(store.read("headline").first().best_model)).alias(
                "is_best"
            ),
            _improvement_pct(
                F.col("exact_rmse"), F.lit(baseline_rmse).cast("double")
            ).alias("gain_pct"),
            (F.col("rmse") <= TARGET_RMSE).alias("meets_target"),
        )

    return store.stage("report", build_report)


def prepare_splits(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Load two text exports into ``catalogue``, ``quarantine`` and ``splits``, overwriting existing tables."""
    return _split_exports(
        Store(spark, output_dir), TextExports(spark, ratings_path, movies_path)
    )


def read_split(store: Store, split_name: str) -> DataFrame:
    """Read the stored 'train', 'test' or 'validation' split. Partition pruning skips the other splits."""
    return store.read("splits").where(F.col("split") == split_name)


def diagnose_models(
    store: Store, train: DataFrame, test: DataFrame, movies: DataFrame
) -> DataFrame:
    """Store the two unregularized models and their residual tables; return their training and test RMSE."""

    def run_diagnostics() -> DataFrame:
        model = load_or_fit_model(
            store,
            "plain_models",
            lambda: fit_variants(train, movies, build_variants(UNREGULARIZED_MODELS)),
        )
        predictions = materialize_columns(
            model.predict(union_train_and_holdout(train, test)).drop(
                "n_genres", "n_year"
            )
        )
        baseline_residuals, four_effect_residuals = (
            predictions.where("NOT is_held").withColumn(
                "residual", error(spec.prediction)
            )
            for spec in UNREGULARIZED_MODELS
        )
        store.stages(
            {
                "residual_histogram": lambda: diagnostics.histogram(baseline_residuals),
                "residuals_by_genres": lambda: diagnostics.residual_trend_by_genres(
                    baseline_residuals
                ),
                "residuals_by_month": lambda: diagnostics.residual_trend_by_month(
                    baseline_residuals
                ),
                "residuals_by_year": lambda: diagnostics.residual_trend(
                    baseline_residuals, "year"
                ),
                "residuals_by_support": lambda: diagnostics.summarize_by_support(
                    four_effect_residuals, FACTORS
                ),
                "singleton_movies": lambda: profiling.singleton_share(train),
            }
        )
        return _score_unregularized_models(model, predictions)

    return store.stage("plain_scores", run_diagnostics)


def compare_models(
    store: Store,
    train: DataFrame,
    test: DataFrame,
    validation: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Tune on ``test``, refit all four models on ``train`` plus ``test``, and score them on ``validation``.

    Stores ``tuning_curves``, ``refitted_models`` and the returned ``comparison``, which has the
    columns ``model, method, lam, n_scored, rmse`` and the unrounded ``exact_rmse``.
    """
    curves = store.stage("tuning_curves", lambda: tuning_curves(train, test, movies))

    def refit() -> EffectsModel:
        penalty_by_model = dict(best_penalties(curves).select("model", "lam").collect())
        variants = {
            spec.prediction: spec.penalties(penalty_by_model.get(spec.label) or 0.0)
            for spec in MODEL_SPECS
        }
        return fit_variants(train.unionByName(test), movies, variants)

    refitted_model = load_or_fit_model(store, "refitted_models", refit)
    return store.stage(
        "comparison", lambda: _score_refitted_models(refitted_model, validation)
    )


def rating_study_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full study on the exports in ``data_dir`` and return the validation RMSE of the four models."""
    return run_study(spark, *SourceTables(spark, data_dir).export_paths, output_dir)


def prepare_rating_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the exports in ``data_dir`` and split them into train, test and validation with no unseen users or movies."""
    return prepare_splits(
        spark, *SourceTables(spark, data_dir).export_paths, output_dir
    )


def rating_study_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report penalties, test and validation RMSE, improvements and the best model for the exports in ``data_dir``."""
    return build_study_report(
        spark, *SourceTables(spark, data_dir).export_paths, output_dir
    )


def split_previews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the splits and ``previews``: the row count and first three rows of the development and validation sets."""
    store = Store(spark, output_dir)
    exports = TextExports(spark, *SourceTables(spark, data_dir).export_paths)
    return store.write(
        "previews", preview_sets(_split_exports(store, exports), exports.usable_ratings)
    )


def fit_score_diagnose(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the baseline and four-effect models, score them on the holdout and store their diagnostics."""
    tables = SourceTables(spark, data_dir)
    return diagnose_models(
        Store(spark, output_dir), tables.history, tables.holdout, tables.movies
    )


def tune_refit_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune on the holdout, refit the four models on history plus holdout, and compare them on the final ratings."""
    return compare_on_tables(
        Store(spark, output_dir), SourceTables(spark, data_dir)
    ).drop("exact_rmse")


def study_report_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the report's key metrics: dataset size, best model, improvement over the baseline and target check."""
    store = Store(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    development = tables.history.unionByName(tables.holdout)
    comparison, size = run_concurrently(
        spark,
        [
            lambda: compare_on_tables(store, tables),
            profiling.matrix_size(development).first,
        ],
    )
    metrics = headline(comparison).selectExpr(
        f"{size.n_ratings}L AS n_rows",
        f"{len({*development.columns, *tables.movies.columns})} AS n_columns",
        f"{size.n_users}L AS n_users",
        f"{size.n_movies}L AS n_movies",
        "*",
    )
    return store.write("report_figures", metrics)


def compare_on_tables(store: Store, tables: SourceTables) -> DataFrame:
    """Run :func:`compare_models` on the history, holdout and final ratings in ``tables``."""
    return compare_models(
        store, tables.history, tables.holdout, tables.final, tables.movies
    )


def headline(comparison: DataFrame) -> DataFrame:
    """Return one row: the best model (simplest on ties), Model 3's improvement over the baseline and the target check."""
    model_order = F.array_position(
        F.lit([spec.label for spec in MODEL_SPECS]), F.col("model")
    )
    baseline_rmse, all_regularized_rmse = (
        F.max(F.when(F.col("model") == spec.label, F.col("exact_rmse")))
        for spec in (BASELINE, ALL_REGULARIZED)
    )
    return comparison.where("rmse IS NOT NULL").agg(
        F.min_by("model", F.struct("rmse", model_order)).alias("best_model"),
        F.min_by("method", F.struct("rmse", model_order)).alias("best_method"),
        F.min("rmse").alias("best_rmse"),
        _improvement_pct(all_regularized_rmse, baseline_rmse).alias("gain_pct"),
        (F.min("rmse") <= TARGET_RMSE).alias("meets_target"),
    )


def _improvement_pct(model_rmse: Column, baseline_rmse: Column) -> Column:
    return F.round(
        F.try_divide(F.abs(model_rmse - baseline_rmse), baseline_rmse) * 100, 2
    )


def _run_stages(
    spark: SparkSession, ratings_path: str, movies_path: str, output_dir: str | None
) -> tuple[Store, int]:
    """Run or resume all study stages and return the table store and the number of usable ratings."""
    store = Store(
        spark, output_dir, resume_key=fingerprint(spark, ratings_path, movies_path)
    )
    exports = TextExports(spark, ratings_path, movies_path)
    splits = _split_exports(store, exports)
    catalogue = store.read("catalogue")
    train, test, validation = (
        read_split(store, name).select(*RATING_COLUMNS) for name in SPLITS
    )

    def run_comparison() -> None:
        comparison = compare_models(store, train, test, validation, catalogue)
        curves = store.read("tuning_curves")
        store.stages(
            {
                "headline": lambda: headline(comparison),
                "best_penalties": lambda: best_penalties(curves),
            }
        )

    def build_profile() -> DataFrame:
        return profiling.compute_density(train.union(test)).withColumn(
            "n_columns", F.lit(len(JOINED_COLUMNS))
        )

    n_usable, *_ = run_concurrently(
        spark,
        [
            splits.count,
            run_comparison,
            lambda: diagnose_models(store, train, test, catalogue),
            lambda: store.stage("profile", build_profile),
            lambda: store.stage(
                "previews", lambda: preview_sets(splits, exports.usable_ratings)
            ),
        ],
    )
    return store, n_usable


def _split_exports(store: Store, exports: TextExports) -> DataFrame:
    def build_splits() -> DataFrame:
        rating_lines, movie_lines = exports.lines
        usable_ratings = exports.usable_ratings.select(*RATING_COLUMNS)
        split_ratings, catalogue, _ = run_concurrently(
            store.spark,
            [
                lambda: three_way_split(
                    usable_ratings, "rating", ["movie_id", "user_id"]
                ),
                lambda: Lookup.measure(
                    store.stage("catalogue", lambda: catalogue_from_lines(movie_lines)),
                    "movie_id",
                ),
                lambda: store.stage(
                    "quarantine", lambda: get_rejected_lines(rating_lines, movie_lines)
                ),
            ],
        )
        joined = catalogue.attach(split_ratings)
        return joined.select(
            *JOINED_COLUMNS, "year", "drawn_first", "drawn_second", "split"
        )

    return store.stage("splits", build_splits, partition_by=["split"])


def _score_unregularized_models(
    model: EffectsModel, predictions: DataFrame
) -> DataFrame:
    def build_metrics(prediction_column: str) -> dict[str, Column]:
        return {
            "mu": F.lit(model.mean).cast("double"),
            "n_fit": F.expr("count_if(NOT is_held)"),
            "n_scored": F.expr(f"count_if(is_held AND {IS_KNOWN})"),
            "n_skipped": F.expr(f"count_if(is_held AND NOT {IS_KNOWN})"),
            "train_rmse": rmse(
                F.expr(f"IF(is_held, NULL, rating - {prediction_column})")
            ),
            "test_rmse": rmse(
                F.expr(f"IF(is_held, rating - {prediction_column}, NULL)")
            ),
        }

    return aggregate_metrics_by_model(
        predictions,
        {spec.label: build_metrics(spec.prediction) for spec in UNREGULARIZED_MODELS},
    )


def _score_refitted_models(
    refitted_model: EffectsModel, validation: DataFrame
) -> DataFrame:
    metrics = {
        spec.label: {
            "method": F.lit(spec.method),
            "lam": F.lit(max(refitted_model.variants[spec.prediction])),
            "n_scored": F.count("*"),
            "rmse": F.round(rmse(error(spec.prediction)), RMSE_DECIMALS),
            "exact_rmse": rmse(error(spec.prediction)),
        }
        for spec in MODEL_SPECS
    }
    return aggregate_metrics_by_model(
        predict_known(refitted_model, validation), metrics
    )
