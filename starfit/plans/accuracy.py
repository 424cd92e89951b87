"""Accuracy evaluation and error analysis of the additive models on held-out ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.statistics import round_for_report, rmse
from starfit.functions.times import nearest_month
from starfit.operators import evaluation
from starfit.operators.backtest import backtest_by_year
from starfit.operators.effects import fit_effects
from starfit.operators.evaluation import error
from starfit.operators.intervals import half_width
from starfit.operators.joins import enrich_top_k
from starfit.operators.ranking import top_k_rows
from starfit.operators.rating_models import (
    ALL_REGULARIZED,
    BASELINE,
    DEFAULT_PENALTY,
    FACTORS,
    FOUR_EFFECTS,
    IS_KNOWN,
    RMSE_DECIMALS,
    MODEL_SPECS,
    TARGET_RMSE,
    fit_four_effects,
    fit_variants,
    movie_attributes,
    predict_known,
    build_variants,
)
from starfit.plans.fitting import holdout_predictions
from starfit.runtime import materialize
from starfit.sources.store import Store
from starfit.sources.tables import SourceTables

N_LARGEST_ERRORS = 100
RANKING_DEPTH = 10
BOOTSTRAP_SEED = 1
INTERVAL_COVERAGE = 0.9


def holdout_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout RMSE of the four untuned models, with scored and unscored counts and a log message."""
    prediction_cols = {spec.label: spec.prediction for spec in MODEL_SPECS}
    scores = evaluation.rmse_by_model(
        holdout_predictions(spark, data_dir), prediction_cols
    )
    return scores.selectExpr(
        "*",
        f"concat(model, ' RMSE is ', CAST(rmse AS DECIMAL(9, {RMSE_DECIMALS}))) AS message",
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a 90% prediction interval for each user-movie pair in the final set.

    Widths are estimated from holdout errors on movies with a similar rating count. The fraction
    of final ratings that fall within their interval is written to ``interval_coverage``.
    """
    tables = SourceTables(spark, data_dir)
    band_expr = f"{evaluation.support_band('movie')} AS band"
    model = fit_four_effects(tables.history, tables.movies)
    errors = predict_known(model, tables.holdout).selectExpr(
        band_expr, "rating - pred AS error"
    )
    final_predictions = predict_known(model, tables.final).selectExpr(
        "user_id", "movie_id", "rating", "pred", band_expr
    )
    intervals = materialize(
        final_predictions.withColumn(
            "half_width", half_width(errors, INTERVAL_COVERAGE)
        )
    )
    coverage = intervals.selectExpr(
        "count(*) AS n_scored",
        "avg(double(abs(rating - pred) <= half_width)) AS coverage",
    )
    Store(spark, output_dir).write("interval_coverage", coverage)
    return intervals.drop("rating").distinct()


def holdout_error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout RMSE with and without regularization, bucketed by movie or user rating count."""
    tables = SourceTables(spark, data_dir)
    model = fit_variants(
        tables.history, tables.movies, build_variants((FOUR_EFFECTS, ALL_REGULARIZED))
    )
    prediction_cols = {
        "rmse_plain": FOUR_EFFECTS.prediction,
        "rmse_shrunk": ALL_REGULARIZED.prediction,
    }
    return evaluation.error_by_support(
        predict_known(model, tables.holdout), ["movie", "user"], prediction_cols
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half-star bucket, with RMSE before and after clipping to the scale."""
    return evaluation.calibration(_score_holdout(SourceTables(spark, data_dir)))


def largest_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's 100 largest absolute holdout errors, with titles and rating counts."""
    tables = SourceTables(spark, data_dir)
    scored = _score_holdout(tables).withColumn("residual", error())
    top_errors = top_k_rows(
        scored,
        [round_for_report(F.abs("residual")).desc(), "user_id", "movie_id", "rating"],
        N_LARGEST_ERRORS,
    )
    support_exprs = ("n_movie AS n_movie_ratings", "n_user AS n_user_ratings")
    return enrich_top_k(
        top_errors, tables.movies.select("movie_id", "title"), "movie_id"
    ).selectExpr(
        "place",
        "user_id",
        "movie_id",
        "title",
        "rating",
        "pred",
        "residual",
        *support_exprs,
    )


def cold_start_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error on unseen users and movies, which a holdout restricted to known ones would hide."""
    tables = SourceTables(spark, data_dir)
    model = fit_four_effects(tables.history, tables.movies)
    return evaluation.error_by_novelty(
        model.predict(tables.holdout, unseen_effect=0), model.mean
    )


def holdout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 per user over their held-out movies."""
    return evaluation.ranking_quality(
        _score_holdout(SourceTables(spark, data_dir)), RANKING_DEPTH
    )


def model_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model's improvement over the baseline is statistically significant."""
    challengers = {
        spec.label: spec.prediction for spec in MODEL_SPECS if spec is not BASELINE
    }
    return evaluation.paired_significance_test(
        holdout_predictions(spark, data_dir), BASELINE.prediction, challengers
    )


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% interval for the regularized model's holdout RMSE and check its upper bound against the target."""
    interval = evaluation.bootstrap_rmse(
        _score_holdout(SourceTables(spark, data_dir)), BOOTSTRAP_SEED
    )
    return interval.withColumn("surely_meets_target", F.col("rmse_high") <= TARGET_RMSE)


def effect_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report RMSE and explained variance as each effect is added, from the global mean to all four effects."""
    tables = SourceTables(spark, data_dir)
    steps = ["mu", *FACTORS]
    model = fit_variants(
        tables.history,
        tables.movies,
        {f"after_{step}": (0,) * n for n, step in enumerate(steps)},
    )
    has_variance = F.expr(
        "min(IF(is_held, NULL, rating)) < max(IF(is_held, NULL, rating))"
    )
    train_stddev = rmse(F.expr("IF(is_held, NULL, rating - after_mu)"))

    def build_metrics(n_effects: int, last_factor: str) -> dict[str, Column]:
        train_rmse = rmse(F.expr(f"IF(is_held, NULL, rating - after_{last_factor})"))
        return {
            "n_effects": F.lit(n_effects),
            "train_rmse": train_rmse,
            "explained_share": F.when(
                has_variance,
                round_for_report(1 - F.try_divide(train_rmse, train_stddev) ** 2),
            ),
            "test_rmse": rmse(
                F.expr(f"IF(is_held, rating - after_{last_factor}, NULL)")
            ),
        }

    scored = predict_known(
        model, evaluation.union_train_and_holdout(tables.history, tables.holdout)
    )
    metrics = evaluation.aggregate_metrics_by_model(
        scored, {step: build_metrics(n, step) for n, step in enumerate(steps)}
    )
    return metrics.selectExpr(
        "n_effects",
        "model AS last_factor",
        "train_rmse",
        "explained_share",
        "test_rmse",
    )


def month_effect_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout RMSE with and without the rating month as a fifth effect."""
    tables = SourceTables(spark, data_dir)
    month = nearest_month(F.col("rated_epoch"))
    variants = {
        "without_month": (DEFAULT_PENALTY,) * 4,
        "with_month": (DEFAULT_PENALTY,) * 5,
    }
    factors = {**FACTORS, "month": "month"}
    model = fit_effects(
        tables.history.withColumn("month", month),
        "rating",
        factors,
        variants,
        movie_attributes(tables.movies),
    )
    scored = model.predict(
        tables.holdout.withColumn("month", month), unseen_effect=0
    ).where(IS_KNOWN)
    return scored.agg(
        F.lit(model.tables["month"].n_rows).cast("bigint").alias("n_months"),
        F.count("*").alias("n_scored"),
        rmse(error("without_month")).alias("rmse_without"),
        rmse(error("with_month")).alias("rmse_with"),
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each year with a model fitted on all earlier years."""
    return backtest_by_year(SourceTables(spark, data_dir).history)


def _score_holdout(tables: SourceTables) -> DataFrame:
    return predict_known(
        fit_four_effects(tables.history, tables.movies), tables.holdout
    )
