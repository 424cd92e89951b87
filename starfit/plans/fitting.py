"""Jobs that fit the additive effects model, save it and generate predictions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfit.functions.ratings import RATING_COLUMNS
from starfit.functions.sql_text import quoted
from starfit.functions.statistics import is_finite, round_for_report
from starfit.operators.effects import EffectsModel, fit_effects
from starfit.operators.evaluation import error
from starfit.operators.rating_models import (
    BASELINE,
    DEFAULT_PENALTY,
    FOUR_EFFECTS,
    UNREGULARIZED_MODELS,
    fit_four_effects,
    fit_movie_and_user,
    fit_variants,
    build_variants,
)
from starfit.sources.model_store import load_model, save_model
from starfit.sources.store import Store
from starfit.sources.tables import SourceTables

MODEL_NAME = "model"


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's offset from the global mean rating, with and without regularization."""
    variants = {"effect": (0,), "shrunk_effect": (DEFAULT_PENALTY,)}
    model = fit_effects(
        SourceTables(spark, data_dir).history, "rating", {"movie": "movie_id"}, variants
    )
    effects = model.side_by_side("movie").withColumnRenamed("n_rows", "n_ratings")
    return effects.withColumns({name: round_for_report(name) for name in variants})


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating bias after controlling for movie effects."""
    return _format_effects(
        fit_movie_and_user(SourceTables(spark, data_dir).history, penalty=0).effects(
            "user"
        )
    )


def genres_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effect of each genre combination on the residuals of the movie and user effects."""
    tables = SourceTables(spark, data_dir)
    return _format_effects(
        fit_variants(tables.history, tables.movies, {"pred": (0, 0, 0)}).effects(
            "genres"
        )
    )


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effect of each release year on the residuals of the movie, user and genres effects."""
    tables = SourceTables(spark, data_dir)
    return _format_effects(
        fit_four_effects(tables.history, tables.movies, penalty=0).effects("year")
    )


def training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training rating with its residuals under the baseline and four-effect models."""
    tables = SourceTables(spark, data_dir)
    model = fit_variants(
        tables.history, tables.movies, build_variants(UNREGULARIZED_MODELS)
    )
    return model.predict(tables.history).select(
        *RATING_COLUMNS,
        round_for_report(error(BASELINE.prediction)).alias("baseline_residual"),
        round_for_report(error(FOUR_EFFECTS.prediction)).alias("model_1_residual"),
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout rating with all four models; predictions are null for an unseen user or movie."""
    tables = SourceTables(spark, data_dir)
    model = fit_variants(tables.history, tables.movies, build_variants())
    return model.predict(tables.holdout).select(*RATING_COLUMNS, *model.variants)


def explained_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout prediction of the regularized model into the global mean and four effects."""
    tables = SourceTables(spark, data_dir)
    model = fit_four_effects(tables.history, tables.movies)
    terms = ["mu", *(f"{factor}_effect" for factor in model.factors)]
    explained = model.with_effects(tables.holdout).withColumn(
        "mu", F.lit(model.mean).cast("double")
    )
    return explained.selectExpr(
        *RATING_COLUMNS, "genres", "year", *terms, f"{' + '.join(terms)} AS pred"
    )


def train_and_save_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the regularized four-effect model, save it as ``model`` and return the effects of the reloaded copy."""
    return _format_effects(
        train_and_store(
            Store(spark, output_dir), SourceTables(spark, data_dir)
        ).describe()
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then score every prediction request using only the saved copy."""
    store = Store(spark, output_dir)
    tables = SourceTables(spark, data_dir)
    train_and_store(store, tables)
    return score_requests(tables.read("score_requests"), store.folder, store.folder)


def effects_on_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the effects model to non-rating data: order line quantity by part, supplier and return flag."""
    penalties = {
        "l_partkey": DEFAULT_PENALTY,
        "l_suppkey": DEFAULT_PENALTY,
        "l_returnflag": 0.0,
    }
    return fit_table_effects(
        SourceTables(spark, data_dir).read("lineitem"), "l_quantity", penalties
    )


def fit_table_effects(
    df: DataFrame, label_col: str, penalties: Mapping[str, float]
) -> DataFrame:
    """Fit one effect per column in ``penalties``, in order, and return ``factor, level, n_rows, effect``.

    Rows with a non-finite label are skipped.
    """
    valid_df = df.where(is_finite(F.col(quoted(label_col))))
    model = fit_effects(
        valid_df,
        label_col,
        {column: column for column in penalties},
        {"pred": tuple(penalties.values())},
    )
    return model.describe().withColumn("effect", round_for_report("effect"))


def train_and_store(store: Store, tables: SourceTables) -> EffectsModel:
    """Fit the regularized four-effect model on the rating history, save it and return the reloaded copy."""
    save_model(store, MODEL_NAME, fit_four_effects(tables.history, tables.movies))
    return load_model(store, MODEL_NAME)


def score_requests(
    requests: DataFrame, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``predictions`` using the model in ``model_dir``; ``pred`` is null for an unseen user or movie."""
    spark = requests.sparkSession
    predictions = (
        load_model(Store(spark, model_dir), MODEL_NAME).slimmed().predict(requests)
    )
    return Store(spark, output_dir).write(
        "predictions", predictions.select("request_id", "user_id", "movie_id", "pred")
    )


def _format_effects(effects: DataFrame) -> DataFrame:
    return effects.withColumnRenamed("n_rows", "n_ratings").withColumn(
        "effect", round_for_report("effect")
    )
