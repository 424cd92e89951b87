"""Jobs that split the rating history into holdout sets and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfit.functions.ratings import RATING_COLUMNS
from starfit.operators import splits
from starfit.operators.evaluation import union_train_and_holdout
from starfit.sources.tables import SourceTables

N_FOLDS, FOLD_SEED = 5, 1


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every usable rating with its stratum and a flag for an exact, deterministic 10% holdout."""
    history = SourceTables(spark, data_dir).history
    return splits.stratified_holdout(
        history, "rating", splits.VALIDATION_SHARE, splits.VALIDATION_SEED
    )


def coverage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history and holdout, with holdout ratings for unseen users or movies moved to the training set."""
    tables = SourceTables(spark, data_dir)
    ratings = union_train_and_holdout(tables.history, tables.holdout)
    return splits.repair_coverage(
        ratings, "is_held", ["movie_id", "user_id"]
    ).selectExpr(
        *RATING_COLUMNS,
        "IF(is_held_out, 'holdout', 'train') AS split",
        "is_held AND NOT is_held_out AS was_moved",
    )


def split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every usable rating to 'train', 'test' or 'validation' (about 72%, 18% and 10%)."""
    return splits.three_way_split(
        SourceTables(spark, data_dir).history, "rating", ["movie_id", "user_id"]
    )


def scorable_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings a model can score: those whose user and movie both appear in the history."""
    return (
        _flag_unseen_holdout_keys(SourceTables(spark, data_dir))
        .where("NOT (new_movie_id OR new_user_id)")
        .select(*RATING_COLUMNS)
    )


def unscorable_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings whose movie or user is missing from the history, with a flag for each case."""
    unscorable = _flag_unseen_holdout_keys(SourceTables(spark, data_dir)).where(
        "new_movie_id OR new_user_id"
    )
    return unscorable.selectExpr(
        *RATING_COLUMNS, "new_movie_id AS is_new_movie", "new_user_id AS is_new_user"
    )


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign every usable rating to one of five cross-validation folds."""
    return splits.assign_folds(
        SourceTables(spark, data_dir).history, N_FOLDS, FOLD_SEED
    )


def _flag_unseen_holdout_keys(tables: SourceTables) -> DataFrame:
    return splits.flag_unseen_keys(
        union_train_and_holdout(tables.history, tables.holdout),
        "is_held",
        ["movie_id", "user_id"],
    )
