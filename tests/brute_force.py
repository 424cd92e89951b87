"""Naive single-machine reference implementations of the models, used to verify the Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd

from starfit.plans.common_sql import enriched_ratings_sql
from tests.support import run_sql

FACTOR_COLUMNS = ("movie_id", "user_id", "genres", "year")


def load_valid_ratings(data_dir: str, table: str) -> pd.DataFrame:
    """Load a table's valid ratings, encoding genres and year as strings so that null is a distinct level."""
    factor_exprs = "[genres]::VARCHAR AS genres, [year]::VARCHAR AS year"
    return run_sql(
        data_dir,
        f"SELECT user_id, movie_id, rating, {factor_exprs} FROM {enriched_ratings_sql(table)}",
    ).to_pandas()


def filter_known_ids(train: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    """Return the rows whose user and movie both occur in ``train``."""
    return df[df.user_id.isin(train.user_id) & df.movie_id.isin(train.movie_id)]


def predict(
    train: pd.DataFrame, df: pd.DataFrame, penalties: Sequence[float] = (5, 5)
) -> pd.Series:
    """Fit the additive model on ``train``, with one effect per penalty, and return its predictions for ``df``."""
    residuals = train.rating - train.rating.mean()
    prediction = pd.Series(train.rating.mean(), df.index)
    for column, penalty in zip(FACTOR_COLUMNS, penalties):
        residuals_by_level = residuals.groupby(train[column])
        effect = residuals_by_level.sum() / (residuals_by_level.count() + penalty)
        residuals = residuals - train[column].map(effect)
        prediction = prediction + df[column].map(effect)
    return prediction


def residual_matrix(train: pd.DataFrame) -> pd.DataFrame:
    """Return the dense user-by-movie matrix of mean residuals, with NaN where there is no rating."""
    residuals = train.assign(cell=train.rating - predict(train, train))
    return residuals.pivot_table(index="user_id", columns="movie_id", values="cell")


def rmse(errors: pd.Series) -> float:
    """Return the root mean square of ``errors``, which must not contain missing values."""
    return float(np.sqrt(np.mean(np.square(errors.to_numpy()))))


def assign_strata(labels: pd.Series) -> pd.Series:
    """Return each label's 1-based bin, using the distinct quartiles as bin edges."""
    bin_edges = np.unique(np.quantile(labels, [0, 0.25, 0.5, 0.75, 1]))
    return pd.Series(np.maximum(np.searchsorted(bin_edges, labels), 1), labels.index)


def assert_exact_stratified_sample(
    labels: pd.Series, is_sampled: pd.Series, fraction: str
) -> None:
    """Assert that exactly ``fraction`` of each stratum is sampled, rounded up."""
    for _, flags in is_sampled.groupby(assign_strata(labels)):
        assert flags.sum() == math.ceil(Fraction(fraction) * len(flags))


def assert_valid_three_way_split(df: pd.DataFrame) -> None:
    """Assert that both samples are exact, and a sampled row is held out iff its user and movie occur in unsampled rows."""
    development = df[df.split != "validation"]
    assert not df[df.split == "validation"].drawn_second.any()
    for population, is_sampled, fraction, split_name in (
        (df, df.drawn_first, "0.1", "validation"),
        (development, development.drawn_second, "0.2", "test"),
    ):
        assert_exact_stratified_sample(population.rating, is_sampled, fraction)
        has_known_ids = population.user_id.isin(
            population.user_id[~is_sampled]
        ) & population.movie_id.isin(population.movie_id[~is_sampled])
        assert ((population.split == split_name) == (is_sampled & has_known_ids)).all()
    assert set(df.split) == {"train", "test", "validation"}
