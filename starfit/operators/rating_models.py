"""Effects models and constants for the movie rating study."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starfit.functions.catalogue import genre_names, extract_release_year
from starfit.operators.effects import EffectsModel, Variants, fit_effects

# Factors in fitting order. Each genre combination is treated as a single categorical level.
FACTORS = {"movie": "movie_id", "user": "user_id", "genres": "genres", "year": "year"}
MOVIE_AND_USER = {"movie": "movie_id", "user": "user_id"}

# The tuning grid (0 to 10 in steps of 0.25), the penalty used without tuning, and the target RMSE.
PENALTY_GRID = tuple(quarter / 4 for quarter in range(41))
DEFAULT_PENALTY = 5.0
TARGET_RMSE = 0.86490

# RMSEs are rounded to this many decimal places for model comparison and selection.
RMSE_DECIMALS = 5

# SQL predicate for scored rows whose user and movie both appear in the training data.
IS_KNOWN = "(n_movie IS NOT NULL AND n_user IS NOT NULL)"


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a candidate model: its display labels and a regularization flag for each factor it uses."""

    label: str
    method: str
    shrinks: tuple[bool, ...]

    @property
    def prediction(self) -> str:
        """The name of this model's variant and prediction column."""
        return "pred_" + self.label.lower().replace(" ", "_")

    def penalties(self, penalty: float) -> tuple[float, ...]:
        """Return the penalty for each factor: ``penalty`` if it is regularized, otherwise 0."""
        return tuple(
            penalty if is_regularized else 0.0 for is_regularized in self.shrinks
        )


# The four models in order of increasing complexity, with the labels used in all reports.
BASELINE = ModelSpec("Baseline", "Movie + user effects", (False, False))
FOUR_EFFECTS = ModelSpec(
    "Model 1", "Movie + user + genre + year effects", (False, False, False, False)
)
MOVIE_REGULARIZED = ModelSpec(
    "Model 2", "Movie effect regularization", (True, False, False, False)
)
ALL_REGULARIZED = ModelSpec(
    "Model 3", "All effects regularization", (True, True, True, True)
)

MODEL_SPECS = (BASELINE, FOUR_EFFECTS, MOVIE_REGULARIZED, ALL_REGULARIZED)
UNREGULARIZED_MODELS = (BASELINE, FOUR_EFFECTS)
TUNED_MODELS = (MOVIE_REGULARIZED, ALL_REGULARIZED)


def movie_attributes(movies: DataFrame) -> DataFrame:
    """Select the catalogue attributes used by the models: ``movie_id, genres, year``."""
    return movies.select(
        "movie_id", "genres", extract_release_year("title").alias("year")
    )


def movie_genre_names(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, genre_names``, with each movie's genres split into an array."""
    return movies.select("movie_id", genre_names("genres").alias("genre_names"))


def fit_movie_and_user(
    ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    attributes: DataFrame | None = None,
) -> EffectsModel:
    """Fit movie and user effects, with ``pred`` as the prediction column. A penalty of 0 gives the baseline.

    Scored rows also include their movie's ``attributes``, without an extra join.
    """
    return fit_effects(
        ratings, "rating", MOVIE_AND_USER, {"pred": (penalty, penalty)}, attributes
    )


def fit_four_effects(
    ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
) -> EffectsModel:
    """Fit movie, user, genres and year effects with a shared penalty, with ``pred`` as the prediction column."""
    return fit_variants(ratings, movies, {"pred": ALL_REGULARIZED.penalties(penalty)})


def fit_variants(
    ratings: DataFrame, movies: DataFrame, variants: Variants
) -> EffectsModel:
    """Fit several four-effect variants in shared passes. Movies not in the catalogue get null genres and year."""
    required_factors = dict(list(FACTORS.items())[: max(map(len, variants.values()))])
    return fit_effects(
        ratings, "rating", required_factors, variants, movie_attributes(movies)
    )


def build_variants(
    models: tuple[ModelSpec, ...] = MODEL_SPECS, penalty: float = DEFAULT_PENALTY
) -> Variants:
    """Build a variant for each of ``models``, all using the same penalty."""
    return {model.prediction: model.penalties(penalty) for model in models}


def predict_known(model: EffectsModel, df: DataFrame) -> DataFrame:
    """Score the rows whose user and movie both appear in the training data, and drop the rest."""
    return model.predict(df).where(IS_KNOWN)


def with_residual(model: EffectsModel, df: DataFrame) -> DataFrame:
    """Add ``pred`` and ``residual`` (``rating - pred``). Both are null for an unseen user or movie."""
    return model.predict(df).selectExpr("*", "rating - pred AS residual")
