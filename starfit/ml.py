"""The additive effects model as a ``pyspark.ml`` estimator, for pipelines and MLlib's tuning tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from starfit.functions.sql_text import quoted
from starfit.operators.effects import EffectsModel, fit_effects
from starfit.sources.model_store import load_model, save_model
from starfit.sources.store import Store

COLD_START_STRATEGIES = ("null", "zero", "drop")

_PREDICTION_COL = "_prediction"
_EFFECTS_DIR = "effects"


class _EffectsParams(HasInputCols, HasLabelCol, HasPredictionCol):
    penalties = Param(
        Params._dummy(),
        "penalties",
        "one penalty per input column; all 0 if empty",
        TypeConverters.toListFloat,
    )
    coldStartStrategy = Param(
        Params._dummy(),
        "coldStartStrategy",
        "for a row with an unseen level: predict 'null', take its effect as 'zero', or 'drop' the row",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(penalties=[], coldStartStrategy="null")


class AdditiveEffects(
    Estimator, _EffectsParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a global mean and one regularized effect per level of each column in ``inputCols``, in order."""

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: Sequence[str] = (),
        penalties: Sequence[float] = (),
        labelCol: str = "label",
        predictionCol: str = "prediction",
        coldStartStrategy: str = "null",
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> AdditiveEffectsModel:
        columns = self.getInputCols()
        penalties = self.getOrDefault(self.penalties) or [0.0] * len(columns)
        if len(penalties) != len(columns):
            raise ValueError(
                f"Got {len(penalties)} penalties for {len(columns)} input columns."
            )
        factors = {
            f"factor_{position}": column for position, column in enumerate(columns)
        }
        effects = fit_effects(
            dataset, self.getLabelCol(), factors, {_PREDICTION_COL: penalties}
        )
        return self._copyValues(AdditiveEffectsModel(effects))


class AdditiveEffectsModel(Model, _EffectsParams, MLReadable, MLWritable):
    """Model fitted by :class:`AdditiveEffects`. ``effects`` holds the global mean and the effect tables."""

    def __init__(self, effects: EffectsModel | None = None):
        super().__init__()
        self.effects = effects

    def _transform(self, dataset: DataFrame) -> DataFrame:
        strategy = self.getOrDefault(self.coldStartStrategy)
        if strategy not in COLD_START_STRATEGIES:
            raise ValueError(
                f"coldStartStrategy must be one of {COLD_START_STRATEGIES}, not {strategy!r}."
            )
        predictions = self.effects.predict(
            dataset, unseen_effect=0.0 if strategy == "zero" else None
        )
        if strategy == "drop":
            predictions = predictions.where(f"{_PREDICTION_COL} IS NOT NULL")
        prediction_expr = f"{_PREDICTION_COL} AS {quoted(self.getPredictionCol())}"
        return predictions.selectExpr(*map(quoted, dataset.columns), prediction_expr)

    def write(self) -> _ModelWriter:
        """Return a writer that saves the parameters and the effect tables."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        """Return a reader for models saved with :meth:`write`."""
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(Store(self.sparkSession, path), _EFFECTS_DIR, self.instance.effects)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> AdditiveEffectsModel:
        model = super().load(path)
        model.effects = load_model(Store(self.sparkSession, path), _EFFECTS_DIR)
        return model
