"""Monitor a frozen model's prediction error and drift on incoming ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.statistics import rmse
from starfit.functions.times import utc_day
from starfit.operators.effects import EffectsModel
from starfit.operators.evaluation import error
from starfit.operators.rating_models import TARGET_RMSE
from starfit.sources.store import Store
from starfit.streaming.plumbing import AVAILABLE_NOW, RatingEventStream, UpsertSink

DRIFT_WINDOW, DRIFT_SLIDE = "3 days", "1 day"
MIN_DRIFT_EVENTS = 5

# Residuals have a standard deviation of about one star, so this is about three standard errors of a window's mean.
DRIFT_THRESHOLD = 3.0


class DailyErrorMonitor:
    """Tracks model error per UTC day of event time. Late events update the day they belong to."""

    def __init__(self, store: Store):
        schema = "rated_day date, n_scored bigint, n_unscored bigint, avg_res double, rmse double, meets_target boolean"
        self._sink = UpsertSink(store, "daily_error", schema, ["rated_day"])

    def start(
        self,
        feed: RatingEventStream,
        model: EffectsModel,
        trigger: Mapping = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start upserting metrics for the days updated by each micro-batch."""
        predictions = model.predict(feed.usable_events(), skew=feed.landing.skew)
        daily_metrics = predictions.groupBy(
            utc_day(F.unix_seconds("rated_at")).alias("rated_day")
        ).agg(
            F.count("pred").alias("n_scored"),
            F.count_if(F.isnull("pred")).alias("n_unscored"),
            F.avg(error()).alias("avg_res"),
            rmse(error()).alias("rmse"),
        )
        return self._sink.start(
            daily_metrics.withColumn("meets_target", F.col("rmse") <= TARGET_RMSE),
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the current daily metrics. Events for unseen users or movies are counted as unscored."""
        return self._sink.read()


class MovieDriftMonitor:
    """Detects movies whose ratings drift from their predictions, over sliding three-day windows."""

    def __init__(self, store: Store):
        schema = "movie_id bigint, window_start timestamp, n_ratings bigint, avg_res double, is_drifting boolean"
        self._sink = UpsertSink(
            store, "movie_drift", schema, ["movie_id", "window_start"]
        )

    def start(
        self,
        feed: RatingEventStream,
        model: EffectsModel,
        trigger: Mapping = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start upserting the windows updated by each micro-batch, once they reach ``MIN_DRIFT_EVENTS`` events."""
        events = feed.usable_events().where("rated_at IS NOT NULL")
        window_stats = (
            model.predict(events, unseen_effect=0, skew=feed.landing.skew)
            .groupBy("movie_id", F.window("rated_at", DRIFT_WINDOW, DRIFT_SLIDE))
            .agg(F.count("*").alias("n_ratings"), F.avg(error()).alias("avg_res"))
            .where(f"n_ratings >= {MIN_DRIFT_EVENTS}")
        )
        is_drifting = (
            f"abs(avg_res) > {DRIFT_THRESHOLD}D / sqrt(n_ratings) AS is_drifting"
        )
        return self._sink.start(
            window_stats.selectExpr(
                "movie_id",
                "window.start AS window_start",
                "n_ratings",
                "avg_res",
                is_drifting,
            ),
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the mean residual per movie and window, and whether it is statistically significant."""
        return self._sink.read()
