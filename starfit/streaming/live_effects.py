"""Streaming updates of movie and user effects. The aggregation state is one count and one sum per level."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.sql_text import double
from starfit.functions.statistics import round_for_report
from starfit.operators.effects import EffectsModel
from starfit.operators.rating_models import DEFAULT_PENALTY
from starfit.operators.skew import NO_SKEW
from starfit.sources.store import Store
from starfit.streaming.plumbing import AVAILABLE_NOW, RatingEventStream, UpsertSink


class LiveMovieEffects:
    """Maintains each movie's regularized effect over historical and streamed ratings.

    Each event changes the global mean, and therefore every effect. Only per-movie totals are stored,
    since a micro-batch updates few of them, and the effects are computed at read time.
    """

    HISTORY = "movie_history"

    def __init__(self, store: Store):
        self._store = store
        self._sink = UpsertSink(
            store, "movie_news", "movie_id bigint, n bigint, total double", ["movie_id"]
        )

    def start(
        self,
        feed: RatingEventStream,
        history: DataFrame,
        trigger: Mapping = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start upserting per-movie totals from the feed. ``history`` is read on the first start only."""
        agg_exprs = [F.count("*").alias("n"), F.sum("rating").alias("total")]
        if not self._store.has(self.HISTORY):
            self._store.write(self.HISTORY, history.groupBy("movie_id").agg(*agg_exprs))
        return self._sink.start(
            feed.usable_events().groupBy("movie_id").agg(*agg_exprs), trigger
        )

    def read(self, penalty: float = DEFAULT_PENALTY) -> DataFrame:
        """Return ``movie_id, n_ratings, n_new, effect`` as of the last completed micro-batch."""
        partial_totals = self._store.read(self.HISTORY).selectExpr("*", "0L AS n_new")
        partial_totals = partial_totals.unionByName(
            self._sink.read().selectExpr("*", "n AS n_new")
        )
        global_mean = partial_totals.agg(F.sum("total") / F.sum("n")).scalar()
        movie_totals = partial_totals.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in ("n", "n_new", "total"))
        )
        effect = (F.col("total") - F.col("n") * global_mean) / (F.col("n") + penalty)
        return movie_totals.select(
            "movie_id",
            F.col("n").alias("n_ratings"),
            "n_new",
            round_for_report(effect).alias("effect"),
        )


class LiveUserEffects:
    """Maintains the effect of each new or returning user in the feed, holding movie effects fixed."""

    def __init__(self, store: Store):
        schema = "user_id bigint, n_history bigint, n_new bigint, effect double"
        self._sink = UpsertSink(store, "user_effects", schema, ["user_id"])

    def start(
        self,
        feed: RatingEventStream,
        model: EffectsModel,
        trigger: Mapping = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start upserting the users updated by each micro-batch. ``model`` holds the historical effects."""
        penalty = double(model.penalty("user"))
        events = model.lookup("movie").attach(
            feed.usable_events(), skew=feed.landing.skew
        )
        user_totals = events.groupBy("user_id").agg(
            F.count("*").alias("n_new"),
            F.expr(
                f"sum(rating - {double(model.mean)} - coalesce(effect, 0)) AS total"
            ),
        )
        effect = round_for_report(
            F.expr(
                f"(effect * (n_rows + {penalty}) + total) / (n_rows + n_new + {penalty})"
            )
        )

        def merge_with_history(batch_df: DataFrame) -> DataFrame:
            users = (
                model.lookup("user")
                .attach(batch_df, skew=NO_SKEW)
                .fillna(0, ["n_rows", "effect"])
            )
            return users.select(
                "user_id",
                F.col("n_rows").alias("n_history"),
                "n_new",
                effect.alias("effect"),
            )

        return self._sink.start(user_totals, trigger, merge_with_history)

    def read(self) -> DataFrame:
        """Return ``user_id, n_history, n_new, effect`` as of the last completed micro-batch."""
        return self._sink.read()
