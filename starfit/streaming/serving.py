"""Score prediction requests with a stored model and join them to the observed ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starfit.functions.times import seconds_between
from starfit.operators.effects import EffectsModel
from starfit.operators.rating_models import IS_KNOWN
from starfit.operators.skew import SkewProfile
from starfit.runtime import inline_table
from starfit.sources.store import Store
from starfit.streaming.plumbing import (
    AVAILABLE_NOW,
    AppendSink,
    RatingEventStream,
    LandingSource,
)

# A rating counts as the outcome of a request if it occurs within this interval after the request.
OUTCOME_WINDOW = timedelta(days=7)

PAIR_KEY_COLUMNS = ["user_id", "movie_id"]

# Number of salt values used to distribute a hot (user, movie) pair across the join state.
N_SALTS = 64
HOT_PAIRS_TABLE = "request_outcomes_hot_pairs"
LATER_HOT_PAIRS_TABLE = "request_outcomes_later_hot_pairs"


class HotPairs(NamedTuple):
    """Hashes of the (user, movie) pairs that are hot in the requests (``asked``) or only in the events (``rated``).

    ``unsalted_until`` maps a pair that became hot after the first start to the last time bucket whose
    state may be unsalted.
    """

    asked: list[int]
    rated: list[int]
    unsalted_until: dict[int, int]


class RequestScorer:
    """Scores each request exactly once. Factor levels unseen in training get an effect of 0."""

    def __init__(self, store: Store):
        schema = "request_id bigint, user_id bigint, movie_id bigint, pred double, is_cold boolean"
        self._sink = AppendSink(store, "served_predictions", schema)

    def start(
        self,
        requests: LandingSource,
        model: EffectsModel,
        trigger: Mapping = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start appending a prediction for each new request."""
        predictions = model.predict(
            requests.stream(), unseen_effect=0, skew=requests.skew
        )
        responses = predictions.selectExpr(
            "request_id", "user_id", "movie_id", "pred", f"NOT {IS_KNOWN} AS is_cold"
        )
        return self._sink.start(responses, trigger)

    def read(self) -> DataFrame:
        """Return the predictions served so far; ``is_cold`` flags those for an unseen user or movie."""
        return self._sink.read()


class RequestOutcomeJoiner:
    """Stream-stream join of requests to their subsequent ratings, regardless of arrival order.

    Event time is split into buckets (``period``) of length ``OUTCOME_WINDOW``. A request is kept in state
    for its own bucket and the next, so a row is never compared with its pair's full history. Each start
    also detects hot pairs, which are salted from the first bucket where salting cannot cause a missed
    match with a buffered row. Hot pairs are persisted because the join state depends on them.
    """

    def __init__(self, store: Store):
        schema = (
            "request_id bigint, event_id bigint, user_id bigint, movie_id bigint, "
            "rating double, pred double, residual double"
        )
        self._store = store
        self._sink = AppendSink(store, "request_outcomes", schema)

    def start(
        self,
        requests: LandingSource,
        feed: RatingEventStream,
        model: EffectsModel,
        trigger: Mapping = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start appending matches. Scoring runs after the join, so neither side's state holds predictions."""
        if not self._sink.is_running():
            self._note_hot_pairs(requests.landed(), feed.landing.landed())
        hot_pairs = self.hot_pairs()
        salted_requests = add_salt(
            _with_request_buckets(requests.stream()),
            "request_id",
            hot_pairs.asked,
            hot_pairs.rated,
            hot_pairs.unsalted_until,
        )
        events = feed.usable_events().where("rated_at IS NOT NULL").drop("arrived_at")
        events = add_salt(
            _with_event_bucket(events),
            "event_id",
            hot_pairs.rated,
            hot_pairs.asked,
            hot_pairs.unsalted_until,
        )
        delay = seconds_between("requested_at", "rated_at")
        matches = salted_requests.join(
            events, [*PAIR_KEY_COLUMNS, "period", "salt"]
        ).where(delay.between(0, OUTCOME_WINDOW.total_seconds()))
        outcomes = model.predict(matches, skew=requests.skew).selectExpr(
            "request_id",
            "event_id",
            *PAIR_KEY_COLUMNS,
            "rating",
            "pred",
            "rating - pred AS residual",
        )
        return self._sink.start(outcomes, trigger)

    def read(self) -> DataFrame:
        """Return the matches so far; ``pred`` and ``residual`` are null for an unseen user or movie."""
        return self._sink.read()

    def hot_pairs(self) -> HotPairs:
        """Return the hot pairs detected across all query starts so far."""
        hot_pairs = HotPairs(*self._store.read(HOT_PAIRS_TABLE).first(), {})
        for pair, is_request_side, unsalted_until in self._later_hot_pairs():
            (hot_pairs.asked if is_request_side else hot_pairs.rated).append(pair)
            if unsalted_until is not None:
                hot_pairs.unsalted_until[pair] = unsalted_until
        return hot_pairs

    def _later_hot_pairs(self) -> list[Row]:
        """Collect the hot pairs detected on restarts. Each start adds at most a few rows per shuffle partition."""
        return (
            self._store.read(LATER_HOT_PAIRS_TABLE).collect()
            if self._store.has(LATER_HOT_PAIRS_TABLE)
            else []
        )

    def _note_hot_pairs(self, requests: DataFrame, events: DataFrame) -> None:
        """Detect and persist new hot pairs in the landed data.

        Unsalted rows are buffered under salt 0. Replicated rows still match them but hash-salted rows may
        not, so salting begins after the last time bucket of the side that will be replicated.
        """
        store = self._store
        request_pairs, event_pairs = (
            SkewProfile(df.select(_pair_hash())).hot("pair")
            for df in (requests, events)
        )
        event_pairs = [pair for pair in event_pairs if pair not in request_pairs]
        if not store.has(HOT_PAIRS_TABLE):
            store.write(
                HOT_PAIRS_TABLE,
                inline_table(
                    store.spark,
                    [(request_pairs, event_pairs)],
                    "asked array<long>, rated array<long>",
                ),
            )
            return
        existing, new_rows = self.hot_pairs(), []
        for is_request_side, pairs, replicated_df in (
            True,
            request_pairs,
            _with_event_bucket(events),
        ), (False, event_pairs, _with_request_buckets(requests)):
            if new_pairs := sorted(
                set(pairs).difference(existing.asked, existing.rated)
            ):
                last_bucket_by_pair = dict(
                    replicated_df.where(_pair_hash().isin(new_pairs))
                    .groupBy(_pair_hash())
                    .agg(F.max("period"))
                    .collect()
                )
                new_rows += [
                    (pair, is_request_side, last_bucket_by_pair.get(pair))
                    for pair in new_pairs
                ]
        if new_rows:
            schema = "pair long, is_asked boolean, unsalted_until long"
            store.write(
                LATER_HOT_PAIRS_TABLE,
                inline_table(
                    store.spark, [*self._later_hot_pairs(), *new_rows], schema
                ),
            )


def _pair_hash() -> Column:
    return F.xxhash64(*PAIR_KEY_COLUMNS).alias("pair")


def _time_bucket(time_column: str) -> Column:
    return F.expr(
        f"unix_micros({time_column}) DIV {OUTCOME_WINDOW // timedelta(microseconds=1)}"
    )


def _with_request_buckets(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "period",
        F.explode(
            F.array(_time_bucket("requested_at"), _time_bucket("requested_at") + 1)
        ),
    )


def _with_event_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("period", _time_bucket("rated_at"))


def add_salt(
    df: DataFrame,
    id_column: str,
    salted_pairs: Sequence[int],
    replicated_pairs: Sequence[int],
    unsalted_until: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add ``salt``: rows of ``salted_pairs`` get one value by id hash, and rows of ``replicated_pairs`` get every value.

    A pair in ``unsalted_until`` keeps salt 0 up to and including the ``period`` given there.
    """
    pair_hash = F.xxhash64(*PAIR_KEY_COLUMNS)
    if unsalted_until:
        last_unsalted_bucket = F.create_map(
            *(
                F.lit(value).cast("long")
                for entry in unsalted_until.items()
                for value in entry
            )
        )
        pair_hash = F.when(
            F.col("period") <= F.try_element_at(last_unsalted_bucket, pair_hash), None
        ).otherwise(pair_hash)
    min_salt = F.when(
        pair_hash.isin(list(salted_pairs)), F.pmod(F.hash(id_column), F.lit(N_SALTS))
    ).otherwise(0)
    max_salt = F.when(pair_hash.isin(list(replicated_pairs)), N_SALTS - 1).otherwise(
        min_salt
    )
    # Keep the period column last to match the schema of the checkpointed state.
    columns = sorted([*df.columns, "salt"], key=lambda name: name == "period")
    return df.withColumn("salt", F.explode(F.sequence(min_salt, max_salt))).select(
        columns
    )
