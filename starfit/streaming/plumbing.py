"""Sources, sinks and query startup logic shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starfit.functions.ratings import is_valid_rating
from starfit.operators.skew import SkewProfile
from starfit.runtime import inline_table
from starfit.sources.files import Files, require_input
from starfit.sources.files import Files
from starfit.sources.store import Store
from starfit.sources.upserts import UpsertTable

# Process all available data, then stop. Pass e.g. {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW = {"availableNow": True}

# Defaults applied to each query unless already set on the session.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # saves a read per write
}

MIN_STATE_PARTITIONS = 8

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class LandingSource:
    """A file source with a declared schema, backed by a landing directory or a single file.

    A backlog is processed in micro-batches of ``max_batch_bytes``, which bounds the shuffle size per batch.
    """

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"
    max_batch_bytes: int = 64 * 2**30

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each file once, as it arrives."""
        reader = self.spark.readStream.format(self.format).schema(self.schema)
        reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        # By default the source would ignore a file that is a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if not Files(self.spark, self.path).is_file(
            require_input(self.spark, self.path)
        ):
            return reader.load(self.path)
        parent_dir, separator, filename = self.path.rpartition("/")
        return reader.load(
            f"{parent_dir}{separator}{{{filename}}}"
        )  # the source accepts a single file only as a glob

    def landed(self) -> DataFrame:
        """Return a batch DataFrame of the files currently present."""
        return self.spark.read.format(self.format).schema(self.schema).load(self.path)

    @cached_property
    def skew(self) -> SkewProfile:
        """Hot key profile of the data landed so far, used when joining the stream to large tables."""
        return SkewProfile(self.landed())


@dataclass(frozen=True)
class RatingEventStream:
    """A stream of rating events with at-least-once delivery. Redelivered events are exact duplicates.

    Every event id is kept in state (no watermark), so late events are never dropped and arrival order does not matter.
    """

    landing: LandingSource

    def events(self) -> DataFrame:
        """Return all events, deduplicated by ``event_id``."""
        return self._once(self.landing.stream())

    def usable_events(self) -> DataFrame:
        """Return deduplicated events that have a user, a movie and a rating in the valid range."""
        return self._once(self.landing.stream().where(is_valid_rating()))

    def _once(self, events: DataFrame) -> DataFrame:
        if self.landing.skew.hot("event_id"):
            events = events.mapInArrow(_drop_local_duplicates, events.schema)
        return events.dropDuplicates(["event_id"])


class AppendSink:
    """An append-only Parquet sink with exactly-once semantics."""

    def __init__(
        self, store: Store, name: str, schema: str, partition_by: Sequence[str] = ()
    ):
        self._store = store
        self._name = name
        self._schema = schema
        self._partition_by = partition_by

    def start(self, df: DataFrame, trigger: Mapping) -> StreamingQuery:
        """Start appending ``df`` to the table."""
        writer = df.writeStream.format("parquet").option(
            "path", self._store.path(self._name)
        )
        return _start(
            self._store, self._name, writer.partitionBy(*self._partition_by), trigger
        )

    def is_running(self) -> bool:
        """Return whether an active query in this session is appending to the table."""
        spark = self._store.spark
        metadata_path = f"{_checkpoint_path(self._store, self._name)}/metadata"
        files = Files(spark, metadata_path)
        return (
            files.exists(metadata_path)
            and spark.streams.get(files.read_json(metadata_path)["id"]) is not None
        )

    def as_landing(self) -> LandingSource:
        """Return the table as a source for a downstream query."""
        return LandingSource(
            self._store.spark, self._store.path(self._name), self._schema
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        return self.as_landing().landed()


class UpsertSink:
    """A sink that stores the latest row for each key of a streaming aggregate.

    Each micro-batch writes only the keys that it changed. Writes are idempotent: a batch replayed
    after a failure upserts the same rows again.
    """

    def __init__(self, store: Store, name: str, schema: str, keys: Sequence[str]):
        self._table = UpsertTable(store, name, keys, ["batch_id"])
        self._schema = schema

    def start(
        self,
        aggregated_df: DataFrame,
        trigger: Mapping,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start upserting the updated rows of ``aggregated_df``, applying ``transform`` to each micro-batch."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(
                transform(batch_df).withColumn(
                    "batch_id", F.lit(batch_id).cast("bigint")
                )
            )

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return _start(self._table.store, self._table.name, writer, trigger)

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if no micro-batch has run yet."""
        if not self._table.exists():
            return inline_table(self._table.store.spark, [], self._schema)
        return self._table.read().drop("batch_id")


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within each Arrow batch, as streaming ``dropDuplicates`` shuffles all copies of an event to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])


def _checkpoint_path(store: Store, name: str) -> str:
    return store.path(f"checkpoints/{name}")


def _start(
    store: Store, name: str, writer: DataStreamWriter, trigger: Mapping
) -> StreamingQuery:
    """Start a checkpointed query. It copies the session config on start, so the defaults are only set temporarily."""
    conf = store.spark.conf
    # Each state partition has its own state store, and the partition count is fixed on the first start.
    n_partitions = max(
        MIN_STATE_PARTITIONS, store.spark.sparkContext.defaultParallelism
    )
    defaults = {
        **STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, defaults[key])
            return (
                writer.option("checkpointLocation", _checkpoint_path(store, name))
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                conf.unset(key)
