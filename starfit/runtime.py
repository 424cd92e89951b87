"""Spark session utilities for configuration, checkpointing and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfit.errors import ConfigurationError

MAX_CONCURRENT_JOBS = 6
ROWS_PER_TASK = 1_000_000

# Library-specific session config keys and their defaults.
BROADCAST_BYTES = "spark.starfit.broadcastBytes"
HOT_KEY_ROWS = "spark.starfit.hotKeyRows"
BLOCK_CELLS = "spark.starfit.blockCells"
DEFAULTS = {
    BROADCAST_BYTES: 64 * 2**20,
    HOT_KEY_ROWS: 100_000,
    BLOCK_CELLS: 2_000_000,
}

# Spark configs tuned for jobs that run many short queries. They can only be set at session creation.
SESSION_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library-specific session setting, falling back to its default."""
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that uses every core, capped at the number of shuffle partitions."""
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK),
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starfit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss.

    Upstream shuffle files are cleaned up explicitly. Spark would otherwise wait for garbage collection
    on the driver, and iterative jobs would accumulate shuffle files on the executors' disks.
    """
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    rows._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(False)
    return checkpointed_df


def materialize_columns(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but uses Parquet: costlier to write, much cheaper for repeated column-pruned scans."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_aggregates(
    rows: DataFrame, agg_exprs: Sequence[str]
) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return the values of numeric SQL aggregates without an extra scan."""
    observed_df = rows.observe(
        "totals",
        *(F.expr(expr).alias(f"total_{i}") for i, expr in enumerate(agg_exprs)),
    )
    checkpointed_df = materialize(observed_df)
    # An Observation would block on a listener event, which Spark may drop under heavy load.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return checkpointed_df, [metrics.get(i) for i in range(len(agg_exprs))]


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps one job's straggler tasks from leaving the rest of the cluster idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def run_concurrently_if_small(
    spark: SparkSession, n_rows: int, tasks: Iterable[Callable[[], Any]]
) -> list:
    """Run tasks with :func:`run_concurrently`, or sequentially if each processes over one block of rows per core.

    A task that large saturates the cluster, and running sequentially keeps only one task's shuffle files on disk.
    """
    if n_rows > get_setting(spark, BLOCK_CELLS) * spark.sparkContext.defaultParallelism:
        return [task() for task in tasks]
    return run_concurrently(spark, tasks)


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or labels, embedded in the query plan as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
