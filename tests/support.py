"""Test helpers for running reference SQL, comparing tables and writing small test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starfit.runtime import BLOCK_CELLS, BROADCAST_BYTES, HOT_KEY_ROWS
from starfit.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

ORDER_LINE_SCHEMA = (
    "l_partkey bigint, l_suppkey bigint, l_returnflag string, l_quantity double"
)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "25",
    BLOCK_CELLS: "150",
}

# Values rounded to nine decimal places can differ by one unit in the last place.
TOLERANCE = 1.5e-9


def sample_tables_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in extra_tables:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order; doubles may differ by ``TOLERANCE``."""
    actual, expected = (
        _sort_for_comparison(_to_arrow(table)) for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"{name} is null in other rows"
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"{name} has other lengths"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert (
            left.type.id == right.type.id
        ), f"{name} is {left.type} instead of {right.type}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), TOLERANCE, TOLERANCE, err_msg=name
            )
        else:
            assert left.equals(right.cast(left.type)), f"{name} differs"


def write_table(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write rows to a single Parquet file using a DDL schema such as ``"id bigint, name string"``."""
    fields = [
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every source table to ``output_dir``; tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(
            output_dir / f"{name}.parquet" / "part-0.parquet",
            tables.get(name, []),
            schema,
        )
    return str(output_dir)


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def physical_plan(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(frame: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a small DataFrame and return the column names and row count of each shuffle."""

    def iter_shuffle_stats(node) -> Iterator[tuple[list[str], int]]:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "ShuffleExchangeExec":
            yield list(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        elif node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_stats(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_stats(node.plan())
        for i in range(children.size()):
            yield from iter_shuffle_stats(children.apply(i))

    frame.collect()
    return list(iter_shuffle_stats(frame._jdf.queryExecution().executedPlan()))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first so that rounding errors do not change the row order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in sorted(scalar_fields, key=_is_floating_point)
        ]
    )


def _is_floating_point(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)
