"""Audit the physical plan of every Spark action, including a job's intermediate steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tests.support import physical_plan

# Cartesian and nested-loop joins, and row-at-a-time Python UDFs.
DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

_recordings: list[list[str]] = []


@contextmanager
def auditing() -> Iterator[None]:
    """Fail any checkpoint, write, collect or streaming query whose plan contains one of ``DISALLOWED_OPERATORS``."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow", "toPandas"):
            patch.setattr(
                DataFrame,
                name,
                _wrap_with_plan_audit(getattr(DataFrame, name), physical_plan),
            )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            _wrap_with_plan_audit(
                DataFrameWriter.parquet, lambda writer: physical_plan(writer._df)
            ),
        )
        audited_await = _wrap_with_plan_audit(
            StreamingQuery.awaitTermination,
            lambda query: query._jsq.explainInternal(False),
        )
        patch.setattr(StreamingQuery, "awaitTermination", audited_await)
        yield


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the final executed plan of each audited action run inside the ``with`` block."""
    _recordings.append([])
    try:
        yield _recordings[-1]
    finally:
        _recordings.pop()


def _wrap_with_plan_audit(action: Callable, get_plan: Callable[..., str]) -> Callable:
    if (
        action.__module__ == __name__
    ):  # Already wrapped; wrapping again would record each plan twice
        return action

    def wrapper(instance, *args, **kwargs):
        result = action(instance, *args, **kwargs)
        plan = get_plan(instance).partition("\n+- == Initial Plan ==")[0]
        for plans in _recordings:
            plans.append(plan)
        assert not any(
            node in plan for node in DISALLOWED_OPERATORS
        ), f"This plan cannot scale:\n{plan}"
        return result

    return wrapper
