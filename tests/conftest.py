"""Shared fixtures: a Spark session that audits every query plan, and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from starfit.runtime import SESSION_DEFAULTS
from tests.awkward import write_edge_case_tables
from tests.plan_audit import auditing
from tests.support import LARGE_DATA_SETTINGS, settings


def pytest_configure() -> None:
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starfit-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with auditing():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    """Make small tables take the paths of large ones: no broadcasts, salted keys, sharded tiles."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
