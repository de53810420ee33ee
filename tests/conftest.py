"""Shared fixtures for the SparkSession and input datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.books import write_edge_case_tables, write_input_tables
from tests.support import settings
from worthcast.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from worthcast.runtime import build_session

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a provided dataset with enough accounts to evaluate model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    """Create a small edge-case dataset with nulls, ties, duplicates and skewed keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    """Create a dataset with a model but no accounts, quotes, requests or files."""
    return write_input_tables(tmp_path_factory.mktemp("empty"), sample_dir)


@pytest.fixture
def cramped(spark) -> Iterator[None]:
    """Lower the thresholds so that small inputs exercise the skew-handling and non-broadcast code paths."""
    with settings(
        spark,
        {
            MAX_GROUP_ROWS: 20,
            MAX_BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def limits(request) -> None:
    """Run a test with both the default and the lowered skew and broadcast thresholds."""
    if request.param == "cramped":
        request.getfixturevalue("cramped")
