"""Shared test fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from answercast.operators.skew import BROADCAST_ROWS_OPTION, SEGMENT_ROWS_OPTION
from answercast.session import start_session
from tests.tables import session_options, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so small tables use the large-table code paths: key splitting and shuffle joins."""
    with session_options(spark, {SEGMENT_ROWS_OPTION: 40, BROADCAST_ROWS_OPTION: 3}):
        yield
