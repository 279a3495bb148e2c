"""Shared fixtures: a session-scoped SparkSession, and an empty lake and warehouse per test."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import Lake, Warehouse, build_session
from tallyhouse.sources.schemas import TABLES

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_lakes() -> Path:
    """Return the directory containing the sample lakes ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """A lake whose tables are all empty. Add rows with :func:`tests.support.fill`."""
    for table_name in TABLES:
        (tmp_path / "lake" / f"{table_name}.parquet").mkdir(parents=True)
    return Lake(spark, str(tmp_path / "lake"))
