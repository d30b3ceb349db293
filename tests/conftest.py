"""Shared fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airledger.session import build_session
from airledger.sources.scratch import clear_scratch
from airledger.sources.store import Store
from tests.awkward_data import write_edge_case_data

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # A time zone with a half-hour offset and DST exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # The tests run many tiny plans, so the optimising JIT compiler is not worth its overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
