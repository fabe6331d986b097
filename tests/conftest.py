"""Shared fixtures for the Spark session, datasets and environments."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gridledger.environment import Environment
from gridledger.plans.bootstrap import load_dataset, set_up_environment
from gridledger.runtime.session import build_session
from tests.datasets import write_edge_case_dataset

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Far from UTC, so that anything which depends on the session time zone fails.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            **TEST_SETTINGS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def env(spark, tmp_path) -> Environment:
    """An initialized environment with empty tables."""
    environment = Environment(spark, str(tmp_path / "env"))
    set_up_environment(environment)
    return environment


@pytest.fixture(scope="session")
def loaded(spark, awkward_dir) -> Environment:
    """The edge-case dataset with its history tables populated. Tests must treat it as read-only."""
    return load_dataset(spark, awkward_dir)
