from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedgate import get_session
from tests.awkward_tables import write_edge_case_tables
from tests.events import event_log_settings
from tests.tables import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    return get_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def large_data_spark(spark) -> SparkSession:
    """Create a session with adverse settings that forces small inputs through the large-data code paths."""
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "large_data_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
