"""Shared fixtures: a local Spark session and the dataset directories used to test the named jobs."""

from __future__ import annotations

import os

import pytest

from tests.awkward_files import write_edge_case_store
from tests.messy_data import write_empty_copy, write_messy_copy
from wardlake.session import build_session, child_session


def _sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wardlake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled, to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return child_session(spark, settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_copy(
        _sample_data_dir("sf0.001"), tmp_path_factory.mktemp("messy")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    return write_empty_copy(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    return write_edge_case_store(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
