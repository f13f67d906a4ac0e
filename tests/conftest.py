"""Shared fixtures for the Spark session and the test data directories."""

import os
import time
from pathlib import Path

import pytest

from tallygraph.session import build_session
from tests import awkward
from tests.support import SHUFFLE_HEAVY_CONF, write_input_tables, settings


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of sample tables within TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "tallygraph tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    """Run the test on the sample tables, then on the edge-case tables with the ``crowded`` configuration."""
    if request.param == "awkward":
        request.getfixturevalue("crowded")
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def crowded(spark):
    """Force small inputs through the code paths meant for large, skewed data."""
    with settings(spark, SHUFFLE_HEAVY_CONF):
        yield
