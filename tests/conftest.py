"""Fixtures for the Spark session and the input tables, exposed as a data directory and as DuckDB views."""

import os
from pathlib import Path

import pytest

from starloom.operators.blocks import CAPACITY_SETTING
from starloom.session import build_session
from tests.support import connect_duckdb, settings

# Tests run thousands of tiny stages, so startup time matters more than peak throughput.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.log.level": "ERROR",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "1m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR that queries are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", TEST_SETTINGS | checkpoint_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")))


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    """Force large-scale code paths on small inputs: no auto-broadcasts, many partitions, split keys and many tiles."""
    with settings(
        spark,
        {
            CAPACITY_SETTING: "640",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with the default settings and once with :func:`as_on_a_cluster`."""
    if request.param == "large":
        request.getfixturevalue("as_on_a_cluster")
    return request.param
