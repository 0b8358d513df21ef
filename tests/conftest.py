import os
from pathlib import Path

import pytest

from glasshouse.session import build_session
from glasshouse.sinks.store import Store
from tests.support import InputDataBuilder, paths_for_large_data


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to check whole jobs on",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="check whole jobs on their paths for large data",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further Spark setting",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **dict(setting.split("=", 1) for setting in request.config.getoption("--conf")),
    }
    session = build_session("glasshouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set"))
    )


@pytest.fixture
def data(spark, tmp_path) -> InputDataBuilder:
    """Return a builder that writes test input to a temporary directory."""
    return InputDataBuilder(tmp_path / "input")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def as_if_large(spark):
    with paths_for_large_data(spark):
        yield


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so that tests can inspect how rows are distributed across partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
