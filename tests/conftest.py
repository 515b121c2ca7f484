"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.session import local_session, session_settings
from tests import odd_tables
from tests.helpers import LARGE_INPUT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # Use a zone with daylight saving time to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
        # The tests run many short jobs, which are faster with only the JVM's C1 compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = local_session("skyledger tests", 8, settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def _data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return odd_tables.write_data_dir(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return odd_tables.write_data_dir(tmp_path_factory.mktemp("empty"), {})
