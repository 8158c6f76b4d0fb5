"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from gatemeter.scaling.sizing import SINGLE_TASK_SETTING
from gatemeter.session import start_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

JVM_HEAP_OPTIONS = "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=512m"
TURKISH_LOCALE_OPTIONS = "-Duser.language=tr -Duser.country=TR"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with an unusual time zone and locale that partitions even tiny inputs."""
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_HEAP_OPTIONS} {TURKISH_LOCALE_OPTIONS}",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            SINGLE_TASK_SETTING: "0",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def unsplit(spark):
    """Restore the default single-task threshold so that small inputs run as they do in production."""
    spark.conf.unset(SINGLE_TASK_SETTING)
    yield
    spark.conf.set(SINGLE_TASK_SETTING, "0")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def _get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
