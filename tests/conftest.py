import os
from pathlib import Path

import pytest

from rxtide.session import build_session
from rxtide.workspace import SHARED_FOLDER_SETTING
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import AT_SCALE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces large-table strategies, disables AQE coalescing and uses a different time zone."""
    session = spark.newSession()
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Santiago",
    }
    for key, value in {
        **AT_SCALE_SETTINGS,
        **overrides,
        "spark.sql.shuffle.partitions": "3",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session", params=["spark", "spark_at_scale"])
def any_spark(request):
    return request.getfixturevalue(request.param)


def stored_source(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_source():
    return stored_source("sf0.001")


@pytest.fixture(scope="session")
def medium_source():
    return stored_source("sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())
