import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ackledger.session import session_settings
from tests.awkward_tables import write_edge_case_tables
from tests.feed import Feed
from tests.support import FORCE_SKEW_SETTINGS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "3g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path)


@pytest.fixture
def hot_routes(spark):
    with session_settings(spark, FORCE_SKEW_SETTINGS):
        yield


@pytest.fixture(params=["plain", "hot"])
def either_route(request):
    if request.param == "hot":
        request.getfixturevalue("hot_routes")
