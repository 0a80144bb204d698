"""Shared fixtures for the Spark session and test datasets.

Set TEST_DATA_DIR to the directory containing the sf0.001, sf0.01 and sf0.1 sample tables.
Tests that use those tables are skipped if it is not set.
"""

import os

import pytest

from canvass.operators.skew import SKEW_MIN_ROWS_CONF
from canvass.session import build_session
from canvass.sources.warehouse import Warehouse
from tests.support import awkward
from tests.support.folders import settings, write_tables

_SHORT_RUN_JVM = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Force small inputs through the code paths for large, skewed data, in a time zone with DST.
STRESS_SETTINGS = {
    SKEW_MIN_ROWS_CONF: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Havana",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    # Tests run many short queries, so heavy JIT compilation and concurrent GC only add overhead.
    os.environ.setdefault("SPARK_SUBMIT_OPTS", f"{_SHORT_RUN_JVM} -Duser.timezone=UTC")
    session = build_session("canvass-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def strained(spark):
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark)


def _get_sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the dataset directories, using STRESS_SETTINGS for the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")
