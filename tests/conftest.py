"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from eventloom.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import STRESS_CONF, session_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "eventloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "6g",
            # The suite has many small tests, so favor fast JIT compilation over optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with realistic traffic."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    """Directory of small tables covering ties, boundaries, nulls, duplicates and clock skew."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), sample_dir)


@pytest.fixture
def strained(spark):
    with session_conf(spark, STRESS_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over both datasets, applying ``STRESS_CONF`` for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")
