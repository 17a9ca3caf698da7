"""Shared Spark session and dataset fixtures."""

import os

import pytest

from rowtide.session import build_session
from rowtide.sources.dataset import SCHEMAS
from rowtide.workspace import unique_name
from tests.awkward import generate_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "rowtide tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def wide_spark(spark):
    """A session with partition coalescing and auto-broadcast disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def database_url(spark):
    """The JDBC URL of a new in-memory Derby database with file logging disabled."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{unique_name('test')};create=true"


@pytest.fixture(scope="session")
def sample_dir():
    """A dataset with about 10,000 events."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """A dataset with about 100,000 events, enough to train and score the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small edge-case dataset, with each table's rows in random order across three files."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=5)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset whose tables have no rows."""
    return write_dataset(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    """A dataset directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
