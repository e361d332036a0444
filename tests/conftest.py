"""Shared fixtures for Spark sessions and test data directories."""

import os
import uuid

import pytest

from airledger.operators.joins import BROADCAST_THRESHOLD_KEY
from airledger.session import create_local_session
from tests.tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def foreign_spark(spark):
    """Create a session with alternative settings that must not affect any result."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small", "awkward", "empty"])
def setting(request):
    """Return a session and a data directory. The edge-case tables are paired with ``foreign_spark``."""
    session_fixture = "foreign_spark" if request.param == "awkward" else "spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{request.param}_dir"
    )


@pytest.fixture
def database():
    """Return a catalog database name unique to this test."""
    return f"db_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given flights and any other tables passed by keyword."""
    return lambda query, flights=(), **tables: query(
        spark, write_tables(tmp_path, flights=flights, **tables)
    )
