"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import pytest

from tests import awkward
from tests.support import get_data_dir, write_tables
from tidemark.operators.joins import BROADCAST_SETTING
from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Return a session in a time zone with DST, since results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tidemark-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces the large-data code paths: split groups and no broadcasts."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    """Return a temporary path for a job's output directory."""
    return str(tmp_path / "out")
