"""Shared fixtures: a local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from rankflow.session import build_session

TABLES = ["places", "photos", "movies", "ratings", "profile_ratings", "rating_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="rankflow-test-checkpoints-")
    session = build_session(
        master="local[*]",
        app_name="rankflow-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="rankflow-test-out-")
