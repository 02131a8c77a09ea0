"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from wardwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="wardwatch-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardwatch-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="wardwatch-test-")
