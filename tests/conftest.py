"""Shared fixtures: one local session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from cabflow.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one copy of the test tables (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        app_name="cabflow-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return tables("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return tables("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return tables("odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
