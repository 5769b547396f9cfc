"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table sets (and the small ``odd`` set with nulls, repeats and copies).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stationcast.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", 8, checkpoint,
                            {"spark.sql.session.timeZone": "UTC",
                             "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return data_dir("sf0.01")


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder below the session's checkpoint folder (a local path
    in these tests)."""
    from stationcast.session import checkpoint_root
    root = checkpoint_root(spark).removeprefix("file:")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="t-", dir=root)
