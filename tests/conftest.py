"""Shared fixtures: one local Spark session and table folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from comparison import data_dir
from tidewell.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewell-tests-")
    session = build_session(
        "local[8]",
        "tidewell-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
