"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from furlong.session import build_session
    scratch = tempfile.mkdtemp(prefix="furlong-tests-")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def day(d: int) -> dt.datetime:
    return dt.datetime(2024, 1, d)


PANEL_ROWS = [
    # row_id, entity, day, cat, x, y
    (0, "A", day(3), "red", 30.0, 1),
    (1, "A", day(1), "red", 10.0, 0),
    (2, "A", day(2), "blue", 20.0, 1),
    (3, "A", day(4), None, None, 0),
    (4, "A", day(5), "blue", 100.0, 1),
    (5, "B", day(1), "red", 5.0, 0),
    (6, "B", day(1), "green", 15.0, 1),
    (7, None, day(5), "red", 0.0, 0),
]

PANEL_SCHEMA = "row_id bigint, entity string, day timestamp_ntz, cat string, x double, y int"


@pytest.fixture(scope="session")
def panel(spark):
    """An unsorted panel with a missing value, a tie and a missing key."""
    return spark.createDataFrame(PANEL_ROWS, PANEL_SCHEMA)
