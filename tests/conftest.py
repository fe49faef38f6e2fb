"""Shared fixtures for Spark sessions and input tables."""

import os
from pathlib import Path

import pytest

from waybill.operators.skew import MIN_CHUNK_ROWS_SETTING
from waybill.session import build_session
from waybill.sources.tables import MICRO_BATCH_BYTES_SETTING


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces small tables through the large-scale code paths.

    Keys with only a few rows count as hot, graphs are split into many chunks, each file is its own micro-batch,
    and the session time zone has a large UTC offset.
    """
    session = spark.newSession()
    session.conf.set(MIN_CHUNK_ROWS_SETTING, 8)
    session.conf.set(MICRO_BATCH_BYTES_SETTING, 1)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
