"""Shared fixtures: one local Spark session and the test tables.

The folder holding the test tables (sf0.001, sf0.01, sf0.1 and odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "daily_reports",
    "confirmed_global",
    "deaths_global",
    "recovered_global",
    "confirmed_us",
    "deaths_us",
    "nation",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cumulus-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cumulus-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.cumulus.output.dir", os.path.join(scratch, "tables"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)
