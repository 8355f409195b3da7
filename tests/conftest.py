"""Shared Spark session and data locations for the test suite.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets comes from TEST_DATA_DIR.
Tables, checkpoints and stream progress written by the tests go to a fresh scratch folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def scratch():
    folder = tempfile.mkdtemp(prefix="headcount-tests-")
    yield folder
    # Made by this test session for its own tables and checkpoints.
    shutil.rmtree(folder, ignore_errors=True)


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("headcount-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.headcount.tables.dir", f"{scratch}/tables")
        .config("spark.sql.streaming.checkpointLocation", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/rdd-checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    # The small copy of the tables with nulls, repeated rows and repeated keys.
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data set beside the scale folders")
    return path
