"""Shared Spark session and folders for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


# Python workers import the library from here.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("spendcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="spendcast-test-", dir="/tmp")
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
