"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    """A test table folder: 'sf0.001', 'sf0.01', 'sf0.1', or 'odd' (the small copy with
    nulls, repeats and repeated keys), which sits beside them."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="statloom-ckpt-", dir="/tmp"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
