"""Shared Spark session and table folders for the tests.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="taxroll-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("taxroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    return _tables_root()


@pytest.fixture(scope="session")
def tiny_dir(tables_root) -> str:
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(tables_root) -> str:
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tables_root) -> str:
    return f"{tables_root}/odd"
