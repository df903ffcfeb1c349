"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sylva-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sylva-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("sylva.output.dir", os.path.join(scratch, "out"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con
