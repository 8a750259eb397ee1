"""Shared fixtures: one local Spark session and the test feed folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import decimal
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tellerflow import jobs, schemas
from tellerflow.plans import load
from tellerflow.sources.feeds import read_feeds

REPO = str(Path(__file__).resolve().parents[1])


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root.rstrip('/')}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root.rstrip('/')}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [REPO] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])
    builder = (SparkSession.builder.master("local[4]")
               .appName("tellerflow-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tellerflow-ck-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tellerflow-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every Parquet table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def warehouse_duck(spark, folder: str) -> duckdb.DuckDBPyConnection:
    """``duck`` with the warehouse tables built from the folder's feeds as further views."""
    con = duck(folder)
    run = load.build_from_feeds(spark, read_feeds(spark, folder, schemas.LOAD_FEEDS),
                                tempfile.mkdtemp(prefix="tellerflow-test-"), jobs.AS_OF)
    for name in load.BUILD_ORDER:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{run}/{name}/*.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if v == v else "nan"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
