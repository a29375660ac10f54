"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="leadtime-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("leadtime-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Tests keep their stored tables apart from other runs' tables.
    from leadtime.session import STORE_ROOT_CONF, ensure_checkpoint_dir
    session.conf.set(STORE_ROOT_CONF, f"{ensure_checkpoint_dir(session)}/tests-{os.path.basename(scratch)}")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf1():
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the test data")
    return path


@pytest.fixture
def scratch_root(spark):
    """A fresh store root under the session's shared folder, one per test."""
    from leadtime.session import ensure_checkpoint_dir
    root = ensure_checkpoint_dir(spark)
    return tempfile.mkdtemp(prefix="store-", dir=root) if root.startswith("/") else \
        f"{root}/store-{os.urandom(6).hex()}"


def _norm(v, places):
    import decimal
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    return v


def rows_multiset(rows, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet file of ``folder`` as a view of its name."""
    import duckdb
    con = duckdb.connect()
    for entry in os.listdir(folder):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{entry}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected, places=6):
    got = rows_multiset([tuple(r) for r in spark_df.collect()], places)
    exp = rows_multiset(expected, places)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    assert got == exp
