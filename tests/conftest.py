"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tidemark.session import get_session

TABLES = [
    "employee_extracts", "extract_runs", "employee_changes", "legacy_history", "timesheets",
    "departments", "customer", "events", "conversations",
]


@pytest.fixture(scope="session")
def spark():
    session = get_session("tidemark-tests", master="local[8]", shuffle_partitions=8)
    sc = session.sparkContext
    if sc.getCheckpointDir() is None and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def normalize(value):
    """A hashable, comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def rows_of(df):
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql):
    got = rows_of(df)
    want = duck_rows(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
