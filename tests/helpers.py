"""Fixtures and helpers shared by the test suites: one local Spark session, the test
table folders, and comparison of a report with its SQL statement run on DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from kpiforge.session import local_session

TABLES = (
    "products",
    "distribution_centers",
    "shoppers",
    "shop_orders",
    "order_items",
    "site_events",
    "orders",
    "part",
    "lineitem",
    "embeddings",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, app="kpiforge-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False):
    """The Spark DataFrame and the DuckDB query return the same bag of rows."""
    rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    cols, expected = duck_rows(folder, sql)
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if not ordered:
        rows, expected = sorted(rows, key=_key), sorted(expected, key=_key)
    assert len(rows) == len(expected), (len(rows), len(expected))
    for a, b in zip(rows, expected):
        assert a == b, (a, b)
