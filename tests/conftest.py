"""Shared fixtures: one local Spark session and DuckDB views of the raw tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; the oracle tests use ``sf0.01``.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from shelfcast.session import build_session

ORACLE_SCALE = "sf0.01"
RAW_TABLES = ("pos_weekly", "product_attrs", "forecasts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return os.path.join(data_root(), ORACLE_SCALE)


@pytest.fixture(scope="session")
def small_tables_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shelfcast-test-ckpt-")
    s = build_session(
        master="local[4]",
        shuffle_partitions=8,
        app_name="shelfcast-tests",
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(float(x) - float(y)) <= rel * max(1.0, abs(float(x)), abs(float(y)))
    return x == y


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_plain(x) for x in v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def assert_same_rows(spark_df, sql, duck, key=None, rel=1e-7):
    """The Spark result equals the DuckDB result as a bag of rows."""
    cols = spark_df.columns
    got = [tuple(_plain(v) for v in r) for r in spark_df.collect()]
    rel_ = duck.execute(f"SELECT {', '.join(f'q.\"{c}\"' for c in cols)} FROM ({sql}) q")
    want = [tuple(_plain(v) for v in r) for r in rel_.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sort_key(r):
        return tuple((x is None, str(_norm(x, 6))) for x in (r[i] for i in idx))

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"\nspark:  {g}\nduckdb: {w}"
