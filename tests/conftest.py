"""Shared fixtures: a local Spark session, the table folders, and result comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import pytest

from gridcast.session import local_session

TABLES = (
    "readings",
    "forecasts",
    "metrics",
    "scalers",
    "models",
    "weights",
    "json_lines",
    "export_lines",
    "events",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridcast-tests-")
    session = local_session("gridcast-tests", cores="8", checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


class Result:
    """Column names and rows of a DuckDB query."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def run_sql(folder: str, sql: str) -> Result:
    con = duck(folder)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return Result(cols, cur.fetchall())
    finally:
        con.close()


def _norm_cell(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_cell(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return int((v - datetime.datetime(1970, 1, 1)) / datetime.timedelta(microseconds=1))
    if isinstance(v, datetime.date):
        return _norm_cell(datetime.datetime(v.year, v.month, v.day))
    if hasattr(v, "asDict"):
        return tuple(_norm_cell(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "nan" if math.isnan(v) else f"{v:.6g}")
        return (2, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-7, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_tol) for x, y in zip(a, b)
        )
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm_cell(v) for v in r) for r in df.collect()]


def assert_same(spark_df, expected: Result, rel: float = 1e-7) -> None:
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    g = sorted(rows_of(spark_df), key=_sort_key)
    e = sorted([tuple(_norm_cell(v) for v in r) for r in expected.rows], key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
