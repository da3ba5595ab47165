"""Shared fixtures: a local Spark session, DuckDB views of the sources and
a result comparison that ignores row order."""

from __future__ import annotations

import contextlib
import io
import json
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ["flight_records", "flight_amendments", "airport_lines",
                 "airport_patches", "carriers", "plane_data", "aircraft_plan"]


def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="contrail-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("contrail-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, columns=None, rel=1e-9):
    """The Spark result equals ``expected`` as a multiset of rows."""
    got = spark_df.toPandas()
    columns = list(columns or expected.columns)
    assert list(got.columns) == list(expected.columns) or set(columns) <= set(got.columns), \
        (list(got.columns), list(expected.columns))
    g = sorted(rows_of(got, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"


def json_cells(df: pd.DataFrame) -> pd.DataFrame:
    """Cells with their JSON values re-encoded canonically, all as text."""
    out = df.copy()
    out["value"] = out["value"].map(lambda v: json.dumps(json.loads(v), sort_keys=True))
    return out.astype(str)


def plan_text(df) -> str:
    """The physical plan that ``explain()`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
