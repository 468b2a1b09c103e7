"""Shared fixtures: one local Spark session, DuckDB views of the tables, and a
frame comparison that tolerates floating-point noise but nothing else."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from barflow.session import build_session
from barflow.sources.schemas import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barflow-test-")
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def tmp_root():
    return tempfile.mkdtemp(prefix="barflow-run-")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    return duck_for(SF)


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(ODD)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, type(pd.NaT)) and pd.isna(v)):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[cols].astype(object).itertuples(index=False)]


def _same(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        a = a.date()
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        b = b.date()
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=rtol)
    return a == b


def assert_matches(df, con, sql: str, key: list[str], rtol: float = 1e-8, columns: list[str] | None = None):
    """The Spark result equals the SQL result, row for row by key."""
    got = df.toPandas()
    want = con.sql(sql).df()
    cols = columns or list(got.columns)
    assert sorted(cols) == sorted(c for c in want.columns if c in cols), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = {tuple(r[: len(key)]): r for r in rows_of(got, key + [c for c in cols if c not in key])}
    w = {tuple(r[: len(key)]): r for r in rows_of(want, key + [c for c in cols if c not in key])}
    assert len(g) == len(got), "key is not unique in the result"
    names = key + [c for c in cols if c not in key]
    bad = []
    for k, wr in w.items():
        gr = g.get(k)
        if gr is None:
            bad.append((k, "missing"))
            continue
        for name, a, b in zip(names, gr, wr):
            if not _same(a, b, rtol):
                bad.append((k, name, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def plan_text(df) -> str:
    """The formatted physical plan, as explain() prints it."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
