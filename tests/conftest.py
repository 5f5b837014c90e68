"""Shared fixtures: one local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from sparklytics.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparklytics-tests-")
    session = build_session("local[4]", 8, app_name="sparklytics-tests")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).fetchall()


def _plain(v):
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(v, digits):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, tuple):
        return tuple(_sort_key(x, digits) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows, digits=4):
    out = [tuple(_plain(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(_sort_key(r, digits)))


def assert_same_rows(spark_df, expected_rows, digits=4):
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    exp = normalise(expected_rows, digits)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
