"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from classfund.schemas import SCHEMAS
from classfund.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    """Folder of one data set: sf0.001, sf0.01, sf0.1 or odd (nulls, copies, repeated keys)."""
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="classfund-tests",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_result(df, root: str, sql: str, ordered_by: list[str] | None = None):
    """The Spark result equals the DuckDB statement's rows (as a multiset), columns by name."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    g, e = normalized(got), normalized(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got]
        assert keys == sorted(keys), "rows are not in the promised order"
