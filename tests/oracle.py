"""Run reference SQL in DuckDB over a source folder and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for file in os.listdir(folder):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, file)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, decimal.Decimal)):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    return v


def _key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.2f}")
    return (x is None, str(x))


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def _same(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same(result: DataFrame, sql: str, folder: str, columns: list[str] | None = None) -> None:
    expected = duck(sql, folder)
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    if columns is not None:
        assert list(got.columns) == columns
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    for a, b in zip(g, e):
        assert _same(a, b), f"\n got      {a}\n expected {b}"
