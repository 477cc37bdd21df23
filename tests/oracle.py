"""Compare a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (x is pd.NA or x is pd.NaT) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    """Multiset equality of rows, floats compared with a small tolerance."""
    columns = columns or list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(got.columns) == list(spark_df.columns)
    assert set(columns) <= set(expected.columns), (columns, list(expected.columns))
    g, e = _rows(got, columns), _rows(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    for rg, re_ in zip(g, e):
        assert all(_close(x, y) for x, y in zip(rg, re_)), f"{rg} != {re_}"
