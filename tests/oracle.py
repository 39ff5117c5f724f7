"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns=None, rel: float = 1e-9) -> None:
    """Same multiset of rows (floats compared with a relative tolerance)."""
    columns = list(columns or spark_df.columns)
    left = rows_of(spark_df.toPandas(), columns)
    right = rows_of(duck_df, columns)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        for col, x, y in zip(columns, a, b):
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (col, a, b)
            else:
                assert x == y, (col, a, b)
