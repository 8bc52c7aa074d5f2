"""Helpers shared by the tests: data folders, DuckDB reference runs and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("stock_bars", "index_closes", "regime_thresholds", "landed_csv", "wide_prices")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over the raw tables of ``folder``, registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(rows: pd.DataFrame, columns=None) -> list[tuple]:
    cols = list(columns or rows.columns)
    out = [tuple(_norm(v) for v in rec) for rec in rows[cols].itertuples(index=False, name=None)]

    def key(t):
        return tuple((x is not None, str(type(x)), round(x, 4) if isinstance(x, float) else x)
                     for x in t)
    return sorted(out, key=key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None):
    """Compare two results as multisets of rows, after normalising numbers and times."""
    cols = list(columns or expected.columns)
    assert list(actual.columns[:len(cols)]) == cols or set(cols) <= set(actual.columns)
    a, e = normalized(actual, cols), normalized(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e)
             if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
