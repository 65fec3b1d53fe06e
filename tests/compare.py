"""Comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["modules", "systems", "arff_lines", "model_runs", "model_scores"]


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    return v


def _frame(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6):
    got = _frame(spark_df.toPandas())
    exp = _frame(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    exp = exp.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, (c, i, a, b, got.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(b, float):
                assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))), (
                    c, i, a, b, got.iloc[i].to_dict())
            else:
                assert a == b, (c, i, a, b, got.iloc[i].to_dict())
