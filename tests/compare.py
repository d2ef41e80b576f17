"""Order-insensitive comparison of a Spark result with DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("loans", "loan_scores", "model_weights")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, v)


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_equal(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted([tuple(_norm(v) for v in r) for r in got.itertuples(index=False)], key=lambda r: tuple(_key(v) for v in r))
    e = sorted([tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)], key=lambda r: tuple(_key(v) for v in r))
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (a, b)
            else:
                assert x == y, (a, b)
