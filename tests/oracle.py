"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["casting_shots", "holdout_shots", "shot_feed_lines", "score_requests", "what_if_overrides"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isinf(a) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Equal rows as multisets, floats within ``rel``. Returns the row count."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, f"columns differ: {list(want.columns)} vs {cols}"
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    for rg, rw in zip(g, w):
        assert all(_close(a, b, rel) for a, b in zip(rg, rw)), f"row differs: spark {rg} vs duckdb {rw}"
    return len(g)
