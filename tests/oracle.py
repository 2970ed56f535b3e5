"""Compare a Spark job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["payment_txns", "score_requests", "holdout_scores", "risk_model_terms", "risk_model_bins"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return [_norm(x) for x in list(v)]
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    # DuckDB hands out a date as the timestamp of its midnight.
    if type(v) is datetime.date:
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return abs(pd.Timestamp(a).value - pd.Timestamp(b).value) < 1000
    return a == b


def compare(spark_df, sql: str, data_dir: str, key: list[str] | None = None) -> tuple[bool, str]:
    """(equal, message) after matching rows by key (or by sorting whole rows)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, data_dir)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    cols = list(got.columns)
    if key:
        got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
        g, w = _rows(got), _rows(want)
    else:
        g, w = sorted(_rows(got), key=_key), sorted(_rows(want), key=_key)
    bad = 0
    first = ""
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if not _close(a, b):
                bad += 1
                if not first:
                    first = f"{c}: {a!r} vs {b!r} in {rg} / {rw}"
    return bad == 0, f"{bad} differing cells; first: {first}" if bad else "ok"
