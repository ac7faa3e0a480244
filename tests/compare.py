"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["run_specs", "param_files", "report_files", "order_events", "tracker_log", "tracked_orders", "opt_passes"]


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "shape") and getattr(v, "shape", ()) != ():
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, dict, tuple)):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if pd.isna(v) if not isinstance(v, (list, tuple)) else False:
        return None
    return v


def _key(row: tuple) -> str:
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(_scalar_na(x)) for x in rec))
    return sorted(out, key=_key)


def _scalar_na(x):
    if isinstance(x, (list, tuple, dict)) or hasattr(x, "tolist") and not hasattr(x, "item"):
        return x
    if hasattr(x, "shape") and getattr(x, "shape", ()) != ():
        return x
    try:
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


def assert_same(spark_df, root: str, sql: str) -> None:
    columns, rows = duckdb_result(root, sql)
    assert columns == spark_df.columns, (columns, spark_df.columns)
    got = rows_of_spark(spark_df)
    want = sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b
