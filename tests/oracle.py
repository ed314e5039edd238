"""Compare a Spark job with a reference SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LANDED_TABLES = ["bar_feed", "daily_feed", "listings", "exclusions", "load_ledger", "universe_snapshot",
                 "trade_runs", "trade_log"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with one view per landed table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{v:.6e}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((1, v.isoformat()))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9,
            abs_: float = 1e-6) -> list[str]:
    """Differences between the job's rows and the statement's rows (empty when they agree).

    Columns must agree by name and order; rows are compared as multisets, floats with a tolerance.
    """
    rel_ = con.sql(sql)
    d_cols = [c for c in rel_.columns]
    s_cols = spark_df.columns
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        problems.append(f"columns differ: job {s_cols} vs sql {d_cols}")
        return problems
    d_rows = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if len(d_rows) != len(s_rows):
        problems.append(f"row counts differ: job {len(s_rows)} vs sql {len(d_rows)}")
    d_rows.sort(key=_sort_key)
    s_rows.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        bad = [c for c, x, y in zip(s_cols, a, b) if not _close(x, y, rel, abs_)]
        if bad:
            problems.append(f"row {i} differs in {bad}: job {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems
