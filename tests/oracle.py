"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["asset_register", "sensor_events", "alert_readings", "inspections", "work_orders", "outcomes", "vibration_frequencies", "alert_types"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), places)
    return v


def _same(x, y) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-9, abs_tol=10 ** -5):
                return False
        elif u != v:
            return False
    return True


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def compare(spark_df, con, sql: str, places: int = 4, columns=None):
    """Return a list of differences (empty when equal as multisets)."""
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    columns = columns or spark_df.columns
    problems = []
    if list(duck_cols) != list(spark_df.columns):
        problems.append(f"columns differ: spark={spark_df.columns} duck={duck_cols}")
        columns = [c for c in columns if c in duck_cols]
    idx = [duck_cols.index(c) for c in columns]
    raw_a = [tuple(_norm(v, 12) for v in r) for r in rows_of_spark(spark_df, columns)]
    raw_b = [tuple(_norm(r[i], 12) for i in idx) for r in duck_rows]
    # Sort on rounded values so rows line up despite last-digit differences,
    # then compare the unrounded values with a tolerance.
    a = sorted(raw_a, key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    b = sorted(raw_b, key=lambda r: _key(tuple(_norm(v, places) for v in r)))
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} duck={len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    for x, y in bad[:5]:
        problems.append(f"spark={x}\n  duck={y}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems
