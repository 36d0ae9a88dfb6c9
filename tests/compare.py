"""Compare a Spark result with rows from DuckDB or from a plain-Python version of the job."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        if v[0] == "f":
            out.append(("f", round(v[1], 6)))
        else:
            out.append(v)
    return repr(out)


def _same(a, b, rel=1e-6, abs_=1e-9):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "v" and b[0] == "f" or a[0] == "f" and b[0] == "v":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_same(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    if a[0] == "d" and b[0] == "d":
        return (len(a[1]) == len(b[1])
                and all(ka == kb and _same(x, y, rel, abs_) for (ka, x), (kb, y) in zip(a[1], b[1])))
    return a == b


def rows_equal(actual, expected, rel=1e-6, abs_=1e-9):
    """Order-insensitive comparison with float tolerance; returns (ok, message)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_same(p, q, rel, abs_) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n  spark  {x}\n  expect {y}"
    return True, ""


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]
