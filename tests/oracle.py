"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import zlib
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "ledgerline" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    con.create_function("crc32_of", lambda s: zlib.crc32(s.encode("utf-8")), ["VARCHAR"], "UBIGINT")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _split(row):
    """Exact part (non-float values) and approximate part (floats) of a row."""
    exact = tuple("<f>" if isinstance(v, float) else v for v in row)
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, approx


def _close(a, b, rel: float) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
            return False
    return True


def rows_equal(spark_rows, duck_rows, rel: float = 1e-6) -> tuple[bool, str]:
    """Multiset equality; floats (and decimals) match within a relative tolerance."""
    a = [_split(tuple(_norm(v) for v in r)) for r in spark_rows]
    b = [_split(tuple(_norm(v) for v in r)) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    groups: dict = {}
    for exact, approx in b:
        groups.setdefault(exact, []).append(approx)
    missing = []
    for exact, approx in a:
        cands = groups.get(exact)
        if not cands:
            missing.append((exact, approx))
            continue
        for i, c in enumerate(cands):
            if _close(approx, c, rel):
                cands.pop(i)
                break
        else:
            missing.append((exact, approx))
    if not missing:
        return True, ""
    left = [(k, v) for k, vs in groups.items() for v in vs][:5]
    return False, f"spark-only {len(missing)}: {missing[:5]}\nduckdb-only: {left}"


def compare(spark_df, base: str, sql: str, rel: float = 1e-6) -> tuple[bool, str]:
    cols = spark_df.columns
    spark_rows = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    con = duck(base)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    duck_rows = [tuple(r[i] for i in idx) for r in data]
    return rows_equal(spark_rows, duck_rows, rel)
