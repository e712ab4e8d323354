"""Compare a Spark result with reference SQL run in DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW = ["company_info", "fin_reports", "key_metrics", "quote_ticks", "shares_history", "fx_rates", "dividends"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone far from UTC, so any statement that relied on the session zone would show it.
    con.execute("SET TimeZone = 'Asia/Tokyo'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(source_dir, name + '.parquet')}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return "d:" + (format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return "f:" + (f"{v:.17g}" if v != 0 else "0")
    if isinstance(v, int):
        return "d:" + str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(norm(x) for x in r) for r in rows)


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def _loose(v):
    """Sort key that survives last-digit differences of doubles."""
    if isinstance(v, str) and v.startswith("f:"):
        return "f:" + f"{float(v[2:]):.5g}"
    return "" if v is None else str(v)


def _close(a, b) -> bool:
    if isinstance(a, str) and isinstance(b, str) and a.startswith("f:") and b.startswith("f:"):
        return math.isclose(float(a[2:]), float(b[2:]), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def close_enough(left: Counter, right: Counter) -> bool:
    """Equal multisets up to a relative error of 1e-9 in doubles (summation order differs
    between engines)."""
    a = sorted(left.elements(), key=lambda r: tuple(_loose(v) for v in r))
    b = sorted(right.elements(), key=lambda r: tuple(_loose(v) for v in r))
    return len(a) == len(b) and all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def diff(df, con, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    if srows == drows or close_enough(srows, drows):
        return None
    only_s = list((srows - drows).elements())[:3]
    only_d = list((drows - srows).elements())[:3]
    return (
        f"rows differ: spark {sum(srows.values())} vs sql {sum(drows.values())}; "
        f"only in spark {only_s}; only in sql {only_d}"
    )
