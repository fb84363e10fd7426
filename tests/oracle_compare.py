"""Compare a query's Spark result with its DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = ["psd_rows", "quotes_daily", "sheet_cells", "index_lines", "trade_responses", "code_lists"]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 4):+030.4f}"))
        elif isinstance(v, (int,)) and not isinstance(v, bool):
            out.append((0, f"{v:+030d}"))
        else:
            out.append((0, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_rows, duck_rows, columns, limit: int = 5) -> list[str]:
    """Differences between two result sets compared as sorted multisets."""
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count spark={len(left)} duckdb={len(right)}")
    for a, b in zip(left, right):
        bad = [c for c, x, y in zip(columns, a, b) if not _close(x, y)]
        if bad:
            problems.append(f"{bad}: spark={a} duckdb={b}")
            if len(problems) >= limit:
                break
    return problems


def compare_query(spark, con, df, sql: str) -> list[str]:
    spark_rows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if duck_cols != df.columns:
        return [f"columns spark={df.columns} duckdb={duck_cols}"]
    return diff_rows(spark_rows, duck_rows, df.columns)
