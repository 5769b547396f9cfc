"""Helpers to compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("station_list", "fetch_log", "daily_lines", "obs_archive", "score_requests")


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("n", "") if v is None else ("v", str(v))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5,
         rel: float = 1e-7, abs_tol: float = 1e-9) -> str:
    """Empty when the two multisets of rows agree (floats within a relative
    tolerance), else a short report."""
    if Counter(spark_rows) == Counter(duck_rows):
        return ""
    head = f"spark rows {len(spark_rows)} vs sql rows {len(duck_rows)}"
    if len(spark_rows) != len(duck_rows):
        a, b = Counter(spark_rows), Counter(duck_rows)
        return (f"{head}\nonly in spark: {list((a - b).elements())[:limit]}"
                f"\nonly in sql: {list((b - a).elements())[:limit]}")
    key = lambda r: (tuple(_coarse(x) for x in r), repr(r))
    bad = [(x, y) for x, y in zip(sorted(spark_rows, key=key), sorted(duck_rows, key=key))
           if not _close(x, y, rel, abs_tol)]
    return "" if not bad else f"{head}\nmismatched pairs: {bad[:limit]}"
