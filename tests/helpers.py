"""Shared test helpers: comparing a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ("sales_feed", "landing_files", "ingest_runs", "quality_rules", "table_refreshes")


def data_folder(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def duck_rows(sql: str, folder: str, columns: list[str]):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff_multisets(got, want, limit: int = 5) -> list[str]:
    """Empty when the two row lists are equal as multisets (floats with tolerance)."""
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"got {a} want {b}")
            if len(problems) >= limit:
                break
    return problems
