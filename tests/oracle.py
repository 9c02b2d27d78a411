"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ["feed_lines", "meter_days", "tag_lines", "series_tags", "tag_exports"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if value is None:
        return ("null",)
    return ("str", str(value))


def _sort_key(row):
    return tuple((v[0], round(v[1], 4) if v[0] == "num" else v[1:]) for v in row)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and reference SQL (empty when equal)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    problems = []
    if cols != spark_df.columns:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"row differs: spark {g} vs sql {w}")
            if len(problems) >= limit:
                break
    return problems
