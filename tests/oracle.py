"""Comparing a Spark result with DuckDB SQL over the same Parquet extracts."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("wellbeing_snapshot", "wellbeing_history", "wellbeing_revisions", "wellbeing_regions")
SQL_DIRS = (
    os.path.join(os.path.dirname(__file__), "..", "panelrank", "plans", "sql"),
    os.path.join(os.path.dirname(__file__), "..", "panelrank", "streaming", "sql"),
)


def sql_text(name: str) -> str:
    for d in SQL_DIRS:
        path = os.path.join(d, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as fh:
                return fh.read()
    raise FileNotFoundError(name)


def run_sql(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_cols, spark_rows, sql_cols, sql_rows, ordered=False):
    assert list(spark_cols) == list(sql_cols), f"columns differ: {spark_cols} vs {sql_cols}"
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark {a}\n sql   {b}"


def check_against_sql(df, base: str, sql_name: str, ordered=False):
    rows = [tuple(r) for r in df.collect()]
    cols, sql_rows = run_sql(base, sql_text(sql_name))
    assert_same_rows(df.columns, rows, cols, sql_rows, ordered)
